"""A stream restarted from its checkpoint after new files arrive equals one run over all files."""

from frameyard.schemas import feed_schema
from frameyard.session import new_location
from frameyard.streaming.uploads import stream_daily_upload_counts, stream_ingest_uploads

# Made-up upload rows: a repeated URL with the instant spelled two ways, a flipped flag,
# a late row for an old day, and a row that cannot be typed.
FIRST = [
    ("Ann", "ann@example.com", "m/1", "true", "", "2026-07-02 10:00:00+00"),
    ("Ann", "ann@example.com", "m/2", "no", None, "2026-07-02T10:00:00Z"),
    ("Bob", "bob@example.com", "m/3", "1", "2026-07-05 00:00:00+00", "2026-07-03 08:00:00"),
]
SECOND = [
    ("Ann", "ann@example.com", "m/1", "false", "", "2026-07-02T12:00:00+02:00"),
    ("Bob", "bob@example.com", "m/4", "off", "", "2026-01-15 09:00:00+00"),
    ("Bob", "bob@example.com", "m/5", "maybe", "", "2026-07-03 09:00:00+00"),
    ("Ann", "ann@example.com", "m/2", "no", "", "2026-07-02 10:00:00+00"),
]


def _write(spark, rows, path):
    spark.createDataFrame(rows, feed_schema("feed_users_mediafiles")).coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_neither_loses_nor_repeats(spark):
    feed = new_location(spark, "arrivals")
    out = new_location(spark, "stream")
    counts_out = new_location(spark, "stream-counts")
    _write(spark, FIRST, feed)
    stream_ingest_uploads(spark, feed, out)
    stream_daily_upload_counts(spark, feed, counts_out)
    _write(spark, SECOND, feed)
    resumed = stream_ingest_uploads(spark, feed, out)
    resumed_counts = stream_daily_upload_counts(spark, feed, counts_out)

    whole_feed = new_location(spark, "arrivals")
    _write(spark, FIRST + SECOND, whole_feed)
    once = stream_ingest_uploads(spark, whole_feed, new_location(spark, "stream"))
    once_counts = stream_daily_upload_counts(spark, whole_feed, new_location(spark, "stream-counts"))

    assert _rows(resumed) == _rows(once)
    assert _rows(resumed_counts) == _rows(once_counts)
    winners = {r.object_storage_url: r.is_favorite for r in resumed.collect()}
    # m/1: the not-favourite row wins; m/5 cannot be typed and is quarantined.
    assert winners == {"m/1": False, "m/2": False, "m/3": True, "m/4": False}
    counts = {(r.user_email, str(r.upload_date)): r.files for r in resumed_counts.collect()}
    assert counts[("ann@example.com", "2026-07-02")] == 2
    assert counts[("bob@example.com", "2026-01-15")] == 1
    quarantined = spark.read.parquet(f"{out}/quarantine").select("object_storage_url").collect()
    assert [r[0] for r in quarantined] == ["m/5"]
