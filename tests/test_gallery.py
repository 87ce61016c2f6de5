"""Search index, merged duplicates and album contents from a stream, on hand-made rows."""

import datetime as dt

from frameyard.operators.gallery import search_index, uploader_retention, write_search_index
from frameyard.schemas import OBSERVED_TABLES, SOURCE_TABLES
from frameyard.session import new_location
from frameyard.streaming.albums import stream_album_contents

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_TABLES[name].schema)


def _file(i, user, url, favorite=False, trashed=None):
    return {"id": i, "user_id": user, "object_storage_url": url, "is_favorite": favorite, "trashed_datetime": trashed, "uploaded_datetime": DAY}


def _named(i, user, name):
    return {"id": i, "user_id": user, "name": name, "created_datetime": DAY, "updated_datetime": DAY, "viewed_datetime": DAY}


def test_search_words_ignore_case_and_spelling_of_accents(spark):
    files = _table(spark, "mediafiles", [_file(1, 1, "s3://b/x/Straße_2024.JPG"), _file(2, 1, "café"), _file(3, 1, "x/old.jpg", trashed=DAY), _file(4, 2, "a/")])
    albums = _table(spark, "albums", [_named(1, 1, "CAFÉ, STRASSE!"), _named(2, 2, "secret")])
    tags = _table(spark, "tags", [_named(1, 2, "x x"), _named(2, 1, "...")])
    album_links = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 3, 1)], "id long, mediafile_id long, album_id long")
    tag_links = spark.createDataFrame([(1, 4, 1), (2, 1, 2)], "id long, mediafile_id long, tag_id long")
    index = write_search_index(search_index(files, albums, tags, album_links, tag_links), new_location(spark, "index"))
    assert sorted(map(tuple, index.collect())) == [
        (1, "2024", 1, True, False, False),
        (1, "café", 1, False, True, False),
        (1, "café", 2, True, False, False),
        (1, "jpg", 1, True, False, False),
        (1, "strasse", 1, True, True, False),
        (2, "x", 4, False, False, True),
    ]


def test_retention_of_no_files_is_empty(spark):
    assert uploader_retention(_table(spark, "mediafiles", [])).count() == 0


def test_late_entries_change_no_album_after_a_restart(spark):
    log, out = new_location(spark, "log"), new_location(spark, "albums")
    at = [DAY + dt.timedelta(days=i) for i in range(5)]

    def arrive(rows):
        spark.createDataFrame(rows, OBSERVED_TABLES["album_link_log"].schema).coalesce(1).write.mode("append").parquet(log)

    arrive([(1, 1, 1, True, at[1]), (2, 2, 1, True, at[1]), (3, 2, 1, False, at[3])])
    assert [(r.album_id, r.mediafile_id) for r in stream_album_contents(spark, log, out).collect()] == [(1, 1)]
    # An addition older than the removal, two entries of one instant, and a file that comes back.
    arrive([(4, 2, 1, True, at[2]), (6, 1, 1, False, at[4]), (5, 1, 1, True, at[4]), (7, 3, 1, True, at[0])])
    assert [(r.album_id, r.mediafile_id) for r in stream_album_contents(spark, log, out).collect()] == [(1, 3)]
    assert [(r.album_id, r.mediafile_id) for r in stream_album_contents(spark, log, out).collect()] == [(1, 3)]
