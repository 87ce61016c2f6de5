import datetime as dt
import os

import pytest

from frameyard.schemas import MEDIAFILES
from frameyard.session import new_location
from frameyard.sources.io import read_declared, read_feed_csv, write_declared, write_feed_csv


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up feed rows: quoted commas, doubled quotes, a line break, spaces, empty text and nulls.
    rows = [
        ("Ann, Jr.", 'a"b@example.com', "m/1", " true", "", "2026-08-03 14:22:05+00"),
        ("Bo\nb", "b@example.com", "m/2", "0", None, "2026-08-03T14:22:05.123456Z"),
        (None, "", "m/3", None, "2026-08-03 14:22:05", "x"),
    ]
    df = spark.createDataFrame(rows, "user_name string, user_email string, object_storage_url string, is_favorite string, trashed_datetime string, uploaded_datetime string")
    path = new_location(spark, "csv")
    write_feed_csv(df, path)
    back = read_feed_csv(spark, path, "feed_users_mediafiles", multiline=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_ragged_row_fails(spark):
    path = _local(new_location(spark, "ragged"))
    os.makedirs(path)
    with open(os.path.join(path, "f.csv"), "w") as fh:
        fh.write("object_storage_url_1,object_storage_url_2\nm/1,m/2\nm/3\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, path, "feed_duplicates").collect()


def test_declared_table_defaults_and_required(spark):
    ts = dt.datetime(2026, 1, 1, 12, 0, 0, 123456)
    rows = spark.createDataFrame([(1, 2, "m/1", ts)], "id long, user_id long, object_storage_url string, uploaded_datetime timestamp")
    path = new_location(spark, "declared")
    write_declared(rows, MEDIAFILES, path)
    r = read_declared(spark, MEDIAFILES, path).first()
    assert (r.id, r.is_favorite, r.trashed_datetime, r.uploaded_datetime) == (1, False, None, ts)
    bad = spark.createDataFrame([(1, None, "m/1", ts)], "id long, user_id long, object_storage_url string, uploaded_datetime timestamp")
    with pytest.raises(Exception):
        write_declared(bad, MEDIAFILES, new_location(spark, "declared"))


def _added(spark, day: int, rows: int):
    return spark.createDataFrame([(day, i, "Tag added", 1) for i in range(rows)], "date_key long, bridge_tag_key long, event_type string, event_count long")
