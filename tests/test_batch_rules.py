"""Feed batches that must be refused, and typing that must fail. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frameyard.functions.parsing import typed_bool_or_fail
from frameyard.plans.ingest import ingest_feeds
from frameyard.schemas import FEEDS, feed_schema

RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
GOOD_UPLOAD = ("Ann", "ann@example.com", "m/1", "true", "", "2026-07-02 10:00:00+00")


def _feeds(spark, uploads=(GOOD_UPLOAD,), pairs=(), prefs=()):
    data = {"feed_users_mediafiles": list(uploads), "feed_albums_tags": [], "feed_duplicates": list(pairs), "feed_user_preferences": list(prefs)}
    return {n: spark.createDataFrame(data[n], feed_schema(n)) for n in FEEDS}


def test_typed_bool_fails_on_bad_text(spark):
    df = spark.createDataFrame([("true",), ("",)], "v string")
    with pytest.raises(Exception):
        df.select(typed_bool_or_fail(F.col("v"), "dark_theme", prefixes=True)).collect()
