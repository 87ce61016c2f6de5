"""A refresh checks the tag links it opens, also against those that are stored, and leaves the others alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frameyard.operators.load import LoadError
from frameyard.plans.refresh import Refresh, RefreshOptions

NAME = "bridge_tags_mediafiles"
SCHEMA = "id long, mediafiles_tags_id long, mediafile_key long, tag_key long, start_date date, end_date date, is_current boolean"
OLD, NEW = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


@pytest.mark.parametrize(
    "row, rule",
    [
        ((2, 12, 1, 2), None),
        ((1, 12, 1, 2), "unique:bridge_tags_mediafiles.id"),
        ((2, 11, 1, 2), "mediafiles_tags_id where is_current"),
        ((2, 12, 1, 1), "mediafile_key,tag_key where is_current"),
        ((2, 12, 9, 2), "foreign_key"),
    ],
    ids=["right", "id in use", "link in use", "pair in use", "unknown file"],
)
def test_opened_links_are_checked(spark, store, row, rule):
    run = Refresh(store, {}, RefreshOptions(NEW))
    keys = spark.range(1, 4)
    run.read = lambda name: keys
    stored = spark.createDataFrame([(1, 11, 1, 1, OLD, None, True)], SCHEMA)
    store.replace(NAME, stored)
    change = [("current", NAME, stored.unionByName(spark.createDataFrame([(*row, NEW, None, True)], SCHEMA)), stored.where(F.lit(False)))]
    if rule is None:
        run._publish(change)
        return
    with pytest.raises(LoadError, match=rule):
        run._publish(change)
    assert store.read(NAME).count() == 1


def test_stored_links_are_not_checked_again(spark, store, monkeypatch):
    stored = spark.createDataFrame([(1, 11, 1, 1, OLD, None, True)], SCHEMA)
    store.replace(NAME, stored)
    checks = []
    monkeypatch.setattr("frameyard.plans.refresh.table_checks", lambda *args: checks.append(args))
    run = Refresh(store, {}, RefreshOptions(NEW))
    run._publish([("current", NAME, stored, stored.where(F.lit(False)))])
    assert not checks
