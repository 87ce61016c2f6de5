"""A refresh publishes no fact that breaks a rule."""

import pytest
from pyspark.sql import functions as F

from frameyard.operators.load import LoadError
from frameyard.operators.quality import hash_sums, integrity_report
from frameyard.plans.refresh import Refresh, RefreshOptions, assert_dense
from frameyard.schemas import WAREHOUSE_TABLES

SCHEMA = "date_key long, bridge_tag_key long, event_type string, event_count long"


@pytest.mark.parametrize(
    "rows, rule",
    [([(1, 7, "Tag added", 1), (1, 7, "Tag added", 1)], "unique"), ([(1, 8, "Tag added", 1)], "foreign_key")],
    ids=["repeated grain", "orphan key"],
)
def test_a_broken_fact_is_not_published(spark, store, rows, rule):
    run = Refresh(store, {}, RefreshOptions("2020-01-01", steps=("dim_date",)))
    run.run()
    bridge = spark.createDataFrame([(7,)], "id long")
    run.read = lambda name, read=run.read: bridge if name == "bridge_tags_mediafiles" else read(name)
    before = store.version()
    with pytest.raises(LoadError, match=rule):
        run._publish([("days", "fact_tagging_activity", spark.createDataFrame(rows, SCHEMA), [(1, 1)])])
    assert store.version() == before


@pytest.fixture(scope="module")
def snapshot(spark):
    """Three albums, one of them deleted, on two days."""
    rows = [(a, d, 1, 0, 0) for a in (5, 6) for d in (1, 2)]
    albums = spark.createDataFrame([(5, False), (6, False), (7, True)], "id long, is_deleted boolean")
    return rows, {"dim_album": albums, "dim_date": spark.createDataFrame([(1,), (2,), (3,)], "id long")}


@pytest.mark.parametrize(
    "change, rule",
    [
        (lambda r: r, None),
        (lambda r: r + [r[0]], "unique"),
        (lambda r: r[1:] + [(8, 1, 1, 0, 0)], "foreign_key"),
        (lambda r: r[1:] + [(5, 1, None, 0, 0)], "not_null"),
        (lambda r: r[1:], "lacks rows"),
        (lambda r: r + [(5, 9, 1, 0, 0), (6, 9, 1, 0, 0)], "foreign_key"),
        (lambda r: r[1:] + [r[2]], "unique"),
    ],
    ids=["right", "repeated", "orphan", "null", "missing", "unknown day", "repeated for missing"],
)
def test_a_dense_day_has_each_entity_once(spark, snapshot, change, rule):
    rows, parents = snapshot
    fact = spark.createDataFrame(change(rows), "album_key long, date_key long, mediafile_count long, favorites_count long, trashed_count long")
    if rule is None:
        return assert_dense("fact_album_stats", fact, parents)
    with pytest.raises(LoadError, match=rule):
        assert_dense("fact_album_stats", fact, parents)


def test_sums_per_day_are_taken_before_the_shuffle(spark):
    plan = spark.range(100).withColumn("day", F.col("id") % 3).groupBy("day").agg(*hash_sums("id"))._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(day")
    assert plan.count("Exchange") == 1 and "partial_sum" in plan[exchange:]


def test_only_uneven_days_are_checked_row_by_row(spark, snapshot):
    rows, parents = snapshot
    schema = "album_key long, date_key long, mediafile_count long, favorites_count long, trashed_count long"
    decls, dense = {"fact_album_stats": WAREHOUSE_TABLES["fact_album_stats"]}, {"fact_album_stats": ("album_key", "dim_album")}
    for fact, days in ((rows, 0), (rows + [rows[0], (8, 2, None, 0, 0)], 2)):  # the rows, and how many days are uneven
        tables = {**parents, "fact_album_stats": spark.createDataFrame(fact, schema)}
        report = integrity_report(tables, decls, dense)
        assert sorted(report.collect()) == sorted(integrity_report(tables, decls).collect())
        assert report._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 0 or days
