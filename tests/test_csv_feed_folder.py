"""Loading the four feeds from a folder of CSV files."""

import pytest

from frameyard.plans import jobs
from frameyard.plans.ingest import INGEST_ORDER, ingest_feeds
from frameyard.session import new_location
from frameyard.sources.io import stage_feed_folder, write_feed_csv

from helpers import rows


@pytest.fixture(scope="module")
def csv_folder(spark, data_dir):
    folder = new_location(spark, "csv-feeds")
    for name, feed in jobs.feeds(spark, data_dir).items():
        write_feed_csv(feed.repartition(3), f"{folder}/{name}")
    return folder


def test_csv_folder_loads_the_same_tables(spark, data_dir, csv_folder):
    from_csv, from_tables = jobs.source_store(spark, data_dir), jobs.source_store(spark, data_dir)
    batch = stage_feed_folder(spark, csv_folder, new_location(spark, "feeds"))
    ingest_feeds(from_csv, batch, jobs.FEED_RUN_TS)
    ingest_feeds(from_tables, jobs.feeds(spark, data_dir), jobs.FEED_RUN_TS)
    for name in INGEST_ORDER:
        assert rows(from_csv.read(name)) == rows(from_tables.read(name)), name
    assert {r.rows_inserted for r in ingest_feeds(from_csv, batch, jobs.FEED_RUN_TS).collect()} == {0}


@pytest.mark.parametrize("line", ["http://a/1", "http://a/1,http://a/2,http://a/3"])
def test_a_ragged_row_in_any_file_fails_the_folder(spark, data_dir, csv_folder, line):
    folder = new_location(spark, "ragged-feeds")
    for name, feed in jobs.feeds(spark, data_dir).items():
        write_feed_csv(feed.limit(5), f"{folder}/{name}")
    # A made-up row with a field too few or too many.
    spark.createDataFrame([("object_storage_url_1,object_storage_url_2\n" + line,)], "value string").coalesce(1).write.mode("append").text(f"{folder}/feed_duplicates")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        stage_feed_folder(spark, folder, new_location(spark, "feeds"))
