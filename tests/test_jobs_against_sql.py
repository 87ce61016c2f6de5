"""Each job over the sf0.001 tables equals its reference SQL run by DuckDB on the same files."""

import pytest

from frameyard.plans import jobs
from frameyard.plans.oracles import ORACLES

from helpers import assert_same, duck

FAST = [
    "duplicate_snapshot",
    "live_tag_links",
    "preferences_open",
    "lookup_keys",
    "assign_keys",
    "stamp_date_key",
    "explode_album_names",
    "explode_tag_names",
    "ingest_users",
    "ingest_mediafiles",
    "ingest_albums",
    "ingest_tags",
    "ingest_album_links",
    "ingest_tag_links",
    "ingest_duplicate_pairs",
    "ingest_preferences",
    "type_preference_feed",
    "ingest_outcome_report",
    "album_size_topk",
    "tag_popularity_topk",
    "duplicate_pairs_by_user",
    "duplicate_clusters",
    "trash_before_upload_audit",
    "orphan_owner_report",
    "monthly_activity_rollup",
    "check_foreign_key",
    "user_daily_activity",
    "check_not_null",
    "check_unique",
    "feed_validation_report",
    "bridge_close",
    "tag_removed_events",
    "ingest_feeds",
    "preference_history_report",
    "album_growth_daily",
    "storage_by_owner",
    "reclaimable_space_by_owner",
    "uploads_by_preference",
    "object_store_reconciliation",
    "companion_tags",
    "uploader_retention",
    "export_user_data",
]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", FAST)
def test_job_equals_sql(spark, data_dir, con, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    assert_same(df, con, ORACLES[name])
