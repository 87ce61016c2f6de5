"""Ready-to-run jobs over a folder of source tables and feeds.

Every job takes a SparkSession and the folder holding the tables as
`<name>.parquet`, reads what it needs, writes any tables it builds to a fresh
store under the session's shared checkpoint folder, and returns a DataFrame.
The parameters default to the export's calendar: run date 2026-06-30, calendar
origin 2020-01-01 and a feed load stamped 2027-01-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.operators import analytics as A
from frameyard.operators import dimensions as D
from frameyard.operators import facts as FX
from frameyard.operators import gallery as G
from frameyard.operators import history as H
from frameyard.operators import ingest as I
from frameyard.operators import propensity as P
from frameyard.operators import quality as Q
from frameyard.operators import storage as ST
from frameyard.operators.keys import assign_keys, lookup_keys
from frameyard.operators.load import stamp_date_key
from frameyard.plans import ingest as P1
from frameyard.plans.accounts import export_user_data
from frameyard.plans.merging import merge_duplicate_files
from frameyard.plans.repair import backfill_user_activity
from frameyard.plans.refresh import DEFAULT_ORIGIN, DENSE_KEYS, STEPS, Refresh, RefreshOptions, refresh_tagging, refresh_warehouse, row_counts
from frameyard.functions.parsing import typed_bool_or_fail
from frameyard.schemas import ALL_TABLES, FEEDS, SOURCE_TABLES, WAREHOUSE_TABLES
from frameyard.session import materialize, new_location
from frameyard.sources.io import read_table, read_tables, stage_feed_folder
from frameyard.sources.store import TableStore

RUN_DATE = dt.date(2026, 6, 30)
FEED_RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, SOURCE_TABLES)


def feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, FEEDS)


def new_store(spark: SparkSession, label: str = "warehouse") -> TableStore:
    return TableStore(spark, new_location(spark, label))


def first_load(spark: SparkSession, folder: str, steps, run_date=RUN_DATE, origin=DEFAULT_ORIGIN, store: TableStore | None = None) -> TableStore:
    """Run the named refresh steps (in pipeline order) on an empty warehouse."""
    store = store or new_store(spark)
    wanted = tuple(s for s in STEPS if s in set(steps))
    refresh_warehouse(store, sources(spark, folder), run_date, origin, steps=wanted)
    return store


# ----- warehouse -------------------------------------------------------------------------------
def refresh_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the whole warehouse for the run date; (table_name, rows) per table."""
    return row_counts(first_load(spark, folder, STEPS))


def refresh_same_day_rerun_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh twice on one day with unchanged sources; per table the rows after each run and
    the rows the second run changed (added, altered or dropped)."""
    store = new_store(spark)
    src = sources(spark, folder)
    refresh_warehouse(store, src, RUN_DATE)
    first = store.version()
    refresh_warehouse(store, src, RUN_DATE)
    parts = []
    for n in STEPS:
        a, b = store.read(n, first), store.read(n)
        changed = Q.changed_rows(a, b, "date_key" if "date_key" in a.columns else None)
        for kind, df in (("rows_first", a), ("rows_second", b), ("changed_rows", changed)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    counts = Q._union(parts).groupBy("table_name").pivot("kind", ["rows_first", "rows_second", "changed_rows"]).agg(F.sum("n"))
    return counts.select("table_name", *[F.col(c).cast("long") for c in ("rows_first", "rows_second", "changed_rows")])


def user_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-user snapshot, first load through the run date, written partitioned by date_key."""
    return first_load(spark, folder, ["dim_user", "dim_date", "fact_mediafile_activity"]).read("fact_mediafile_activity")


def album_daily_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-album snapshot, first load through the run date, written partitioned by date_key."""
    return first_load(spark, folder, ["dim_user", "dim_date", "dim_album", "fact_album_stats"]).read("fact_album_stats")


def duplicate_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored duplicate pair recorded under the run day."""
    return first_load(spark, folder, ["dim_user", "dim_date", "dim_mediafile", "fact_duplicate_mediafiles"]).read("fact_duplicate_mediafiles")


def user_activity_two_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user snapshot through 2026-06-15, resume through the run date; the rows the second load adds."""
    store = first_load(spark, folder, ["dim_user", "dim_date", "fact_mediafile_activity"], run_date=dt.date(2026, 6, 15))
    last = store.partition_values("fact_mediafile_activity")[-1]
    refresh_warehouse(store, sources(spark, folder), RUN_DATE, steps=("dim_user", "dim_date", "fact_mediafile_activity"))
    # The days after the first load's last day are exactly what the second load wrote.
    return store.read("fact_mediafile_activity").where(F.col("date_key") > F.lit(last))


def _live(spark, folder, store, run_date=RUN_DATE):
    src = sources(spark, folder)
    return D.live_tag_links(src["mediafiles_tags"], src["mediafiles"], store.read("dim_mediafile"), store.read("dim_tag"), run_date)


def live_tag_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """File-tag links live on the run day, as warehouse keys."""
    store = first_load(spark, folder, ["dim_user", "dim_mediafile", "dim_tag"])
    return _live(spark, folder, store)


def bridge_open_job(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the tag bridge on the run day."""
    store = first_load(spark, folder, ["dim_user", "dim_date", "dim_mediafile", "dim_tag", "bridge_tags_mediafiles"])
    return store.read("bridge_tags_mediafiles")


def _tagging_days(spark: SparkSession, folder: str, days) -> TableStore:
    """Bridge and tagging events refreshed once per day, each day published as it finishes."""
    store = first_load(spark, folder, ["dim_user", "dim_date", "dim_mediafile", "dim_tag"])
    refresh_tagging(store, sources(spark, folder), days)
    return store


def _june(first: int = 1, last: int = 30):
    return [dt.date(2026, 6, d) for d in range(first, last + 1)]


def bridge_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge loaded on 2026-06-01 and refreshed on the run day: links no longer live are closed."""
    store = first_load(spark, folder, ["dim_user", "dim_date", "dim_mediafile", "dim_tag"])
    src = sources(spark, folder)
    Refresh(store, src, RefreshOptions(dt.date(2026, 6, 1), steps=("bridge_tags_mediafiles",))).run()
    live = _live(spark, folder, store, RUN_DATE)
    return D.bridge_close(store.read("bridge_tags_mediafiles"), live, RUN_DATE)


def tag_added_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """'Tag added' events of the run day for a first bridge load (every live link)."""
    store = first_load(spark, folder, ["dim_user", "dim_date", "dim_mediafile", "dim_tag", "bridge_tags_mediafiles"])
    return FX.tag_added_events(store.read("bridge_tags_mediafiles"), store.read("dim_date"), RUN_DATE)


def tag_removed_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """'Tag removed' events of the run day for a bridge opened on 2026-06-01 and closed on the run day."""
    closed = bridge_close_job(spark, folder)
    dim_date = D.dim_date_extend(spark.createDataFrame([], WAREHOUSE_TABLES["dim_date"].schema), RUN_DATE, DEFAULT_ORIGIN)
    return FX.tag_removed_events(closed, dim_date, RUN_DATE)


def tagging_activity_over_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tag bridge and events refreshed daily from 2026-06-01 through the run day; the event history."""
    return _tagging_days(spark, folder, _june()).read("fact_tagging_activity")


def tagging_replace_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun of the run day's event step after the daily June runs; the whole event fact."""
    store = _tagging_days(spark, folder, _june())
    Refresh(store, sources(spark, folder), RefreshOptions(RUN_DATE, steps=("fact_tagging_activity",))).run()
    return store.read("fact_tagging_activity")


def preferences_open_job(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the preference history on the run day."""
    return first_load(spark, folder, ["dim_user", "dim_user_preferences"]).read("dim_user_preferences")


def lookup_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Albums with their owner's user key; albums of unknown owners drop."""
    store = first_load(spark, folder, ["dim_user"])
    albums = read_table(spark, folder, "albums").select(F.col("id").alias("album_id"), "name", "user_id")
    return lookup_keys(albums, store.read("dim_user"), "user_id", "user_key", dim_on="user_id")


def assign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense surrogate keys for every file URL, in binary URL order."""
    urls = read_table(spark, folder, "mediafiles").select("object_storage_url")
    return assign_keys(urls, ["object_storage_url"], 0, "surrogate_key").select("object_storage_url", "surrogate_key")


def stamp_date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate pairs stamped with the run day's calendar key."""
    dim_date = D.dim_date_extend(spark.createDataFrame([], WAREHOUSE_TABLES["dim_date"].schema), RUN_DATE, DEFAULT_ORIGIN)
    pairs = read_table(spark, folder, "duplicates").select("mediafile_1_id", "mediafile_2_id")
    return stamp_date_key(pairs, dim_date, RUN_DATE)


# ----- ingest -----------------------------------------------------------------------------------
def _ingest_chain(spark: SparkSession, folder: str):
    f = feeds(spark, folder)
    t = sources(spark, folder)
    return f, t


def ingest_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """New users from the upload feed."""
    f, t = _ingest_chain(spark, folder)
    new = I.ingest_users(f["feed_users_mediafiles"], t["users"])
    I.assert_batch_ok(I.upload_violations(f["feed_users_mediafiles"], t["users"], t["users"].unionByName(new)).where(F.col("rule") == "email_with_two_names"))
    return new


def _users_all(f, t):
    new = I.ingest_users(f["feed_users_mediafiles"], t["users"])
    return t["users"].unionByName(new)


def _files_all(f, t, validate=True):
    users = _users_all(f, t)
    if validate:
        I.assert_batch_ok(I.upload_violations(f["feed_users_mediafiles"], t["users"], users))
    new = I.ingest_mediafiles(f["feed_users_mediafiles"], users, t["mediafiles"])
    return users, new, t["mediafiles"].unionByName(new)


def ingest_mediafiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """New files from the upload feed, typed, one per new URL."""
    f, t = _ingest_chain(spark, folder)
    return _files_all(f, t)[1]


def explode_album_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per album name listed in the album-and-tag feed."""
    return I.explode_album_names(read_table(spark, folder, "feed_albums_tags"))


def explode_tag_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag name listed in the album-and-tag feed."""
    return I.explode_tag_names(read_table(spark, folder, "feed_albums_tags"))


def ingest_albums_job(spark: SparkSession, folder: str) -> DataFrame:
    """New albums named in the feed."""
    f, t = _ingest_chain(spark, folder)
    files = _files_all(f, t)[2]
    return I.ingest_albums(I.explode_album_names(f["feed_albums_tags"]), files, t["albums"], FEED_RUN_TS)


def ingest_album_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """New file-album links named in the feed."""
    f, t = _ingest_chain(spark, folder)
    files = _files_all(f, t)[2]
    names = I.explode_album_names(f["feed_albums_tags"])
    albums = t["albums"].unionByName(I.ingest_albums(names, files, t["albums"], FEED_RUN_TS))
    return I.ingest_album_links(names, files, albums, t["mediafiles_albums"])


def ingest_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """New tags named in the feed."""
    f, t = _ingest_chain(spark, folder)
    files = _files_all(f, t)[2]
    return I.ingest_tags(I.explode_tag_names(f["feed_albums_tags"]), files, t["tags"], FEED_RUN_TS)


def ingest_tag_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """New file-tag links named in the feed."""
    f, t = _ingest_chain(spark, folder)
    files = _files_all(f, t)[2]
    names = I.explode_tag_names(f["feed_albums_tags"])
    tags = t["tags"].unionByName(I.ingest_tags(names, files, t["tags"], FEED_RUN_TS))
    return I.ingest_tag_links(names, files, tags, t["mediafiles_tags"])


def ingest_duplicate_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """New duplicate pairs reported in the pair feed."""
    f, t = _ingest_chain(spark, folder)
    files = _files_all(f, t)[2]
    I.assert_batch_ok(I.pair_violations(f["feed_duplicates"], files))
    return I.ingest_duplicate_pairs(f["feed_duplicates"], files, t["duplicates"])


def ingest_preferences_job(spark: SparkSession, folder: str) -> DataFrame:
    """New preference rows from the preference feed."""
    f, t = _ingest_chain(spark, folder)
    users = _users_all(f, t)
    I.assert_batch_ok(I.preference_violations(f["feed_user_preferences"], users))
    return I.ingest_preferences(f["feed_user_preferences"], users, t["user_preferences"])


def source_store(spark: SparkSession, folder: str) -> TableStore:
    """A store whose source tables start as the folder's tables, read in place."""
    return P1.attach_sources(new_store(spark, "sources"), folder)


def ingest_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed batch into the source tables; rows before, inserted and after per table."""
    store = source_store(spark, folder)
    return P1.ingest_feeds(store, feeds(spark, folder), FEED_RUN_TS)


def ingest_csv_folder(spark: SparkSession, folder: str, csv_folder: str) -> DataFrame:
    """Load a folder of CSV feed files, one subfolder per feed, into the source tables of `folder`; counts per table."""
    batch = stage_feed_folder(spark, csv_folder, new_location(spark, "feeds"))
    return P1.ingest_feeds(source_store(spark, folder), batch, FEED_RUN_TS)


def ingest_then_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh on the run date, load the feed batch, refresh again on 2026-12-31; rows per warehouse table."""
    src_store = source_store(spark, folder)
    wh = new_store(spark)
    refresh_warehouse(wh, {n: src_store.read(n) for n in SOURCE_TABLES}, RUN_DATE)
    P1.ingest_feeds(src_store, feeds(spark, folder), FEED_RUN_TS)
    refresh_warehouse(wh, {n: src_store.read(n) for n in SOURCE_TABLES}, dt.date(2026, 12, 31))
    return row_counts(wh)


def ingest_outcome_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to every upload-feed row in a load."""
    return A.ingest_outcome_report(read_table(spark, folder, "feed_users_mediafiles"), read_table(spark, folder, "mediafiles"))


def feed_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values that would break a source-table rule on load."""
    return A.feed_validation_report(feeds(spark, folder), read_table(spark, folder, "users"))


def type_preference_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The preference feed with both flags typed; one untypable value fails the job."""
    feed = read_table(spark, folder, "feed_user_preferences")
    typed = feed.select(
        "user_email",
        typed_bool_or_fail(F.col("dark_theme"), "dark_theme", prefixes=True).alias("dark_theme"),
        typed_bool_or_fail(F.col("is_ai"), "is_ai", prefixes=True).alias("is_ai"),
    )
    # Type the whole feed before returning anything.
    return materialize(typed)


def init_schemas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create every declared source and warehouse table empty; lists them with their columns."""
    store = new_store(spark, "schemas")
    with store.transaction() as tx:
        for n in ALL_TABLES:
            tx.create_empty(n)
    rows = [
        (n, "source" if n in SOURCE_TABLES else "warehouse", len(d.columns), ",".join(d.column_names), store.read(n).count())
        for n, d in ALL_TABLES.items()
    ]
    return spark.createDataFrame(rows, "table_name string, layer string, columns int, column_names string, rows long")


# ----- quality ----------------------------------------------------------------------------------
def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null (and, for feeds, empty) counts of every required column."""
    t = sources(spark, folder)
    parts = [Q.check_not_null(t[n], decl.required, n) for n, decl in SOURCE_TABLES.items()]
    up = [c for c in FEEDS["feed_users_mediafiles"] if c != "trashed_datetime"]
    f = feeds(spark, folder)
    parts.append(Q.check_not_null(f["feed_users_mediafiles"], up, "feed_users_mediafiles", count_empty=True))
    parts.append(Q.check_not_null(f["feed_user_preferences"], list(FEEDS["feed_user_preferences"]), "feed_user_preferences", count_empty=True))
    return Q._union(parts)


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key values seen more than once, for every unique rule and load key."""
    t = sources(spark, folder)
    parts = []
    for n, decl in SOURCE_TABLES.items():
        for key in decl.unique:
            parts.append(Q.check_unique(t[n], list(key), f"{n}.{','.join(key)}"))
    f = feeds(spark, folder)
    parts.append(Q.check_unique(f["feed_users_mediafiles"], ["object_storage_url"], "feed_users_mediafiles.object_storage_url"))
    parts.append(Q.check_unique(f["feed_user_preferences"], ["user_email"], "feed_user_preferences.user_email"))
    return Q._union(parts)


def check_foreign_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts for every declared source foreign key."""
    return Q.source_foreign_keys(sources(spark, folder))


def check_predicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations in the first-load warehouse and the source pairs."""
    store = first_load(spark, folder, STEPS)
    parts = []
    for n, decl in WAREHOUSE_TABLES.items():
        if decl.checks:
            parts.append(Q.check_predicates(store.read(n), list(decl.checks)))
    parts.append(Q.check_predicates(read_table(spark, folder, "duplicates"), list(SOURCE_TABLES["duplicates"].checks)))
    return Q._union(parts)


def warehouse_integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, unique and foreign-key checks over the whole first-load warehouse."""
    store = first_load(spark, folder, STEPS)
    return Q.integrity_report({n: store.read(n) for n in WAREHOUSE_TABLES}, WAREHOUSE_TABLES, DENSE_KEYS)


# ----- reports ----------------------------------------------------------------------------------
def album_size_topk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each owner's three largest albums."""
    return A.album_size_topk(read_table(spark, folder, "albums"), read_table(spark, folder, "mediafiles_albums"))


def tag_popularity_topk_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tag names on the most files."""
    return A.tag_popularity_topk(read_table(spark, folder, "tags"), read_table(spark, folder, "mediafiles_tags"))


def duplicate_pairs_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored duplicate pairs per owner of the first file, same- and cross-owner."""
    return A.duplicate_pairs_by_user(read_table(spark, folder, "duplicates"), read_table(spark, folder, "mediafiles"))


def duplicate_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of files joined by duplicate pairs."""
    return A.duplicate_clusters(read_table(spark, folder, "duplicates"), read_table(spark, folder, "mediafiles"))


def monthly_activity_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly uploads, trashings and live files per user, with all-user totals."""
    return A.monthly_activity_rollup(read_table(spark, folder, "mediafiles"))


def approx_daily_active_uploaders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct uploaders per day."""
    return A.approx_daily_active_uploaders(read_table(spark, folder, "mediafiles"))


def approx_trash_delay_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile upload-to-trash delay per user."""
    return A.approx_trash_delay_quantiles(read_table(spark, folder, "mediafiles"))


def trash_before_upload_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files trashed before they were uploaded."""
    return A.trash_before_upload_audit(read_table(spark, folder, "mediafiles"))


def orphan_owner_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Albums and tags whose owner is not a stored user."""
    return A.orphan_owner_report(read_table(spark, folder, "albums"), read_table(spark, folder, "tags"), read_table(spark, folder, "users"))


def email_case_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that differ only by case or surrounding white space, stored or new."""
    return A.email_case_collisions(read_table(spark, folder, "users"), read_table(spark, folder, "feed_users_mediafiles"))


def trash_propensity_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the 30-day trash model on stored files and score the upload feed's new files."""
    f, t = _ingest_chain(spark, folder)
    new_files = _files_all(f, t)[1]
    return P.score(P.train(t["mediafiles"]), new_files)


# ----- histories and storage ----------------------------------------------------------------------
def preference_history_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each user's preferences over time, and how many days each held."""
    return H.preference_versions(read_table(spark, folder, "preference_log"), RUN_DATE)


def album_growth_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of files in albums, and report each album's additions and removals per day from it."""
    path = new_location(spark, "album-stays")
    H.album_stays(read_table(spark, folder, "album_link_log")).write.parquet(path)
    return H.album_growth(spark.read.parquet(path))


def storage_by_owner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per owner and month, for quotas."""
    return ST.storage_by_owner(read_table(spark, folder, "mediafiles"), read_table(spark, folder, "object_inventory"))


def reclaimable_space_by_owner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each owner would free by keeping one copy of each set of duplicates."""
    return ST.reclaimable_space(*[read_table(spark, folder, n) for n in ("duplicates", "mediafiles", "object_inventory")])


def uploads_by_preference_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly uploads by the preferences their owner had at that moment."""
    return H.uploads_by_preference(read_table(spark, folder, "mediafiles"), read_table(spark, folder, "preference_log"))


def object_store_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files without an object, and objects without a file."""
    return ST.reconcile_objects(read_table(spark, folder, "mediafiles"), read_table(spark, folder, "object_inventory"))


def backfill_late_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the user activity snapshot after a feed brought files of days already stored; corrections per user."""
    src_store, wh = source_store(spark, folder), new_store(spark)
    steps = ("dim_user", "dim_date", "fact_mediafile_activity")
    refresh_warehouse(wh, {n: src_store.read(n) for n in SOURCE_TABLES}, RUN_DATE, steps=steps)
    P1.ingest_feeds(src_store, feeds(spark, folder), FEED_RUN_TS)
    refresh_warehouse(wh, {n: src_store.read(n) for n in SOURCE_TABLES}, dt.date(2026, 12, 31), steps=steps)
    return backfill_user_activity(wh, src_store.read("mediafiles"))


def companion_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each tag, the five others of its user that most often go with it."""
    return G.companion_tags(read_table(spark, folder, "tags"), read_table(spark, folder, "mediafiles_tags"))


def uploader_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who begin to upload in a month, how many upload again in each later month."""
    return G.uploader_retention(read_table(spark, folder, "mediafiles"))


def search_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index of words in file, album and tag names, and read it back."""
    index = G.search_index(*[read_table(spark, folder, n) for n in ("mediafiles", "albums", "tags", "mediafiles_albums", "mediafiles_tags")])
    return G.write_search_index(index, new_location(spark, "search-index"))


def merge_duplicate_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one file per owner and set of duplicates; the files that replaced others."""
    return merge_duplicate_files(source_store(spark, folder), read_table(spark, folder, "object_inventory")).report


def export_user_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of all that is stored about each user; the list of their files."""
    names = ("users", "mediafiles", "albums", "tags", "mediafiles_albums", "mediafiles_tags", "user_preferences", "object_inventory", "album_link_log", "preference_log")
    return export_user_data(read_tables(spark, folder, names), new_location(spark, "user-data"))
