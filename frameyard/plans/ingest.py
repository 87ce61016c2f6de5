"""Loading a feed batch into the source tables (insert-only, idempotent).

The eight steps run in order, each seeing the tables the step before would
leave: users, files, albums, album links, tags, tag links, duplicate pairs and
preferences. The batch's rules are checked once the new users and files are
known and before anything is written; then all new rows are published in one
catalog version. A failure therefore writes nothing, and a rerun with the same
feeds inserts nothing, because every step skips what is already stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.operators import ingest as I
from frameyard.session import staged
from frameyard.sources.store import TableStore

INGEST_ORDER = (
    "users",
    "mediafiles",
    "albums",
    "mediafiles_albums",
    "tags",
    "mediafiles_tags",
    "duplicates",
    "user_preferences",
)


@dataclass
class IngestResult:
    new_rows: dict[str, DataFrame]
    before: dict[str, DataFrame]


def plan_ingest(feeds: dict[str, DataFrame], tables: dict[str, DataFrame], run_ts: dt.datetime, validate: bool = True) -> IngestResult:
    """New rows per source table for one feed batch; raises if the batch breaks a rule."""
    up = feeds["feed_users_mediafiles"]
    new = {}
    new["users"] = I.ingest_users(up, tables["users"])
    users = tables["users"].unionByName(new["users"])
    new["mediafiles"] = I.ingest_mediafiles(up, users, tables["mediafiles"])
    files = tables["mediafiles"].unionByName(new["mediafiles"])
    # URLs are long, so each feed is joined to the files by URL only once.
    pairs = staged(I.resolved_pairs(feeds["feed_duplicates"], files), "reported-pairs")
    feeds = dict(feeds, feed_duplicates=pairs)
    if validate:
        I.assert_batch_ok(I.ingest_violations(feeds, tables["users"], users, files))
    named = staged(I.known_files(feeds["feed_albums_tags"], files), "named-files")
    album_names = I.explode_album_names(named)
    new["albums"] = I.ingest_albums(album_names, files, tables["albums"], run_ts)
    albums = tables["albums"].unionByName(new["albums"])
    new["mediafiles_albums"] = I.ingest_album_links(album_names, files, albums, tables["mediafiles_albums"])
    tag_names = I.explode_tag_names(named)
    new["tags"] = I.ingest_tags(tag_names, files, tables["tags"], run_ts)
    tags = tables["tags"].unionByName(new["tags"])
    new["mediafiles_tags"] = I.ingest_tag_links(tag_names, files, tags, tables["mediafiles_tags"])
    new["duplicates"] = I.ingest_duplicate_pairs(feeds["feed_duplicates"], files, tables["duplicates"])
    new["user_preferences"] = I.ingest_preferences(feeds["feed_user_preferences"], users, tables["user_preferences"])
    return IngestResult(new, tables)


def ingest_feeds(store: TableStore, feeds: dict[str, DataFrame], run_ts: dt.datetime, stop_after: str | None = None) -> DataFrame:
    """Load a feed batch into the source tables of `store`; returns
    (table_name, rows_before, rows_inserted, rows_after).

    With `stop_after`, only the steps up to that table are published, as a
    load that stopped there would leave them.
    """
    tables = {n: store.read(n) for n in INGEST_ORDER}
    result = plan_ingest(feeds, tables, run_ts)
    counts = []
    with store.transaction() as tx:
        for name in INGEST_ORDER:
            rows = result.new_rows[name]
            tx.append(name, rows)
            counts.append((name, tables[name].count(), tx.read_new(name).count()))
            if name == stop_after:
                break
    spark = store.spark
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_inserted long").withColumn(
        "rows_after", (F.col("rows_before") + F.col("rows_inserted")).cast("long")
    )


def attach_sources(store: TableStore, folder: str, names=INGEST_ORDER) -> TableStore:
    """Publish the Parquet tables of `folder` as the store's base source tables (read in place)."""
    with store.transaction() as tx:
        for n in names:
            tx.attach(n, f"{folder.rstrip('/')}/{n}.parquet")
    return store
