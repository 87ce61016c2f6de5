"""Facts: dense daily snapshots, the duplicate snapshot and tagging events.

Dense snapshots without a per-day loop
--------------------------------------
A snapshot has one row per entity per day, each a count of the entity's files
as of the end of that day. Counting files again for every day costs
days x files. Instead:

1. Every file gives an upload event on its upload day and, if trashed, a trash
   event on greatest(upload day, trash day): a file trashed before it was
   uploaded counts as trashed from its upload day.
2. Events after the last day drop; earlier events move onto the first day as
   an opening balance (they do not count as "uploaded today").
3. Events are summed per (entity, day), combining map-side, so an entity that
   owns a third of all files is reduced to at most one row per day before the
   shuffle. A zero row on the first day seeds every entity.
4. Per entity, running sums over its change days give the counts, each valid
   until the day before the next change.
5. These intervals are cut at the borders of blocks of days and shuffled by
   block. Only then are they expanded into their days, in the task that writes
   them: dense rows are never shuffled, and a day has few files.
6. A task expands some thousand entities at once, day by day, so it writes long
   runs of rows to one file instead of changing files at every row.

The cost is files + output rows, one pass for any number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frameyard.functions.dates import as_date, utc_date
from frameyard.operators.keys import lookup_keys
from frameyard.operators.load import DayRange, LoadError, stamp_date_key, upsert
from frameyard.schemas import (
    FACT_ALBUM_STATS,
    FACT_DUPLICATE_MEDIAFILES,
    FACT_MEDIAFILE_ACTIVITY,
)

TAG_ADDED = "Tag added"
TAG_REMOVED = "Tag removed"
# Blocks of a daily snapshot hold this many days: enough that cutting intervals at their borders adds few, and few enough to write at once.
BLOCK_DAYS = 30
# So many neighbouring keys are expanded into days together.
KEYS_AT_ONCE = 8192


def calendar_keys(dim_date: DataFrame) -> tuple[dt.date, int]:
    """(first day, its key) of a contiguous calendar: key(d) = key0 + days since day0."""
    row = dim_date.agg(F.min("full_date"), F.min("id")).first()
    if row[0] is None:
        raise ValueError("the calendar is empty")
    return row[0], int(row[1])


def file_events(files: DataFrame, entity: str, with_favorite: bool = False) -> DataFrame:
    """Upload and trash events of files: (entity, day, uploads, favorites, trashed, real_upload).

    `files` has the entity column, is_favorite, uploaded_datetime and trashed_datetime.
    """
    up_day = utc_date(F.col("uploaded_datetime"))
    trash_day = F.greatest(up_day, utc_date(F.col("trashed_datetime")))
    fav = F.col("is_favorite").cast("long") if with_favorite else F.lit(0).cast("long")
    upload = F.struct(up_day.alias("day"), F.lit(1).cast("long").alias("uploads"), fav.alias("favorites"), F.lit(0).cast("long").alias("trashed"))
    trash = F.when(
        F.col("trashed_datetime").isNotNull(),
        F.struct(trash_day.alias("day"), F.lit(0).cast("long").alias("uploads"), F.lit(0).cast("long").alias("favorites"), F.lit(1).cast("long").alias("trashed")),
    )
    return files.select(F.col(entity), F.inline(F.filter(F.array(upload, trash), lambda e: e.isNotNull())))


def in_day_blocks(intervals: DataFrame, key: str, days: DayRange) -> DataFrame:
    """Every interval (from, until) once for each of its days `d`, in tasks that hold few days.

    Intervals are cut at the borders of blocks of days, and each block has tasks of its own.
    Every entity has a row on every day, so equal blocks make equal tasks. With more
    shuffle partitions than blocks, the entities of a block are dealt over several tasks.
    The rows of neighbouring keys come day by day, in the order of their keys: sorted keys
    take next to no space in a day's file.
    """
    n = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-((days.end - days.start).days + 1) // BLOCK_DAYS)
    parts = max(1, n // blocks)

    def block(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit(days.start)) / BLOCK_DAYS).cast("int")

    first = F.date_add(F.lit(days.start), F.col("block") * BLOCK_DAYS)
    cut = (
        intervals.withColumn("block", F.explode(F.sequence(block(F.col("from")), block(F.col("until")))))
        .withColumn("from", F.greatest("from", first))
        .withColumn("until", F.least("until", F.date_add(first, BLOCK_DAYS - 1)))
        .withColumn("keys", F.coalesce(F.floor(F.col(key) / KEYS_AT_ONCE), F.lit(0)))
        .withColumn("task", (F.col("block") * parts + F.pmod("keys", F.lit(parts))).cast("int"))
    )
    row = F.struct(key, "from", *[c for c in intervals.columns if c not in (key, "from")])
    together = (
        cut.repartitionById(blocks * parts, F.col("task"))
        .groupBy("task", "keys")
        .agg(F.min("from").alias("from"), F.max("until").alias("until"), F.sort_array(F.collect_list(row)).alias("rows"))
    )
    daily = together.select("rows", F.explode(F.sequence("from", "until")).alias("d")).select("d", F.inline("rows"))
    return daily.where(F.col("d").between(F.col("from"), F.col("until")))


def dense_snapshot(
    events: DataFrame,
    entities: DataFrame,
    entity: str,
    key: str,
    days: DayRange,
    measures: dict[str, Column],
    day0: dt.date,
    key0: int,
    present_days: DataFrame | None = None,
) -> DataFrame:
    """One row per entity per day of `days`, from sparse events (see the module docstring).

    `events` has (entity, day, uploads, favorites, trashed); `entities` has
    (entity, key). `measures` maps output names to expressions over the running
    sums `c_uploads`, `c_favorites`, `c_trashed` and the day's own uploads `t_uploads`.
    Returns (key, date_key, *measures), partitioned for writing by day.
    """
    start, end = F.lit(days.start), F.lit(days.end)
    ev = events.where(F.col("day") <= end).select(
        entity,
        F.greatest(F.col("day"), start).alias("day"),
        "uploads",
        "favorites",
        "trashed",
        F.when(F.col("day") >= start, F.col("uploads")).otherwise(F.lit(0)).cast("long").alias("today"),
    )
    zero = F.lit(0).cast("long")
    seed = entities.select(entity, start.alias("day"), zero.alias("uploads"), zero.alias("favorites"), zero.alias("trashed"), zero.alias("today"))
    sums = ev.unionByName(seed).groupBy(entity, "day").agg(
        F.sum("uploads").alias("uploads"),
        F.sum("favorites").alias("favorites"),
        F.sum("trashed").alias("trashed"),
        F.sum("today").alias("today"),
    )
    keyed = sums.join(entities.select(entity, key), entity)
    w = Window.partitionBy(entity).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = keyed.select(
        key,
        "day",
        F.col("day").alias("from"),
        F.sum("uploads").over(running).alias("c_uploads"),
        F.sum("favorites").over(running).alias("c_favorites"),
        F.sum("trashed").over(running).alias("c_trashed"),
        F.col("today").alias("t_day"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), end).alias("until"),
    )
    dense = in_day_blocks(changes, key, days).withColumn("t_uploads", F.when(F.col("d") == F.col("day"), F.col("t_day")).otherwise(F.lit(0)).cast("long"))
    if present_days is not None:
        dense = dense.join(F.broadcast(present_days.select(F.col("full_date").alias("d"))), "d", "left_semi")
    date_key = (F.datediff(F.col("d"), F.lit(day0)) + F.lit(key0)).cast("long")
    return dense.select(key, date_key.alias("date_key"), *[expr.cast("long").alias(n) for n, expr in measures.items()])


def album_daily_stats(
    dim_album: DataFrame,
    links: DataFrame,
    mediafiles: DataFrame,
    days: DayRange,
    day0: dt.date,
    key0: int,
    present_days: DataFrame | None = None,
) -> DataFrame:
    """Daily rows per non-deleted album: linked files uploaded so far (trashed included),
    those favourite now, and those trashed by the day's end.

    Links are joined to files on the file id (one row per file, no skew); the
    events are summed per (album, day) before the albums are looked up.
    """
    files = mediafiles.select(F.col("id").alias("mediafile_id"), "is_favorite", "uploaded_datetime", "trashed_datetime")
    linked = links.select("mediafile_id", "album_id").join(files, "mediafile_id")
    events = file_events(linked, "album_id", with_favorite=True)
    albums = dim_album.where(~F.col("is_deleted")).select("album_id", F.col("id").alias("album_key"))
    out = dense_snapshot(
        events,
        albums,
        "album_id",
        "album_key",
        days,
        {
            "mediafile_count": F.col("c_uploads"),
            "favorites_count": F.col("c_favorites"),
            "trashed_count": F.col("c_trashed"),
        },
        day0,
        key0,
        present_days,
    )
    return out.select(*FACT_ALBUM_STATS.column_names)


def user_daily_activity(
    dim_user: DataFrame,
    mediafiles: DataFrame,
    days: DayRange,
    day0: dt.date,
    key0: int,
    present_days: DataFrame | None = None,
) -> DataFrame:
    """Daily rows per user: files uploaded that day, files live at the day's end and
    files trashed by then. total_files + total_trashed_files = uploads so far."""
    events = file_events(mediafiles, "user_id")
    users = dim_user.select("user_id", F.col("id").alias("user_key"))
    out = dense_snapshot(
        events,
        users,
        "user_id",
        "user_key",
        days,
        {
            "num_files_uploaded_today": F.col("t_uploads"),
            "total_files": F.col("c_uploads") - F.col("c_trashed"),
            "total_trashed_files": F.col("c_trashed"),
        },
        day0,
        key0,
        present_days,
    )
    return out.select(*FACT_MEDIAFILE_ACTIVITY.column_names)


def duplicate_snapshot(
    fact: DataFrame,
    pairs: DataFrame,
    mediafiles: DataFrame,
    dim_mediafile: DataFrame,
    dim_user: DataFrame,
    dim_date: DataFrame,
    run_date,
) -> DataFrame:
    """The fact's run-day rows after recording every stored pair under run_date, credited to
    the owner of the first file; a rerun keeps the rows and rewrites the count to 1."""
    owners = mediafiles.select(F.col("id").alias("mediafile_1_id"), "user_id")
    rows = pairs.select("mediafile_1_id", "mediafile_2_id").join(owners, "mediafile_1_id")
    rows = lookup_keys(rows, dim_mediafile, "mediafile_1_id", "mediafile1_key", dim_on="mediafile_id")
    rows = lookup_keys(rows, dim_mediafile, "mediafile_2_id", "mediafile2_key", dim_on="mediafile_id")
    rows = lookup_keys(rows, dim_user, "user_id", "user_key", dim_on="user_id")
    batch = stamp_date_key(rows, dim_date, run_date).select(
        "date_key", "user_key", "mediafile1_key", "mediafile2_key", F.lit(1).cast("long").alias("duplicate_pair_count")
    )
    day_fact = fact.where(F.col("date_key") == F.lit(run_day_key(dim_date, run_date)))
    merged = upsert(day_fact, batch, ["date_key", "mediafile1_key", "mediafile2_key"], ["duplicate_pair_count"], id_col=None)
    return merged.select(*FACT_DUPLICATE_MEDIAFILES.column_names)


def run_day_key(dim_date: DataFrame, run_date) -> int:
    """Calendar key of the run day; a day missing from the calendar fails."""
    hit = dim_date.where(F.col("full_date") == F.lit(as_date(run_date))).select("id").first()
    if hit is None:
        raise LoadError(f"run date {as_date(run_date)} has no calendar row")
    return int(hit[0])


def tag_added_events(bridge: DataFrame, dim_date: DataFrame, run_date, run_key: int | None = None) -> DataFrame:
    """One 'Tag added' event per bridge row that started on run_date and is still current."""
    rows = bridge.where((F.col("start_date") == F.lit(as_date(run_date))) & F.col("is_current"))
    return _events(rows, dim_date, run_date, TAG_ADDED, run_key)


def tag_removed_events(bridge: DataFrame, dim_date: DataFrame, run_date, run_key: int | None = None) -> DataFrame:
    """One 'Tag removed' event per bridge row closed on run_date."""
    rows = bridge.where(~F.col("is_current") & (F.col("end_date") == F.lit(as_date(run_date))))
    return _events(rows, dim_date, run_date, TAG_REMOVED, run_key)


def _events(rows: DataFrame, dim_date: DataFrame, run_date, kind: str, run_key: int | None) -> DataFrame:
    """Events stamped with the run day's calendar key (looked up unless `run_key` is given)."""
    stamped = stamp_date_key(rows, dim_date, run_date) if run_key is None else rows.withColumn("date_key", F.lit(int(run_key)).cast("long"))
    return stamped.select(
        "date_key",
        F.col("id").alias("bridge_tag_key"),
        F.lit(kind).alias("event_type"),
        F.lit(1).cast("long").alias("event_count"),
    )
