"""Dimensions and the tag bridge: overwrite, append, soft delete and history.

Every operator is a pure function of DataFrames (plus the run date) to the
dimension's next version; the pipeline decides what to store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.functions.dates import add_years, as_date, day_end
from frameyard.operators.keys import assign_keys, lookup_keys, max_key
from frameyard.operators.load import above_high_water_mark, upsert
from frameyard.schemas import (
    BRIDGE_TAGS_MEDIAFILES,
    DIM_ALBUM,
    DIM_DATE,
    DIM_MEDIAFILE,
    DIM_TAG,
    DIM_USER,
    DIM_USER_PREFERENCES,
)

CALENDAR_YEARS_AHEAD = 5


def dim_user_upsert(dim: DataFrame, users: DataFrame) -> DataFrame:
    """New users are inserted (key = max key + rank of user_id); known ones take the source's
    email and display name and keep their key. Nothing is deleted."""
    batch = users.select(F.col("id").alias("user_id"), "email", "display_name")
    return upsert(dim.select(*DIM_USER.column_names), batch, ["user_id"], ["email", "display_name"], "id", ["user_id"])


def dim_date_extend(dim: DataFrame, run_date, origin) -> DataFrame:
    """Rows to add to the calendar: the day after the last stored day (origin when empty)
    through run_date + 5 years, with day parts and English names. Empty when up to date.

    Keys continue the stored maximum, one per day, so a calendar grown from
    `origin` has key = days since origin + 1.
    """
    spark: SparkSession = dim.sparkSession
    run_date, origin = as_date(run_date), as_date(origin)
    last = dim.agg(F.max("full_date"), F.max("id")).first()
    start = origin if last[0] is None else last[0] + dt.timedelta(days=1)
    first_key = 1 if last[1] is None else int(last[1]) + 1
    end = add_years(run_date, CALENDAR_YEARS_AHEAD)
    n = (end - start).days + 1
    if n <= 0:
        return spark.createDataFrame([], DIM_DATE.schema)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, n).select(
        (F.col("id") + F.lit(first_key)).alias("id"),
        day.alias("full_date"),
        F.dayofmonth(day).cast("short").alias("day"),
        (F.weekday(day) + 1).cast("short").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.month(day).cast("short").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.year(day).cast("short").alias("year"),
    )


def dim_mediafile_append(dim: DataFrame, mediafiles: DataFrame) -> DataFrame:
    """Rows to append: files above the highest loaded id, keyed in source-id order."""
    new = above_high_water_mark(mediafiles, dim, "id", "mediafile_id").select(
        F.col("id").alias("mediafile_id"), "uploaded_datetime"
    )
    return assign_keys(new, ["mediafile_id"], max_key(dim), "id").select(*DIM_MEDIAFILE.column_names)


def _owned_append(dim: DataFrame, source: DataFrame, dim_user: DataFrame, id_name: str, columns, skip_loaded: bool) -> DataFrame:
    new = above_high_water_mark(source, dim, "id", id_name).select(
        F.col("id").alias(id_name), "name", "user_id"
    )
    if skip_loaded:
        new = new.join(dim.select(id_name), id_name, "left_anti")
    new = lookup_keys(new, dim_user, "user_id", "user_key", dim_on="user_id")
    new = new.withColumn("is_deleted", F.lit(False))
    return assign_keys(new, [id_name], max_key(dim), "id").select(*columns)


def dim_album_append(dim: DataFrame, albums: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Rows to append: albums above the highest loaded id whose owner has a user key."""
    return _owned_append(dim, albums, dim_user, "album_id", DIM_ALBUM.column_names, skip_loaded=False)


def dim_tag_append(dim: DataFrame, tags: DataFrame, dim_user: DataFrame) -> DataFrame:
    """As `dim_album_append` for tags, also skipping tag ids already loaded."""
    return _owned_append(dim, tags, dim_user, "tag_id", DIM_TAG.column_names, skip_loaded=True)


def _soft_delete(dim: DataFrame, source: DataFrame, id_name: str) -> DataFrame:
    alive = source.select(F.col("id").alias(id_name)).distinct().withColumn("_alive", F.lit(True))
    j = dim.join(alive, id_name, "left")
    return j.select(
        *[
            (F.col("is_deleted") | F.col("_alive").isNull()).alias("is_deleted") if c == "is_deleted" else F.col(c)
            for c in dim.columns
        ]
    )


def dim_album_soft_delete(dim: DataFrame, albums: DataFrame) -> DataFrame:
    """The whole dimension, rows whose album left the (full) source flagged deleted; flags never clear."""
    return _soft_delete(dim, albums, "album_id")


def dim_tag_soft_delete(dim: DataFrame, tags: DataFrame) -> DataFrame:
    """As `dim_album_soft_delete` for tags."""
    return _soft_delete(dim, tags, "tag_id")


def _source_preferences(prefs: DataFrame, dim_user: DataFrame) -> DataFrame:
    src = prefs.select(
        F.col("id").alias("user_preferences_id"), "user_id", "is_dark_theme", "is_ai_allowed"
    )
    return lookup_keys(src, dim_user, "user_id", "user_key", dim_on="user_id")


def preferences_close(dim: DataFrame, prefs: DataFrame, dim_user: DataFrame, run_date) -> DataFrame:
    """The whole history, with each current version whose user's source flags differ ended on run_date.

    Versions whose source row vanished stay current. Nothing is added.
    """
    run_date = as_date(run_date)
    src = _source_preferences(prefs, dim_user).select(
        "user_key", F.col("is_dark_theme").alias("_s_dark"), F.col("is_ai_allowed").alias("_s_ai")
    )
    j = dim.join(src, "user_key", "left")
    changed = (
        F.col("is_current")
        & F.col("_s_dark").isNotNull()
        & (~F.col("_s_dark").eqNullSafe(F.col("is_dark_theme")) | ~F.col("_s_ai").eqNullSafe(F.col("is_ai_allowed")))
    )
    return j.select(
        *[
            F.when(changed, F.lit(run_date)).otherwise(F.col("end_date")).alias("end_date")
            if c == "end_date"
            else F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in DIM_USER_PREFERENCES.column_names
        ]
    )


def preferences_open(dim: DataFrame, prefs: DataFrame, dim_user: DataFrame, run_date) -> DataFrame:
    """Versions to add: one per source preference whose user has no current version,
    starting on run_date; id = max id + rank of the source id."""
    run_date = as_date(run_date)
    src = _source_preferences(prefs, dim_user)
    current = dim.where(F.col("is_current")).select("user_key")
    new = src.join(current, "user_key", "left_anti").select(
        "user_preferences_id",
        "user_key",
        F.lit(run_date).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
        "is_dark_theme",
        "is_ai_allowed",
    )
    return assign_keys(new, ["user_preferences_id"], max_key(dim), "id").select(*DIM_USER_PREFERENCES.column_names)


def keyed_tag_links(links: DataFrame, mediafiles: DataFrame, dim_mediafile: DataFrame, dim_tag: DataFrame) -> DataFrame:
    """Tag links with both ends loaded, as warehouse keys, and when their file was trashed.

    The file-side joins all use the file id, so they share one partitioning;
    the tag side is joined last, where adaptive execution splits a hot tag.
    """
    files = mediafiles.select(F.col("id").alias("mediafile_id"), "trashed_datetime")
    keyed = links.select(F.col("id").alias("mediafiles_tags_id"), "mediafile_id", "tag_id").join(files, "mediafile_id")
    keyed = lookup_keys(keyed, dim_mediafile, "mediafile_id", "mediafile_key", dim_on="mediafile_id")
    keyed = lookup_keys(keyed, dim_tag, "tag_id", "tag_key", dim_on="tag_id")
    return keyed.select("mediafiles_tags_id", "mediafile_key", "tag_key", "trashed_datetime")


def live_on(keyed: DataFrame, run_date) -> DataFrame:
    """The links of `keyed_tag_links` whose file is not trashed before end(run_date)."""
    end = day_end(F.lit(as_date(run_date)))
    live = keyed.where(F.col("trashed_datetime").isNull() | (F.col("trashed_datetime") >= end))
    return live.select("mediafiles_tags_id", "mediafile_key", "tag_key")


def live_tag_links(
    links: DataFrame,
    mediafiles: DataFrame,
    dim_mediafile: DataFrame,
    dim_tag: DataFrame,
    run_date,
) -> DataFrame:
    """Tag links live on run_date, as warehouse keys: both ends loaded and the file not trashed
    before end(run_date). The tag's deleted flag and the upload time play no part."""
    return live_on(keyed_tag_links(links, mediafiles, dim_mediafile, dim_tag), run_date)


def bridge_close(bridge: DataFrame, live: DataFrame, run_date) -> DataFrame:
    """The whole bridge, current rows whose (file key, tag key) is not live ended on run_date."""
    run_date = as_date(run_date)
    alive = live.select("mediafile_key", "tag_key").distinct().withColumn("_live", F.lit(True))
    j = bridge.join(alive, ["mediafile_key", "tag_key"], "left")
    gone = F.col("is_current") & F.col("_live").isNull()
    return j.select(
        *[
            F.when(gone, F.lit(run_date)).otherwise(F.col("end_date")).alias("end_date")
            if c == "end_date"
            else F.when(gone, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in BRIDGE_TAGS_MEDIAFILES.column_names
        ]
    )


def bridge_open(bridge: DataFrame, live: DataFrame, run_date, last_id: int | None = None) -> DataFrame:
    """Rows to add: each live pair without a current bridge row, starting on run_date,
    recording the source link id; id = max id + rank of the link id. If `bridge` lacks
    closed rows, `last_id` is the largest id of the whole bridge."""
    run_date = as_date(run_date)
    current = bridge.where(F.col("is_current")).select("mediafile_key", "tag_key")
    new = live.join(current, ["mediafile_key", "tag_key"], "left_anti").select(
        "mediafiles_tags_id",
        "mediafile_key",
        "tag_key",
        F.lit(run_date).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    last_id = max_key(bridge) if last_id is None else last_id
    return assign_keys(new, ["mediafiles_tags_id"], last_id, "id").select(*BRIDGE_TAGS_MEDIAFILES.column_names)
