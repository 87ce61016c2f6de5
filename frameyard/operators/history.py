"""Histories from change logs: versions of preferences, and stays of files in albums.

Both reduce a log to the last entry per key and UTC day with a combining
aggregate before any window, so saving many times a day costs nothing later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frameyard.functions.dates import day_end, utc_date
from frameyard.operators.asof import as_of


def _last_of_day(log: DataFrame, keys: list[str], at: str, values: list[str]) -> DataFrame:
    """`keys`, `day` and the `values` of the key's last entry of that day, by (`at`, id)."""
    last = F.max(F.struct(at, "id", *values)).alias("last")
    return log.groupBy(*keys, utc_date(F.col(at)).alias("day")).agg(last).select(*keys, "day", *[f"last.{v}" for v in values])


def preference_versions(log: DataFrame, run_date: dt.date) -> DataFrame:
    """Per user, the unbroken runs of days with the same settings, through `run_date`.

    Settings of a day are those last saved by its end. `end_date` is the first day of the
    next version, null for the current one; `days` counts the run date.
    """
    saved = log.where(F.col("changed_datetime") < day_end(F.lit(run_date)))
    daily = _last_of_day(saved, ["user_id"], "changed_datetime", ["is_dark_theme", "is_ai_allowed"])
    by_day = Window.partitionBy("user_id").orderBy("day")
    flags = F.struct("is_dark_theme", "is_ai_allowed")
    starts = daily.withColumn("before", F.lag(flags).over(by_day)).where(~F.col("before").eqNullSafe(flags))
    end = F.lead("day").over(by_day)
    return starts.select(
        "user_id",
        F.row_number().over(by_day).cast("int").alias("version"),
        F.col("day").alias("start_date"),
        end.alias("end_date"),
        end.isNull().alias("is_current"),
        "is_dark_theme",
        "is_ai_allowed",
        F.datediff(F.coalesce(end, F.date_add(F.lit(run_date), 1)), "day").cast("long").alias("days"),
    )


def album_stays(log: DataFrame) -> DataFrame:
    """One row per album, file and unbroken stay: first day in, first day out (null if still in), is_current.

    A file is in an album on a day if its last entry by the day's end added it.
    """
    keys = ["album_id", "mediafile_id"]
    daily = _last_of_day(log, keys, "logged_datetime", ["is_added"])
    by_day = Window.partitionBy(*keys).orderBy("day")
    changes = daily.withColumn("was_in", F.lag("is_added", 1, False).over(by_day)).where("is_added != was_in")
    # Changes alternate between in and out, so the one after an addition ends the stay.
    stays = changes.withColumn("end_date", F.lead("day").over(by_day)).where("is_added")
    return stays.select(*keys, F.col("day").alias("start_date"), "end_date", F.col("end_date").isNull().alias("is_current"))


def album_growth(stays: DataFrame) -> DataFrame:
    """Files added to and removed from each album per day with a change, and all files in it at the day's end."""
    moves = F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("end_date").alias("date"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
    )
    daily = stays.select("album_id", F.inline(moves)).where("date is not null")
    daily = daily.groupBy("album_id", "date").agg(F.sum("added").alias("added_files"), F.sum("removed").alias("removed_files"))
    so_far = Window.partitionBy("album_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("files", F.sum(F.col("added_files") - F.col("removed_files")).over(so_far))


def uploads_by_preference(files: DataFrame, log: DataFrame) -> DataFrame:
    """Files and their distinct owners per month of upload and the settings in force when each was uploaded.

    Both settings are null for files uploaded before their owner first saved any.
    """
    known = as_of(files.select("user_id", "uploaded_datetime"), "uploaded_datetime", log, "changed_datetime", "user_id", ["is_dark_theme", "is_ai_allowed"])
    month = F.trunc(utc_date(F.col("uploaded_datetime")), "month").alias("month")
    counted = known.groupBy(month, "is_dark_theme", "is_ai_allowed")
    return counted.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("user_id").alias("users"))
