"""As-of join: each row with what a change log said at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, at: str, log: DataFrame, changed: str, key: str, values: list[str], tie: str = "id", period: str = "day") -> DataFrame:
    """`rows` with the `values` of the last entry of their `key` in `log` at or before time `at`.

    Entries of one instant count in the order of `tie`. Values are null for rows
    before the first entry of their key, and for rows without a key or a time.

    Log and rows are put together and sorted, and the last entry is carried forward.
    This happens within each `period` of a key, so that a key with a third of all rows is
    work for many tasks. What a period starts with follows from the last entry of
    each earlier one; there, a key has no more rows than the calendar has periods.
    """
    row, state = F.struct(*rows.columns), F.struct(F.col(changed).alias("since"), F.col(tie).alias("tie"), *values)
    entries = log.where(F.col(key).isNotNull() & F.col(changed).isNotNull()).select(F.col(key).alias("key"), F.date_trunc(period, changed).alias("period"), state.alias("state"))
    asked = rows.select(F.col(key).alias("key"), F.date_trunc(period, at).alias("period"), F.col(at).alias("at"), row.alias("row"))
    no_state, no_row = F.lit(None).cast(entries.schema["state"].dataType), F.lit(None).cast(asked.schema["row"].dataType)

    ends = entries.unionByName(asked.where("key is not null and period is not null").select("key", "period", no_state.alias("state")))
    ends = ends.groupBy("key", "period").agg(F.max("state").alias("state"))
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    openings = ends.select("key", "period", F.last("state", ignorenulls=True).over(earlier).alias("state")).where("state is not null")

    # Entries come before rows of the same instant; an opening is older than its period.
    events = entries.unionByName(openings).select("key", "period", F.col("state.since").alias("at"), F.lit(0).alias("kind"), "state", no_row.alias("row"))
    events = events.unionByName(asked.select("key", "period", "at", F.lit(1).alias("kind"), no_state.alias("state"), "row").where("key is not null and period is not null"))
    so_far = Window.partitionBy("key", "period").orderBy("at", "kind", "state.tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("kind = 1")
    timeless = asked.where("key is null or period is null").select("row", no_state.alias("state"))
    return known.select("row", "state").unionByName(timeless).select("row.*", *[F.col(f"state.{v}").alias(v) for v in values])
