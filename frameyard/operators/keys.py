"""Surrogate keys: assigning them and swapping natural keys for them.

`assign_keys` gives new rows dense keys `start_after + 1 .. start_after + n` in
the order of a natural key. A global `row_number()` would run in one task, so
the rows are range-partitioned and sorted on the order columns, each row's
position inside its partition is recorded, and the partitions' row counts give
each partition's offset. Range bounds are sampled, so the partitioned rows are
written as Parquet before they are counted: the counts and the positions then
come from the same data and the keys cannot depend on how often the plan runs.
The offsets table has one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frameyard.session import staged


def _order_columns(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_keys(
    batch: DataFrame,
    order,
    start_after: int = 0,
    key: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """`batch` with `key` = start_after + rank of the row by `order` (ascending, nulls first).

    The order must be unique within the batch for the ranks to be well defined;
    the operators that call this deduplicate first. The rows are written
    once to the shared checkpoint folder, and offsets are added on reading.
    """
    spark = batch.sparkSession
    order_cols = _order_columns(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        batch.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = staged(ranged, "keyed-rows")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_p0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    keyed = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        key, (F.lit(int(start_after)) + F.col("_off") + (F.col("_pos") - F.col("_p0")) + 1).cast("long")
    )
    return keyed.select(key, *[c for c in batch.columns if c != key])


def max_key(df: DataFrame, column: str = "id") -> int:
    """Largest value of a key column, 0 for an empty table (one scalar to the driver)."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).first()[0])


def lookup_keys(
    rows: DataFrame,
    dim: DataFrame,
    on: str,
    as_name: str,
    dim_on: str | None = None,
    dim_key: str = "id",
    keep_on: bool = False,
) -> DataFrame:
    """Swap `rows[on]` for the dimension's key of the matching `dim[dim_on]`; unmatched rows drop.

    An inner equi-join; adaptive execution broadcasts the dimension when its
    runtime size is small and splits skewed partitions otherwise.
    """
    dim_on = dim_on or on
    keys = dim.select(F.col(dim_on).alias("_lk_on"), F.col(dim_key).alias(as_name))
    joined = rows.join(keys, rows[on] == keys["_lk_on"], "inner").drop("_lk_on")
    return joined if keep_on else joined.drop(on)
