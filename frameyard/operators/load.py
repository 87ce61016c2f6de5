"""Reusable load operators: insert-if-absent, upsert, bookmarks and load counts."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frameyard.functions.dates import as_date
from frameyard.operators.keys import assign_keys, max_key

log = logging.getLogger(__name__)


#: Words of 64 bits in the filter for known keys: 2 MB, enough for some millions of keys. Larger batches fill it, and it then keeps every row.
FILTER_WORDS = 1 << 18


class LoadError(RuntimeError):
    """A load step found data that breaks a rule of its target table."""


def first_per_key(batch: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the first by `order`, then by every other column (all ascending, nulls first).

    A grouped `min` over a struct rather than a window: the aggregate combines
    map-side, so a key repeated across a third of the batch is reduced before
    the shuffle instead of being sorted in one task.
    """
    rest = [c for c in batch.columns if c not in key]
    order = [c for c in (order or []) if c in rest]
    tail = [c for c in rest if c not in order]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in tail])
    picked = batch.groupBy(*key).agg(F.min(ranked).alias("_w"))
    return picked.select(*key, *[F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order)], *[F.col(f"_w.{c}") for c in tail]).select(*batch.columns)


def possibly_in(df: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Rows of `df` whose key may be in `batch`: all those that are, and few others if the batch is small.

    Two bits for each key of the batch are set in a Bloom filter of fixed size, which reaches the
    scan of `df` as a scalar subquery. So what is shuffled afterwards grows with the batch, not with `df`.
    """
    places = [(F.lit(0), F.lit(24)), (F.lit(32), F.lit(56))]

    def bits(hashed: str) -> list[Column]:
        at = lambda shift: F.call_function("shiftrightunsigned", hashed, shift)
        return [F.struct(F.pmod(at(word), F.lit(FILTER_WORDS)).cast("int").alias("word"), F.pmod(at(bit), F.lit(64)).cast("int").alias("bit")) for word, bit in places]

    keys = batch.select(F.xxhash64(*[F.col(k).cast(df.schema[k].dataType) for k in key]).alias("h"))
    set_bits = keys.select(F.inline(F.array(*bits("h")))).select("word", F.call_function("shiftleft", F.lit(1).cast("long"), "bit").alias("bits"))
    empty = df.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = set_bits.unionAll(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("table")).scalar()
    probes = [F.getbit(F.get(table, b["word"]), b["bit"]) == 1 for b in bits("_hash")]
    return df.withColumn("_hash", F.xxhash64(*key)).where(probes[0] & probes[1]).drop("_hash")


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    order: list[str] | None = None,
    id_col: str | None = "id",
    key_order: list[str] | None = None,
) -> DataFrame:
    """Rows of `batch` whose key is not in `target`, repeats dropped, with new ids.

    Returns only the new rows. Each gets id = max(target id) + its rank by
    `key_order` (the key itself by default), so ids are dense and deterministic.
    """
    fresh = batch.join(possibly_in(target.select(*key), batch, key), key, "left_anti")
    fresh = first_per_key(fresh, key, order)
    if id_col is None:
        return fresh
    start = max_key(target, id_col)
    return assign_keys(fresh.drop(id_col) if id_col in fresh.columns else fresh, key_order or key, start, id_col)


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    dup = df.groupBy(*key).count().where("count > 1").limit(1).collect()
    if dup:
        raise LoadError(f"{what}: key {dict(zip(key, dup[0][: len(key)]))} occurs more than once")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    update_columns: list[str],
    id_col: str | None = "id",
    key_order: list[str] | None = None,
) -> DataFrame:
    """Merge `batch` into `target` by key; returns the whole merged table.

    Known keys keep their row (and id) and take the batch's values of
    `update_columns`, nulls included. New keys are inserted, with id =
    max(target id) + rank by `key_order`. A key repeated in the batch fails.
    """
    assert_unique(batch, key, "upsert batch")
    upd = batch.select(*key, *[F.col(c).alias(f"_u_{c}") for c in update_columns]).withColumn("_hit", F.lit(True))
    merged = target.join(upd, key, "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in update_columns else F.col(c)
            for c in target.columns
        ]
    )
    new = batch.join(target.select(*key), key, "left_anti")
    if id_col is not None:
        new = assign_keys(new.drop(id_col) if id_col in new.columns else new, key_order or key, max_key(target, id_col), id_col)
    return merged.unionByName(new.select(*target.columns))


def above_high_water_mark(source: DataFrame, target: DataFrame, source_id: str = "id", target_id: str = "id") -> DataFrame:
    """Source rows with id above the largest id loaded in the target (0 when empty).

    The mark reaches the plan as a literal, so the filter is pushed into the
    source scan.
    """
    mark = max_key(target, target_id)
    return source.where(F.col(source_id) > F.lit(mark))


@dataclass(frozen=True)
class DayRange:
    """Days from `start` through `end`, both included; empty when start > end."""

    start: dt.date
    end: dt.date

    @property
    def empty(self) -> bool:
        return self.start > self.end

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)


def pending_days(
    last_key: int | None,
    dim_date: DataFrame,
    run_date,
    origin,
    date_col: str = "date_key",
) -> tuple[DayRange, DataFrame | None]:
    """Days a snapshot still needs: after its last stored day (origin + 1 when empty) through run_date.

    `last_key` is the fact's largest stored calendar key (None when empty).
    Returns the range and, when the calendar lacks some of those days, the
    calendar rows that exist (to filter on); days without a calendar row are
    skipped with a warning.
    """
    run_date, origin = as_date(run_date), as_date(origin)
    if last_key is None:
        start = origin + dt.timedelta(days=1)
    else:
        last_day = dim_date.where(F.col("id") == F.lit(int(last_key))).select("full_date").first()
        if last_day is None:
            raise LoadError(f"stored {date_col} {last_key} has no calendar row")
        start = last_day[0] + dt.timedelta(days=1)
    rng = DayRange(start, run_date)
    if rng.empty:
        return rng, None
    present = dim_date.where(F.col("full_date").between(F.lit(rng.start), F.lit(rng.end))).select("id", "full_date")
    have = present.count()
    if have == rng.days:
        return rng, None
    log.warning("calendar lacks %d of the days %s..%s; they are skipped", rng.days - have, rng.start, rng.end)
    return rng, present


def stamp_date_key(rows: DataFrame, dim_date: DataFrame, run_date, name: str = "date_key") -> DataFrame:
    """Rows with the run day's calendar key as a literal column; a missing day fails."""
    run_date = as_date(run_date)
    hit = dim_date.where(F.col("full_date") == F.lit(run_date)).select("id").first()
    if hit is None:
        raise LoadError(f"run date {run_date} has no calendar row")
    return rows.withColumn(name, F.lit(int(hit[0])).cast("long"))


def load_counts(
    before: DataFrame,
    after: DataFrame,
    key: list[str],
    deleted_flag: str | None = None,
    closed_flag: str | None = None,
) -> DataFrame:
    """Rows inserted, updated, deleted (flag turned true), closed (current turned false),
    unchanged and removed by a step, from one full outer join of the two versions.
    """
    cols = [c for c in before.columns if c not in key]
    b = before.select(*key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    both = F.col("_in_b") & F.col("_in_a")
    same = F.col("_a").eqNullSafe(F.col("_b"))
    deleted = F.lit(False)
    if deleted_flag:
        deleted = F.col(f"_a.{deleted_flag}") & ~F.coalesce(F.col(f"_b.{deleted_flag}"), F.lit(False))
    closed = F.lit(False)
    if closed_flag:
        closed = F.col(f"_b.{closed_flag}") & ~F.col(f"_a.{closed_flag}")
    return j.agg(
        F.count_if(F.col("_in_a") & F.col("_in_b").isNull()).cast("long").alias("inserted"),
        F.count_if(both & ~same & ~deleted & ~closed).cast("long").alias("updated"),
        F.count_if(both & deleted).cast("long").alias("deleted"),
        F.count_if(both & closed & ~deleted).cast("long").alias("closed"),
        F.count_if(both & same).cast("long").alias("unchanged"),
        F.count_if(F.col("_in_b") & F.col("_in_a").isNull()).cast("long").alias("removed"),
    )
