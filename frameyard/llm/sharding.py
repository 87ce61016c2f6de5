"""Shards of nearly equal size, by ranges of a key between sampled splitters."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frameyard.llm.common import search_sorted
from frameyard.session import staged

#: A range whose key is too heavy for one shard is subdivided into this many parts.
PARTS = 64


def splitters(rows: DataFrame, total: int, ranges: int, draws_per_range: int = 32) -> list[int]:
    """Boundaries that cut the keys into `ranges` ranges of about equal size.

    Draws keys with a chance in proportion to their size: on average
    `ranges * draws_per_range` draws, whatever the number of rows, so the driver
    gets a bounded sample. The draw depends on the row alone, so a rerun finds
    the same boundaries.
    """
    rate = ranges * draws_per_range / max(total, 1)
    chance = F.pmod(F.xxhash64("range_key", "tie", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.select("range_key", F.floor(F.col("size") * rate + chance).alias("draws")).where("draws > 0")
    sample = sorted((r.range_key, r.draws) for r in drawn.groupBy("range_key").agg(F.sum("draws").alias("draws")).collect())
    step = max(sum(n for _, n in sample) / ranges, 1e-9)
    bounds, seen = [], 0
    for key, n in sample:
        if seen >= (len(bounds) + 1) * step and (not bounds or key > bounds[-1]):
            bounds.append(key)
        seen += n
    return bounds


def pack(tallies: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Give ranges to shards, largest first, each to the shard with the fewest bytes so far.

    `tallies`: range, part, size and rows of each part of a range. A range stays
    whole unless it is larger than an even share; then its parts are dealt
    singly. Returns range, part, shard and the shard's first free slot.
    """
    fair = sum(t[2] for t in tallies) / shards
    ranges = defaultdict(list)
    for t in tallies:
        ranges[t[0]].append(t)
    units = []
    for parts in ranges.values():
        units += [parts] if sum(t[2] for t in parts) <= fair else [[t] for t in parts]
    units.sort(key=lambda parts: (-sum(t[2] for t in parts), parts[0][:2]))
    loads, slots, placed = [(0, s) for s in range(shards)], [0] * shards, []
    for parts in units:
        load, shard = heapq.heappop(loads)
        for key, part, size, rows in sorted(parts):
            placed.append((key, part, shard, slots[shard]))
            slots[shard] += rows
            load += size
        heapq.heappush(loads, (load, shard))
    return placed


def shard_by_size(rows: DataFrame, key: Column, tie: Column, size: Column, shards: int = 16, ranges_per_shard: int = 64) -> DataFrame:
    """Add `shard` and `slot` to every row so that the shards' sizes come out nearly equal.

    `key` decides the range, so rows of one key share a shard unless that key
    alone outweighs an even share; `tie` tells rows of one key apart. `size` is
    a positive number. Slots number the rows of a shard from 0 without gaps.

    Only tallies of ranges reach the driver: three times `shards * ranges_per_shard * PARTS`
    rows at most. Nulls in key or tie hash like any other value; repeated rows
    get slots of their own; an empty table stays empty. The columns `shard` and
    `slot` replace columns of those names; `range_key`, `tie`, `size`, `range`
    and `part` are used on the way and are not returned unless they came in.
    """
    spark, names = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    packed = staged(
        rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64(key).alias("range_key"), F.xxhash64(tie).alias("tie"), size.cast("long").alias("size")),
        "shard-rows",
    )
    total = packed.agg(F.sum("size")).first()[0] or 0
    # A key as heavy as a range has a range of its own, so that no other key is split with it.
    heavy = packed.groupBy("range_key").agg(F.sum("size").alias("size")).where(F.col("size") * (shards * ranges_per_shard) >= total)
    alone = {b for r in heavy.collect() for b in (r.range_key, r.range_key + 1) if b < 1 << 63}
    bounds = sorted(alone.union(splitters(packed, total, shards * ranges_per_shard)))
    placed = packed.withColumns({"range": search_sorted(bounds, F.col("range_key")), "part": F.pmod("tie", F.lit(PARTS)).cast("int")})
    tallies = placed.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    homes = spark.createDataFrame(pack([tuple(r) for r in tallies.collect()], shards), "range int, part int, shard int, base long")
    order = Window.partitionBy("range", "part").orderBy("range_key", "tie", "size")
    return (
        placed.withColumn("nth", F.row_number().over(order))
        .join(F.broadcast(homes), ["range", "part"])  # a row for each part of a range: bounded as above
        .select("row.*", "shard", (F.col("base") + F.col("nth") - 1).alias("slot"))
    )
