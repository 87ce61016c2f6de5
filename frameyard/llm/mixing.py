"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frameyard.llm.common import search_sorted
from frameyard.session import staged

GOLDEN = 0.6180339887498949
#: Documents of a source are laid out in this many stretches, each summed on its own.
STRETCHES = 4096
#: Slots are ranked in chunks of this many.
CHUNK = 1 << 16


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float = 3.0) -> list[float]:
    """Share `total` by weight; no target passes `max_passes` times its source's size.

    What a capped source can't take is shared again among the others, until no
    target is above its cap.
    """
    targets, free, left = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0], float(total)
    while free:
        scale = left / sum(weights[i] for i in free)
        full = [i for i in free if scale * weights[i] > max_passes * sizes[i]]
        if not full:
            for i in free:
                targets[i] = scale * weights[i]
            break
        for i in full:
            targets[i] = max_passes * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in set(full)]
        left = max(left, 0.0)
    return targets


def slots_of(size: int, target: float, block: int, max_passes: int) -> tuple[int, int, int]:
    """Block length of a source, its number of blocks, and the slots that bring it to its target.

    Blocks are `block` words long, or shorter where the target would fill fewer than 512 slots.
    """
    block = min(block, max(1, int(target / 512)))
    blocks = -(-size // block)
    passes = int(target // size) if size else 0
    return block, blocks, min(passes * blocks + round((target - passes * size) / block), max_passes * blocks)


def schedule(df: DataFrame, source_of_slot: Column, slots: int) -> DataFrame:
    """Slots 0 to `slots` - 1 with their `source_ix` and their rank among the slots of that source."""
    drawn = df.sparkSession.range(slots).select(F.col("id").alias("slot"), source_of_slot.alias("source_ix"), F.floor(F.col("id") / CHUNK).alias("chunk"))
    before = Window.partitionBy("source_ix").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("source_ix", "chunk").count().select("source_ix", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("source_ix", "chunk").orderBy("slot"))
    return drawn.withColumn("nth", within).join(counts, ["source_ix", "chunk"]).select("slot", "source_ix", (F.col("base") + F.col("nth") - 1).alias("rank"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    shares: Callable[[list[str | None], list[int]], tuple[Sequence[float], float]],
    key: Column | None = None,
    max_passes: int = 3,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    `shares` gets the names of the sources (by code point, null last) and their
    sizes, and returns a weight for each and the words that the mix takes in all.
    The mix is a row of slots of equal length, shorter ones for sources that would
    get only a few. A golden-ratio sequence that meets each number once, mapped
    through the cumulative slots of the sources, gives each slot its source, so any
    stretch of the mix is close to the target weights, and each source gets exactly
    the slots that its target takes. The n-th slot of a source takes the
    n-th block of its shuffled words, and starts over after the last one,
    `max_passes` times at most.

    Returns one row per row of `docs`: row_key, doc_id, source, size, source_size,
    target, taken. `key` tells rows apart in the shuffle (default: a hash of doc_id
    and text), so reruns agree. The driver gets one row per source, as a mix names
    its sources. A null or wordless text has size 0 and is taken 0 times; null is a
    source like any other; repeated rows count one by one; no rows give no rows.
    """
    spark = docs.sparkSession
    rows = staged(docs.select((F.xxhash64("doc_id", "text") if key is None else key).alias("row_key"), "doc_id", "source", size.cast("long").alias("size")), "mix-rows")
    sizes = {r.source: r.words for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    words = [sizes[s] for s in names]
    weights, total = shares(names, words) if names else ([], 0)
    targets = capped_targets(words, weights, total, max_passes)
    wanted = sum(targets)
    # Short enough for 512 slots of the smallest source, long enough for 4 million slots in all. Sources that get too few have shorter blocks.
    block = max(1, int(min([t for t in targets if t > 0], default=1) / 512), int(wanted / (1 << 22)))
    plan = [slots_of(n, t, block, max_passes) for n, t in zip(words, targets)]
    facts = spark.createDataFrame([(i, s, n, float(t), *p) for i, (s, n, t, p) in enumerate(zip(names, words, targets, plan))], "source_ix int, source string, source_size long, target double, length long, blocks long, slots long")

    edges = list(accumulate(p[2] for p in plan))
    drawn = edges[-1] if edges else 0
    step = max(1, round(drawn * GOLDEN))
    while math.gcd(step, drawn) > 1:
        step += 1
    slots = schedule(docs, search_sorted(edges[:-1], F.pmod((F.col("id") + 1) * step, F.lit(max(drawn, 1)))), drawn)
    used = slots.join(F.broadcast(facts.select("source_ix", "blocks")), "source_ix").where(F.col("blocks") > 0)
    used = used.select("source_ix", "slot", (F.col("rank") % F.col("blocks")).alias("block"))

    stretch = F.shiftrightunsigned("row_key", 52)
    laid = rows.join(F.broadcast(facts), rows.source.eqNullSafe(facts.source)).select("row_key", "doc_id", rows.source, "size", "source_ix", "source_size", "target", "length", "slots", stretch.alias("stretch"))
    inside = Window.partitionBy("source_ix", "stretch").orderBy("row_key", "doc_id", "size")
    before = Window.partitionBy("source_ix").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = laid.groupBy("source_ix", "stretch").agg(F.sum("size").alias("words")).select("source_ix", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    laid = laid.withColumns({"nth": F.row_number().over(inside), "to": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    laid = laid.join(bases, ["source_ix", "stretch"]).withColumn("end", F.col("base") + F.col("to")).withColumn("start", F.col("end") - F.col("size"))

    # Blocks from number `slots` on are never used, so a document is cut no further than that.
    first, last = F.floor(F.col("start") / F.col("length")), F.floor(F.greatest(F.col("end") - 1, F.col("start")) / F.col("length"))
    last = F.greatest(first, F.least(last, F.col("slots") - 1))
    pieces = laid.withColumn("block", F.explode(F.sequence(first, last)))
    length = F.greatest(F.least(F.col("end"), (F.col("block") + 1) * F.col("length")) - F.greatest(F.col("start"), F.col("block") * F.col("length")), F.lit(0))
    uses = used.groupBy("source_ix", "block").agg(F.count("*").alias("uses"))
    return (
        pieces.withColumn("words", length)
        .join(uses, ["source_ix", "block"], "left")
        .groupBy("source_ix", "stretch", "nth")
        .agg(*(F.first(c).alias(c) for c in ("row_key", "doc_id", "source", "size", "source_size", "target")), F.sum(F.col("words") * F.coalesce("uses", F.lit(0))).alias("taken"))
        .drop("source_ix", "stretch", "nth")
    )
