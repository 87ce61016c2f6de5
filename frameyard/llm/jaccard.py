"""Exact similarity groups of documents by the Jaccard similarity of their word shingles.

Similar sets must share a token among their rarest ones. Which tokens are rare
comes from word counts of the whole corpus. Where a document's rarest tokens are
frequent ones, its prefix is extended and pairs of tokens are indexed instead.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.llm.common import mix, text_blocks
from frameyard.llm.components import components
from frameyard.llm.shingles import runs, shingle_sets, word_hashes
from frameyard.session import staged, temporary_tables

#: Words are counted in this many slots; words that share a slot only look more frequent than they are.
SLOTS = 1 << 24
#: A shingle is frequent if each of its words makes up at least one in COMMON of the corpus, whatever the size of that.
COMMON = 1 << 12
#: Sets are compared by sketches of this many bits before they are compared in full.
BITS = 1024
#: Long sets have a second sketch of this many bits, as all bits of the first are a matter of chance there.
LONG, LONG_BITS = 1500, 1 << 15
#: Members of a bucket are compared in blocks of this many.
BLOCK = 4096
#: Up to this many pairs of integers are sent to all executors.
SENT = 1 << 21


def word_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each slot, the rounded-up logarithm of how often its words occur in the corpus, 0 for once; and from which value on words are common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [(word_hashes(data, offsets)[0] % np.uint64(SLOTS)).astype(np.uint32) for _, _, data, offsets in text_blocks(batch.column(0))]
            found, times = np.unique(np.concatenate(slots or [np.zeros(0, np.uint32)]), return_counts=True)
            blocks, first = np.unique(found >> 16, return_index=True)
            parts = list(zip(first, [*first[1:], len(found)]))
            own = [found[a:b].astype(np.uint16).tobytes() for a, b in parts]
            packed = [zlib.compress(times[a:b].astype(np.uint32).tobytes(), 1) for a, b in parts]
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(own, pa.binary()), pa.array(packed, pa.binary())], ["block", "slots", "times"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots, times in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(block, np.zeros(1 << 16, np.int64))
                own[np.frombuffer(slots, np.uint16)] += np.frombuffer(zlib.decompress(times), np.uint32)
        rows = [{"block": k, "total": int(v.sum()), "sizes": zlib.compress(np.ceil(np.log2(np.maximum(v, 1))).astype(np.uint8).tobytes(), 1)} for k, v in sums.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"block": pa.int32(), "total": pa.int64(), "sizes": pa.binary()}))

    counted = docs.select("text").mapInArrow(count, "block int, slots binary, times binary")
    packed = counted.repartition("block").mapInArrow(pack, "block int, total long, sizes binary").collect()
    sizes = np.zeros((SLOTS >> 16, 1 << 16), np.uint8)
    for r in packed:
        sizes[r.block] = np.frombuffer(zlib.decompress(r.sizes), np.uint8)
    return sizes.ravel(), max(6, math.ceil(math.log2(max(1, sum(r.total for r in packed)) / COMMON)))


def needed(n: int, percent: int) -> int:
    """How many tokens a set of `n` shares at least with any similar set."""
    return -(-percent * n // 100)


def pair_keys(tokens: np.ndarray, missing: int, n: int, percent: int) -> np.ndarray:
    """Keys of pairs among the frequent `tokens` of a set, in order, so that similar sets share one.

    Tokens are dealt into classes, and pairs are made within a class. The prefix
    ends where `missing` of its tokens are not the first of their class: a set that
    lacks fewer tokens has two in common in some class. The number of classes
    follows from a band of set sizes; as similar sets are in the same band or the
    next, each set is indexed under its own and the following one.
    """
    band, keys = math.floor(math.log(n) / math.log(100 / percent)), []
    for b in (band, band + 1):
        least = max(1, math.floor((100 / percent) ** (b - 1)))
        classes = np.uint64(max(1, min(needed(max(least, lowest_linked(percent)), percent) - 1, least * (100 - percent) // 400)))
        own = tokens % classes
        later = np.ones(len(tokens), bool)
        later[np.unique(own, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(later), missing)) + 1
        order = np.argsort(own[:end], kind="stable")
        own, taken = own[:end][order], tokens[:end][order]
        for lag in range(1, len(taken)):
            same = own[lag:] == own[:-lag]
            if not same.any():
                break
            keys.append(mix(mix(taken[:-lag][same]) * np.uint64(3) + taken[lag:][same] + np.uint64(b)))
    return np.concatenate(keys) if keys else tokens[:0]


def lowest_linked(percent: int) -> int:
    """The size of the smallest set that is similar to a different one."""
    return -(-percent // (100 - percent)) if percent < 100 else 1 << 62


def parities(tokens: np.ndarray, bits: int) -> np.ndarray:
    """For each of `bits` classes of tokens, whether it has an odd number, packed into bytes."""
    return np.packbits(np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)


def signature(words: np.ndarray, width: int, sizes: np.ndarray, frequent: int, percent: int) -> tuple[int, int | None, np.ndarray, bytes]:
    """Number of shingles, hash of the set, index keys and sketch of one text's words.

    A bit of the sketch tells whether an odd number of tokens falls on it, so two
    sketches differ in no more bits than their sets differ in tokens.
    """
    if not len(words):
        return 0, None, words, b""
    width = min(width, len(words))
    hashes = runs(words, width)
    common = sizes[(words % np.uint64(SLOTS)).astype(np.int64)]
    least = np.minimum.reduce([common[k : len(hashes) + k] for k in range(width)])
    tokens = np.unique((least.astype(np.uint64) << np.uint64(58)) | (hashes >> np.uint64(6)))
    n, whole = len(tokens), int(mix(np.bitwise_xor.reduce(mix(tokens))[None] + np.uint64(len(tokens)))[0].astype(np.int64))
    sketch = parities(tokens, BITS).tobytes()
    if n < lowest_linked(percent):
        return n, whole, tokens[:0], sketch
    missing = n - needed(n, percent) + 1
    rare = int(np.searchsorted(tokens, np.uint64(frequent << 58)))
    keys = tokens[: min(rare, missing)]
    keys = keys[np.searchsorted(keys, np.uint64(1 << 58)) :]  # a word that occurs once is in no other text
    if rare < missing:
        keys = np.concatenate([keys, pair_keys(tokens[rare:], missing - rare, n, percent)])
    return n, whole, keys, sketch


def marked(docs: DataFrame, counts: tuple[np.ndarray, int], width: int, percent: int) -> DataFrame:
    """row_key, doc_id, n_shingles, node (hash of the set), keys and sketch of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                words, edges = word_hashes(data, offsets)
                counts, nodes, keys, sketches = zip(*(signature(words[a:b], width, *shared.value, percent) for a, b in zip(edges, edges[1:])))
                ends = np.cumsum([0, *map(len, keys)])
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), listed, pa.array(sketches, pa.binary())], ["doc", "n_shingles", "node", "keys", "sketch"])

    keyed = docs.select(F.struct(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id").alias("doc"), "text")
    kind = keyed.schema["doc"].dataType.simpleString()
    out = keyed.mapInArrow(mark, f"doc {kind}, n_shingles long, node long, keys array<long>, sketch binary")
    return staged(out.select("doc.*", "n_shingles", "node", "keys", "sketch"), "shingle-keys")


def candidates(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs a-b within the buckets of `members` (key, block, node, root, n, sketch) that may be similar.

    With `every`, all such pairs of nodes with different roots; else for each node
    the closest of the nodes before it, by sketch, which suffices to join most of a group.
    """

    def slack(one: list, many: list) -> np.ndarray:
        """How far each pair is from being ruled out; below 0 it can't be similar."""
        (n, sketch), (sizes, table) = one, many
        apart = np.bitwise_count(table ^ sketch).sum(1, dtype=np.int64)
        fits = 100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)  # a sketch has too few bits to tell a long set from a short one
        return np.where(fits, (100 - percent) * (sizes + n) - (100 + percent) * apart, -1)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, nodes, roots, sizes, table = None, [], [], np.zeros(64, np.int64), np.zeros((64, BITS // 64), np.uint64)
        for batch in batches:
            out: set[tuple[int, int]] = set()
            sketches = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64).reshape(-1, BITS // 64)
            for i, (key, block, node, root, n) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(5)))):
                if (key, block) != here:
                    here, nodes, roots = (key, block), [], []
                if m := len(nodes):
                    left = slack([n, sketches[i]], [sizes[:m], table[:m]])
                    if every:
                        out.update((nodes[j], node) for j in np.flatnonzero(left >= 0) if roots[j] != root)
                    elif left[best := int(left.argmax())] >= 0 and nodes[best] != node:
                        out.add((nodes[best], node))
                if m == len(sizes):
                    sizes, table = np.concatenate([sizes, sizes]), np.concatenate([table, table])
                nodes.append(node)
                roots.append(root)
                sizes[m], table[m] = n, sketches[i]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    met = members.select("key", "block", "node", "root", "n", "sketch").repartition("key", "block").sortWithinPartitions("key", "block", "node")
    pairs = met.mapInArrow(pair, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return staged(pairs, "similar-pairs")


def texts_of(pairs: DataFrame, docs: DataFrame, about: DataFrame) -> DataFrame:
    """node and text of the nodes in `pairs`. Texts that are in no pair are not shuffled, unless very many are in one."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = staged(about.select("node", "row_key").join(nodes, "node", "left_semi"), "paired-nodes")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return keyed.join(F.broadcast(wanted) if wanted.count() <= SENT else wanted, "row_key").select("node", "text")


def still_likely(pairs: DataFrame, docs: DataFrame, about: DataFrame, width: int, percent: int) -> DataFrame:
    """Leave out pairs of long sets whose second sketches differ in more bits than similar sets differ in tokens.

    The sketches are made for the sets that are in such a pair only.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                bits = [parities(t, LONG_BITS).view(np.int64).tolist() for t in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array([len(t) for t in sets], pa.int64()), pa.array(bits, pa.list_(pa.int64()))], ["node", "n", "bits"])

    with_sizes = pairs
    for side in "ab":
        with_sizes = with_sizes.join(about.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}")), side)
    with_sizes = staged(with_sizes.select("a", "b", (F.least("n_a", "n_b") >= LONG).alias("is_long")), "sized-pairs")
    long = with_sizes.where("is_long").select("a", "b")
    bits = staged(texts_of(long, docs, about).mapInArrow(sketch, "node long, n long, bits array<long>").dropDuplicates(["node"]), "long-sketches")
    for side in "ab":
        long = long.join(bits.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    likely = long.where((100 - percent) * (F.col("n_a") + F.col("n_b")) >= (100 + percent) * apart)
    return staged(with_sizes.where("not is_long").select("a", "b").unionAll(likely.select("a", "b")), "likely-pairs")


def verified(pairs: DataFrame, docs: DataFrame, about: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar. `about` names the row_key of one text for each node.

    The text of `a` goes before those of its partners, so a task holds one set at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            groups, nodes, out = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), batch.column(2).to_pylist(), []
            for first, end, data, offsets in text_blocks(batch.column(3)):
                for i, tokens in enumerate(shingle_sets(data, offsets, width), first):
                    if nodes[i] == groups[i][0]:
                        here, own = groups[i], tokens
                    elif here == groups[i]:
                        both = len(np.intersect1d(own, tokens, assume_unique=True))
                        if 100 * both >= percent * (len(own) + len(tokens) - both):
                            out.append((groups[i][0], nodes[i]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    pairs = still_likely(pairs, docs, about, width, percent)
    part = F.pmod(F.xxhash64("b"), F.lit(64))  # a node with very many partners is compared in several tasks
    dealt = pairs.withColumn("part", part)
    wanted = dealt.select("a", "part", F.col("b").alias("node")).unionAll(dealt.select("a", "part", F.col("a").alias("node")).distinct())
    met = wanted.join(texts_of(pairs, docs, about), "node").select("a", "part", "node", "text", (F.col("a") != F.col("node")).alias("is_partner"))
    met = met.repartition("a", "part").sortWithinPartitions("a", "part", "is_partner").select("a", "part", "node", "text")
    return met.mapInArrow(compare, "a long, b long").distinct()


def similarity_groups(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Group documents joined by chains of links, where similar documents link.

    Two documents link if the distinct `width`-word shingles they share are at least
    `percent` % of those they have together. Letters A-Z count as lower case; a text with fewer
    words is one shingle; a null or wordless text has none and links with nothing.

    Returns row_key (hash of doc_id and text), doc_id, n_shingles, component_id, the
    smallest doc_id of the group, and group_key, which names the group also where
    doc_ids are null and is null without words, for every row of `docs`. Repeated
    rows share a group; a null doc_id never names a group that has another.

    Equal sets are one node from the start, so exact copies cost nothing more. The
    rest is exact in two rounds: the first joins each node to one likely partner
    per bucket, the second tries every pair left between different groups.
    """
    with temporary_tables(docs.sparkSession) as lasting:
        marks = marked(docs, word_counts(docs), width, percent)
        nodes = marks.where("size(keys) > 0").groupBy("node").agg(F.first("keys").alias("keys"), F.first("n_shingles").alias("n"))
        keys = nodes.select("node", "n", F.explode("keys").alias("key")).repartition("key")  # both uses below read the same columns, so Spark shuffles nodes and keys once
        buckets = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("hub"), F.min("n").alias("least"), F.max("n").alias("most"))
        # Most buckets are two texts that share a shingle by chance; few of these are of similar size.
        buckets = buckets.where((F.col("members") > 2) | (F.col("members") == 2) & (100 * F.col("least") >= percent * F.col("most"))).drop("least", "most")
        shared = staged(keys.join(buckets, "key"), "shared-keys")
        involved = shared.select("node").distinct()
        about = staged(marks.join(involved, "node", "left_semi").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key")), "shared-nodes")

        blocks = F.ceil(F.col("members") / BLOCK)
        own = F.pmod(F.xxhash64("node"), blocks)
        first = shared.withColumn("block", F.explode(F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
        first = first.join(about.drop("n"), "node").withColumn("root", F.col("node"))
        links = staged(verified(candidates(first, percent, every=False), docs, about, width, percent), "links")
        roots = staged(components(links), "roots")

        rooted = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = rooted.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
        # Blocks meet in pairs: the pair of blocks i <= j has the number i * blocks + j.
        other = F.sequence(F.lit(0), blocks - 1)
        meeting = F.explode(F.transform(other, lambda j: F.least(own, j) * blocks + F.greatest(own, j)))
        left = candidates(rooted.join(split, "key").join(about.drop("n"), "node").withColumn("block", meeting), percent, every=True).join(links, ["a", "b"], "left_anti")
        more = staged(verified(staged(left, "similar-pairs"), docs, about, width, percent), "links")
        roots = components(links.unionAll(more)) if more.take(1) else roots

        grouped = marks.select("row_key", "doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        names = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
        named = grouped.join(names, "root", "left").select("row_key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("root").alias("group_key"))
        return lasting(named, "similarity-groups")
