"""How quality filters interact: what each removes alone, after others, and on average over all orders.

Four filters look at one text. The fifth, exact duplicates, needs all of them:
texts are dealt by their beginnings into compressed tries, where equal texts end
at the same node.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
#: A trie holds about this many bytes of text.
TRIE_BYTES = 4 << 20
#: Texts are dealt by at most this many different beginnings; beyond, those of one beginning are dealt by hash.
MAX_RANGES = 4096
#: Tries are dealt over at most this many tasks, which build one at a time.
MAX_TASKS = 1 << 15
#: Beginnings are compared up to this many characters.
MAX_PREFIX = 512

UPPER, MARKS, CONTINUED = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def words_of(text: bytes, slice_bytes: int = 1 << 20) -> tuple[int, int]:
    """Number of words and of distinct words, counted in slices so that long texts need no list of all words."""
    total, distinct, at = 0, set(), 0
    while at < len(text):
        gap = SPACE.search(text, at + slice_bytes)
        end = gap.start() if gap else len(text)
        words = text[at:end].split()  # bytes split at exactly the characters of SPACE
        total += len(words)
        distinct.update(words)
        at = end
    return total, len(distinct)


def failures(text: bytes) -> int:
    """Which of filters A to D a text fails, one bit each.

    A: fewer than 50 words. B: less than 65 % of the words are distinct. C: more than
    5 % of the characters are capitals A-Z. D: holds any of # $ % & * |.
    """
    words, distinct = words_of(text)
    capitals = len(text) - len(text.translate(None, UPPER))
    characters = len(text.translate(None, CONTINUED))
    fails = (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * characters, len(text.translate(None, MARKS)) < len(text))
    return sum(1 << k for k, f in enumerate(fails) if f)


class Node:
    """A node of a compressed trie: the text on the edge to it, what follows, and the rows with the smallest id that end here."""

    __slots__ = ("label", "next", "least", "rows")

    def __init__(self, label: bytes) -> None:
        self.label, self.next, self.least, self.rows = label, {}, None, []


def find_or_add(root: Node, text: bytes) -> Node:
    """The node where `text` ends."""
    node, at = root, 0
    while at < len(text):
        child = node.next.get(text[at])
        if child is None:
            child = node.next[text[at]] = Node(text[at:])
            return child
        if not text.startswith(child.label, at):
            shared, most = 1, min(len(child.label), len(text) - at)
            while shared < most:
                half = (shared + most + 1) // 2
                shared, most = (half, most) if text.startswith(child.label[shared:half], at + shared) else (shared, half - 1)
            fork = node.next[text[at]] = Node(child.label[:shared])
            child.label = child.label[shared:]
            fork.next[child.label[0]] = child
            child = fork
        node, at = child, at + len(child.label)
    return node


def terminals(root: Node) -> Iterator[Node]:
    """All nodes where a text ends."""
    left = [root]
    while left:
        node = left.pop()
        left += node.next.values()
        if node.rows:
            yield node


def text_ranges(docs: DataFrame, samples_per_range: int = 16) -> tuple[list[bytes], list[int]]:
    """Ascending beginnings that cut all texts into ranges of similar size, and into how many tries each range is dealt.

    Bounds are quantiles of a sample of at most 16 beginnings per range. Each is cut to the
    shortest one that still sorts after the sample before it. A beginning that
    fills several ranges makes one, with as many tries.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    tries = max(1, -(-total // TRIE_BYTES))
    ranges = min(tries, MAX_RANGES)
    if ranges == 1:
        return [], [1]
    wanted = samples_per_range * ranges
    sample = docs.where(F.rand(7) < wanted / max(rows, 1)).select(F.left(F.coalesce("text", F.lit("")), F.lit(MAX_PREFIX)).alias("start")).limit(2 * wanted)
    starts = sorted(r.start.encode() for r in sample.collect())
    bounds, deals = [], [1]
    for k in range(1, ranges):
        at = k * len(starts) // ranges
        if not at or starts[at] == starts[at - 1] or (bounds and starts[at] < bounds[-1]):
            deals[-1] += 1
            continue
        before, here = starts[at - 1], starts[at]
        same = next((i for i, (a, b) in enumerate(zip(before, here)) if a != b), len(before))
        bounds.append(here[: same + 1])
        deals.append(1)
    return bounds, [d * -(-tries // ranges) for d in deals]


def failed_filters(docs: DataFrame, source: str = "source") -> DataFrame:
    """doc_id, part (the source, null as an empty string) and `failed`, one bit per filter in the order ABCDE, of every document.

    A document fails E if a smaller doc_id has exactly its text; a null doc_id counts
    as larger than any other. A null text is an empty one. Repeated rows fail alike.

    Equal texts that meet in one batch are settled there, so of a text that fills a
    third of the corpus only one row per batch is shuffled with its text.
    """
    bounds, deals = text_ranges(docs)
    first_trie = np.cumsum([0, *deals]).tolist()
    no_id = (1 << 63) - 1

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(no_id).to_pylist()
            texts = batch.column(2).cast(pa.binary()).fill_null(b"").to_pylist()
            least: dict[bytes, int] = {}
            for i, t in zip(ids, texts):
                least[t] = min(i, least.get(t, i))
            masks = {t: failures(t) for t in least}
            tries, failed, sent = [], [], []
            for k, (i, t) in enumerate(zip(ids, texts)):
                settled = i > least[t]
                failed.append(masks[t] | (DUPLICATE if settled else 0))
                sent.append(None if settled else t)
                place = bisect_right(bounds, t)
                tries.append(-1 - k if settled else first_trie[place] + zlib.crc32(t) % deals[place])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(tries, pa.int32()), pa.array(sent, pa.binary())], ["doc_id", "part", "failed", "trie", "text"]
            )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.string(), pa.int32()))], ["doc_id", "part", "failed"])

        here, root = None, Node(b"")
        for batch in batches:
            done = []
            for doc_id, part, failed, trie, text in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if trie != here:
                    done += (r for node in terminals(root) for r in node.rows)
                    here, root = trie, Node(b"")
                row = (doc_id, part, failed)
                if text is None:
                    done.append(row)
                    continue
                node, own = find_or_add(root, text), no_id if doc_id is None else doc_id
                if node.least is None or own <= node.least:
                    if own != node.least:
                        done += ((i, p, f | DUPLICATE) for i, p, f in node.rows)
                        node.least, node.rows = own, []
                    node.rows.append(row)
                else:
                    done.append((doc_id, part, failed | DUPLICATE))
            if done:
                yield rows(done)
        if left := [r for node in terminals(root) for r in node.rows]:
            yield rows(left)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("part"), F.col("text"))
    screened = columns.mapInArrow(screen, "doc_id long, part string, failed int, trie int, text binary")
    tasks = min(max(first_trie[-1], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), MAX_TASKS)
    dealt = screened.repartitionById(tasks, F.pmod("trie", F.lit(tasks))).sortWithinPartitions("trie")
    return dealt.mapInArrow(settle, "doc_id long, part string, failed int")


def interactions(counts: np.ndarray) -> Iterator[tuple]:
    """Rows of the audit for one part, from `counts`: for each set of failed filters the documents, the good and the toxic ones."""
    masks = np.arange(1 << len(FILTERS))
    members = np.bitwise_count(masks)
    alone = [int(counts[1 << k, 0]) for k in range(len(FILTERS))]
    # A filter removes a document in the share of orders in which it comes before the others that the document fails.
    orders = 120
    shapley = [int((counts[masks >> k & 1 == 1, 0] * (orders // members[masks >> k & 1 == 1])).sum()) for k in range(len(FILTERS))]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            own, earlier = masks >> k & 1 == 1, masks & before != 0
            removed = counts[own & ~earlier].sum(0)
            redundant = int(counts[own & earlier, 0].sum())
            before |= 1 << k
            kept = int(counts[masks & before == 0, 0].sum())
            yield "".join(FILTERS[i] for i in order), step, kept, int(removed[0]), redundant, alone[k], int(removed[1]), int(removed[2]), shapley[k]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply filters A to E in all 120 orders to each source, and tell what every step removes.

    `labels` has doc_id, quality and toxic (1: good, toxic), for some documents;
    of repeated labels the largest count. Returns for each part, filter_order and
    step: kept, removed, redundant (fail here, but went earlier), unique_fails (fail
    nothing else), good_lost, toxic_lost and shapley (removed by the step's filter,
    summed over all orders). No documents give no rows. The filters are described
    at `failures` and `failed_filters`.

    Documents are reduced to one row per part and set of failed filters, from which all orders follow.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
    counted = counted.agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
        for part, sets in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            counts = np.zeros((1 << len(FILTERS), 3), np.int64)
            for s in sets:
                counts[s["failed"]] = s["n"], s["good"], s["toxic"]
            rows = list(zip(*interactions(counts)))
            kinds = [pa.string(), pa.int32()] + [pa.int64()] * 7
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows[0])), *(pa.array(c, k) for c, k in zip(rows, kinds))], ["part", *names])

    return parts.mapInArrow(audit, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
