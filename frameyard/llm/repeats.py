"""Find byte strings that occur more than once in a corpus, with suffix arrays over the places that may repeat.

A repeated string contains the same anchor wherever it stands: the 32-byte piece
of lowest hash. Texts are cut into regions around anchors that occur twice, regions
of one anchor meet in a task, and a suffix array over them finds the repeats.
Strings around very common anchors are counted by hash instead, so that no task
holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.llm.common import RollingHash, mix, text_blocks
from frameyard.session import staged

#: Length of an anchor in bytes.
ANCHOR = 32
#: Strings around an anchor with more occurrences than this are counted by hash.
BUSY = 20_000
#: Distinct region text that one suffix array covers, at least, in bytes.
CHUNK = 1 << 20

_rolling = RollingHash()


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of `length`-byte strings with one anchor: text, first start, end of starts, anchor's place, anchor's hash.

    Places count from the beginning of the block.
    """
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    width, n = length - ANCHOR + 1, len(data) - ANCHOR + 1
    if len(data) < length:
        return none
    places = np.arange(n)
    hashes = _rolling.slices(_rolling.prefixes(data), places, places + ANCHOR)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)  # equal pieces: the first one
    padded = np.append(order, np.full(-n % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    starts = np.arange(n - width + 1)
    least = (np.minimum(behind[: len(starts)], ahead[width - 1 : width - 1 + len(starts)]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    starts, least, text = starts[inside], least[inside], text[inside]
    if not len(starts):
        return none
    first = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(text) != 0) | (np.diff(starts) != 1)]))
    last = np.append(first[1:], len(starts)) - 1
    return text[first], starts[first], starts[last] + 1, least[first], hashes[least[first]]


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The `starts` in order of the `length` bytes that follow, and which of them share these bytes with the one before.

    Ranks of 8 bytes are doubled to ranks of 16, 32 and so on.
    """
    n, size = len(data), 8
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : n + k]
    rank = np.unique(key, return_inverse=True)[1].astype(np.int64)
    while 2 * size <= length:
        rank = np.unique((rank << 32) | np.append(rank[size:], np.zeros(min(size, n), np.int64))[:n], return_inverse=True)[1].astype(np.int64)
        size *= 2
    key = (rank[starts] << 32) | rank[starts + length - size]
    order = np.argsort(key, kind="stable")
    key = key[order]
    return order, np.concatenate([[False], key[1:] == key[:-1]])


def previous_factors(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The longest-previous-factor array: how much of each string is found at a smaller position.

    `position`: where the strings begin, in suffix order; `common`: the prefix that each shares
    with the one before (0 for the first). Of all strings at smaller positions, the nearest before
    and after it in suffix order share most with a string, and a stack finds both.
    """
    longest, stack = [0] * len(position), []
    for i, (here, shared) in enumerate(zip([*position.tolist(), -1], [*common.tolist(), 0])):
        while stack and stack[-1][0] > here:
            _, later, below = stack.pop()
            longest[later] = max(longest[later], shared)
            shared = min(shared, below)
        if i < len(longest):
            longest[i] = shared
            stack.append((here, i, shared))
    return np.array(longest, np.int64)


def repeated(data: np.ndarray, starts: np.ndarray, position: np.ndarray, copies: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which `starts` begin a string of `length` bytes that also begins elsewhere, or, with `keep_first`, earlier.

    `position` orders the starts; `copies` tells how many places each stands for. Common
    prefixes shorter than `length` count as none.
    """
    order, same = suffix_order(data, starts, length)
    out = np.zeros(len(starts), bool)
    if keep_first:
        out[order] = previous_factors(position[order], np.where(same, length, 0)) >= length
    else:
        out[order] = np.add.reduceat(copies[order], np.flatnonzero(~same))[np.cumsum(~same) - 1] > 1
    return out


def settle(regions: list[tuple], length: int, keep_first: bool) -> list[tuple[int, int, int, int]]:
    """Repeated runs of starts in `regions` of whole anchors: text key, n_bytes, first start, end of starts.

    A region: anchor, text key, n_bytes, text's place in the corpus, first start, bytes. Regions with equal
    bytes repeat each other throughout, so a suffix array covers just one of them.
    """
    alike: dict[tuple, list[int]] = {}
    for i, r in enumerate(regions):
        alike.setdefault((r[0], r[5]), []).append(i)
    kinds = list(alike.items())
    by_anchor: dict[int, int] = {}
    for (anchor, _), _ in kinds:
        by_anchor[anchor] = by_anchor.get(anchor, 0) + 1
    found = []

    def add(i: int, flags: np.ndarray) -> None:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
        found.extend((regions[i][1], regions[i][2], regions[i][4] + int(a), regions[i][4] + int(b)) for a, b in zip(edges[::2], edges[1::2]))

    place = lambda i: (regions[i][3], regions[i][1], regions[i][4])
    compared = []
    for (anchor, text), same in kinds:
        everywhere = np.ones(len(text) - length + 1, bool)
        first = min(same, key=place)
        if len(same) > 1:
            for i in same:
                if i != first or not keep_first:
                    add(i, everywhere)
        if by_anchor[anchor] > 1 and (keep_first or len(same) == 1):
            compared.append((first, text, len(same)))
        elif by_anchor[anchor] > 1:
            compared.append((None, text, len(same)))
    if compared:
        data = np.frombuffer(b"".join(t for _, t, _ in compared), np.uint8)
        sizes = np.array([len(t) for _, t, _ in compared])
        spans, bases = sizes - length + 1, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(compared)), spans)
        edges = np.cumsum(spans) - spans
        starts = np.arange(spans.sum()) - edges[owner] + bases[owner]
        ranks = np.zeros(len(compared), np.int64)
        if keep_first:
            ranks[sorted(range(len(compared)), key=lambda c: place(compared[c][0]))] = np.arange(len(compared))
        flags = repeated(data, starts, (ranks[owner] << 32) | (starts - bases[owner]), np.array([c for _, _, c in compared])[owner], length, keep_first)
        for (i, _, _), edge, span in zip(compared, edges, spans):
            if i is not None:
                add(i, flags[edge : edge + span])
    return found


def keyed(docs: DataFrame) -> DataFrame:
    """Add text_key and n_bytes, which together name a text, and row_key, which names a row by doc_id and text."""
    return docs.withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "row_key": F.xxhash64("doc_id", "text")})


def anchor_places(texts: DataFrame, length: int) -> DataFrame:
    """anchor, text_key, and the number of regions of each anchor of each of the `texts` (text_key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(1)):
                text, _, _, _, hashes = anchored(data, offsets, length)
                once, times = np.unique(mix(hashes) + text.astype(np.uint64), return_index=True, return_counts=True)[1:]
                columns = [pa.array(hashes[once].view(np.int64)), batch.column(0).take(pa.array(text[once] + first)), pa.array(times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key", "times"])

    return texts.select("text_key", "text").mapInArrow(find, "anchor long, text_key long, times int")


def listed(anchors: pa.ListArray, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which runs have an anchor that is in the list of their text."""
    values = np.array(anchors.flatten().to_numpy(zero_copy_only=False), np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy(zero_copy_only=False))
    return np.isin(mix(hashes) + text.astype(np.uint64), mix(values) + owner.astype(np.uint64))


def regions(texts: DataFrame, length: int) -> DataFrame:
    """The regions of `texts` (text_key, n_bytes, place, anchors, text) around the anchors listed with each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, places = (batch.column(i).to_pylist() for i in range(3))
            for first, end, data, offsets in text_blocks(batch.column(4)):
                text, starts, ends, _, hashes = anchored(data, offsets, length)
                rows, raw = [], data.tobytes()
                for r in np.flatnonzero(listed(batch.column(3).slice(first, end - first), text, hashes)):
                    i, a, b = int(text[r]), int(starts[r]), int(ends[r])
                    rows.append((int(hashes[r].view(np.int64)), keys[first + i], sizes[first + i], places[first + i], a - int(offsets[i]), raw[a : b + length - 1]))
                if rows:
                    kinds = [pa.int64()] * 5 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "text_key", "n_bytes", "place", "start", "bytes"])

    return texts.select("text_key", "n_bytes", "place", "anchors", "text").mapInArrow(cut, "part long, text_key long, n_bytes long, place long, start long, bytes binary")


def strings(texts: DataFrame, length: int) -> DataFrame:
    """Every string of `length` bytes of `texts` (text_key, n_bytes, place, busy, text) around the busy anchors listed with each.

    A string is named by its anchor and its hash.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(4)):
                text, starts, ends, _, hashes = anchored(data, offsets, length)
                runs = np.flatnonzero(listed(batch.column(3).slice(first, end - first), text, hashes))
                spans, prefixes = (ends - starts)[runs], _rolling.prefixes(data)
                edges = np.append(0, np.cumsum(spans))
                for at in range(0, int(edges[-1]), 1 << 16):
                    nth = np.arange(at, min(at + (1 << 16), edges[-1]))
                    own = np.searchsorted(edges, nth, "right") - 1
                    run, begin = runs[own], starts[runs[own]] + nth - edges[own]
                    rows = pa.array(text[run] + first)
                    named = [pa.array(h.view(np.int64)) for h in (hashes[run], _rolling.slices(prefixes, begin, begin + length))]
                    yield pa.RecordBatch.from_arrays([*named, *(batch.column(i).take(rows) for i in range(3)), pa.array(begin - offsets[text[run]])], ["anchor", "string", "text_key", "n_bytes", "place", "start"])

    return texts.select("text_key", "n_bytes", "place", "busy", "text").mapInArrow(cut, "anchor long, string long, text_key long, n_bytes long, place long, start long")


def common_repeats(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """What `repeats` returns, for the strings around busy anchors.

    Equal strings are counted before they are shuffled, and only those found more than once are joined back.
    """
    found = strings(texts.where(F.size("busy") > 0), length)
    where = F.struct("place", "text_key", "start")
    tally = [F.count("*").alias("n"), *([F.min(where).alias("head")] if keep_first else [])]
    # Staged, so that a short list is known to be short and is sent to the strings.
    several = staged(found.groupBy("anchor", "string").agg(*tally).where("n > 1").drop("n"), "common-strings")
    again = found.join(several, ["anchor", "string"])
    if keep_first:
        again = again.where(where != F.col("head"))
    return again.select("text_key", "n_bytes", F.col("start").alias("first"), (F.col("start") + 1).alias("last"))


def repeats(found: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """text_key, n_bytes, first and last start (exclusive) of the repeated strings in `found` regions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], {}, 0

        def settled() -> pa.RecordBatch:
            out = settle(held, length, keep_first)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["text_key", "n_bytes", "first", "last"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= CHUNK and row[0] != held[-1][0]:
                    yield settled()
                    held, texts, size = [], {}, 0
                text = texts.setdefault(row[5], row[5])
                size += len(text) if text is row[5] else 32
                held.append((*row[:5], text))
        if held:
            yield settled()

    return found.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "text_key long, n_bytes long, first long, last long")


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """The bytes covered by strings of `length` bytes that occur elsewhere in the corpus.

    With `keep_first` a string's earliest occurrence, by the smallest doc_id of its
    text and then by place, is left alone; else all of them count. Strings never
    cross texts, overlapping ones count, and all are judged on the input.

    Returns a row for each distinct text that has such bytes: text_key and n_bytes
    (as `keyed` gives them to documents), copies, spans (start and end of each run, in
    UTF-8 bytes) and kept (the other bytes, joined). With `keep_first` the row is about
    the text's first copy; the later copies are repeats throughout. Null texts and
    those shorter than `length` have no row; an empty table gives none. `length`
    is 63 or more.
    """
    texts = keyed(docs).where(F.col("n_bytes") >= length)
    named = ["text_key", "n_bytes"]
    distinct = staged(texts.groupBy(*named).agg(F.min("row_key").alias("row_key"), F.min(F.col("doc_id").cast("long")).alias("place"), F.count("*").alias("copies")), "distinct-texts")
    anchors = staged(anchor_places(texts, length), "anchors")
    # Copies of a text have the same anchors, which don't count as repeats here.
    shared = anchors.groupBy("anchor").agg(F.min("text_key").alias("lo"), F.max("text_key").alias("hi"), F.max("times").alias("times"), F.sum("times").alias("n")).where("lo <> hi or times > 1").select("anchor", (F.col("n") > BUSY).alias("is_busy"))
    listed = anchors.select("anchor", "text_key").join(shared, "anchor").groupBy("text_key").agg(F.collect_set(F.when(~F.col("is_busy"), F.col("anchor"))).alias("anchors"), F.collect_set(F.when(F.col("is_busy"), F.col("anchor"))).alias("busy"))
    about = distinct.join(listed, "text_key").withColumn("place", F.coalesce("place", F.lit((1 << 63) - 1)))
    involved = staged(texts.select("row_key", "text").join(about, "row_key").dropDuplicates(["row_key"]), "texts-with-repeats")
    found = repeats(regions(involved, length), length, keep_first).unionByName(common_repeats(involved, length, keep_first))
    spans = found.groupBy(*named).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                data, merged = text.encode(), []
                for run in sorted((r["first"], r["last"]) for r in runs):
                    end = run[1] + length - 1
                    if merged and run[0] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": run[0], "end": end})
                edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(data)]
                spans.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind), pa.array(kept, pa.binary())], ["text_key", "n_bytes", "copies", "spans", "kept"])

    schema = "text_key long, n_bytes long, copies long, spans array<struct<start:long,end:long>>, kept binary"
    single = involved if keep_first else involved.where("copies = 1")
    out = single.select(*named, "copies", "text").join(spans, named).mapInArrow(cover, schema)
    if keep_first:
        return out
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return out.unionByName(distinct.where("copies > 1").select(*named, "copies", whole.alias("spans"), F.lit(b"").alias("kept")))
