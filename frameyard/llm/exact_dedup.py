"""Exact duplicates by sorting whole texts, so that equal ones stand side by side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from frameyard.session import staged


#: Texts are ordered by this many characters, then by digest, so that range bounds stay small whatever the texts' length.
PREFIX = 32


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it; one row per document once its run of equal texts has ended.

    Of a run that goes on, only ids and digests are held. The first and the last
    run may go on in the next partition and are marked as `at_edge`.
    """
    part = TaskContext.get().partitionId()
    last, held, is_first_run = None, [], True

    def ended(pieces: list[pa.RecordBatch], starts: np.ndarray, is_last: bool = False) -> pa.RecordBatch:
        rows = pa.Table.from_batches(pieces).combine_chunks()
        sizes = np.diff(np.append(starts, len(rows)))
        first = np.repeat(starts, sizes)
        edge = np.zeros(len(rows), bool) | is_last
        if is_first_run:
            edge[: sizes[0]] = True
        ids = rows["doc_id"].combine_chunks()
        columns = [ids, ids.take(pa.array(first)), pa.array(np.repeat(sizes, sizes)), pa.array(np.arange(len(rows)) == first), rows["digest"].combine_chunks(), pa.array(np.full(len(rows), part, np.int32)), pa.array(edge)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "keep_id", "group_size", "is_first", "text_sha256", "part", "at_edge"])

    for batch in batches:
        if not len(batch):
            continue
        texts, rows = batch.column(2), batch.select(["doc_id", "digest"])
        changes = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(last is None or texts[0].as_py() != last, changes))
        last = texts[len(texts) - 1].as_py()
        if len(starts) and (held or len(starts) > 1):
            before = sum(map(len, held))
            yield ended([*held, rows.slice(0, starts[-1])], np.append([0] if held else [], starts[:-1] + before).astype(np.int64))
            held, is_first_run = [], False
        held.append(rows.slice(starts[-1] if len(starts) else 0))
    if held:
        yield ended(held, np.zeros(1, np.int64), is_last=True)


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are the same but for the length and kind of white space.

    Returns one row per document: doc_id, keep_id (the smallest doc_id with that
    text), group_size, kept (true for one row of each group) and text_sha256 of
    the text with each run of white space replaced by one space.

    A null text is an empty one. A null doc_id comes after all others, so it stays
    only where the whole group has none. Of repeated rows one is kept. Other
    columns of `docs` are ignored, and no documents give no rows.

    Rows are ordered by text and then doc_id, in ranges with sampled bounds. A text
    that a third of all documents share therefore fills several ranges; the runs
    at their edges, two per range, are put together afterwards.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normal.alias("text")).select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    order = [F.left("text", F.lit(PREFIX)), F.col("digest"), F.col("doc_id").asc_nulls_last()]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = staged(ordered.mapInArrow(_mark_runs, "doc_id long, keep_id long, group_size long, is_first boolean, text_sha256 string, part int, at_edge boolean"), "text-runs")

    edges = runs.where("at_edge and is_first").groupBy("text_sha256")
    edges = edges.agg(F.min("keep_id").alias("least"), F.sum("group_size").alias("total"), F.min("part").alias("first_part"))
    whole = runs.join(F.broadcast(edges), "text_sha256", "left")
    return whole.select(
        "doc_id",
        F.coalesce("least", "keep_id").alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("is_first") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )
