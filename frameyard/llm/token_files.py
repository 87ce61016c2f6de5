"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each part of the corpus in order of doc_id,

* `<part>.ids`: the token ids, unsigned, little-endian, 16 bits if the vocabulary allows, else 32;
* `<part>.offsets`: for each document where its ids start in the part, and the end, as 64-bit integers;
* `<part>.docs`: the doc_id of each document, as 64-bit integers; the smallest integer stands for null.

The table of parts adds `start`, the number of ids in all parts before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frameyard.llm.encoding import load, whole_tokens, word_table
from frameyard.session import new_location, staged

NULL_ID = np.iinfo(np.int64).min

def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI, local or remote."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers: mapped into memory where the file system is local, else read."""
    if not store.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_stream(path) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int | None = None, folder: str | None = None) -> DataFrame:
    """Encode every text, append `end_id` to each, and write the files described above.

    `folder` is one that all executors reach (default: a new one in the session's
    shared folder). Returns the table of parts: part, path, kind, docs, tokens,
    start. Documents are dealt by ranges of doc_id, ties by text, so neither a
    null nor a repeated id gathers in one task. A null text is an empty one. A
    task that runs again writes new files, and only those of the task that
    succeeded are in the table. `start` comes from prefix sums over the parts.
    """
    spark = docs.sparkSession
    folder = folder or new_location(spark, "token-files")
    kind = "<u2" if max(load(tokenizer_json).get_vocab_size() - 1, end_id or 0) < 1 << 16 else "<u4"
    known = {w: np.array([i], kind).tobytes() for w, i in whole_tokens(tokenizer_json).items()}
    shared = spark.sparkContext.broadcast((tokenizer_json, known))
    end = b"" if end_id is None else np.array([end_id], kind).tobytes()
    width = np.dtype(kind).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, known = shared.value
        values_of, task = word_table(text, kind, known).values_of, TaskContext.get()
        name, ids, offsets, file = f"{task.partitionId():06d}-{task.taskAttemptId()}", [], [0], None
        store, top = _open(folder)
        for batch in batches:
            if file is None:
                store.create_dir(top, recursive=True)
                file = store.open_output_stream(f"{top}/{name}.ids")
            for at in range(0, len(batch), 256):
                for t in batch.column(1).slice(at, 256).to_pylist():
                    data = b"".join(values_of(t) if t else ()) + end
                    file.write(data)
                    offsets.append(offsets[-1] + len(data) // width)
            ids.append(batch.column(0).cast(pa.int64()).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
        if file is not None:
            file.close()
            for suffix, numbers in (("offsets", np.array(offsets, "<i8")), ("docs", np.concatenate(ids or [np.zeros(0)]).astype("<i8"))):
                with store.open_output_stream(f"{top}/{name}.{suffix}") as out:
                    out.write(numbers.tobytes())
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": f"{folder}/{name}", "kind": kind, "docs": len(offsets) - 1, "tokens": offsets[-1]}])

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    parts = staged(ordered.select("doc_id", "text").mapInArrow(write, "part long, path string, kind string, docs long, tokens long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    return parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document of the files in `parts`: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in b.to_pylist()):
            store, path = _open(part["path"])
            ids, offsets, docs = (_mapped(store, f"{path}.{s}", k) for s, k in (("ids", part["kind"]), ("offsets", "<i8"), ("docs", "<i8")))
            for at in range(0, len(docs), 10_000):
                edges, own = offsets[at : at + 10_001], np.asarray(docs[at : at + 10_000])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NULL_ID), pa.array(part["start"] + edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # Given a number, as the planner would merge a table this small into one task.
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
