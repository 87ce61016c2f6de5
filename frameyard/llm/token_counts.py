"""Token counts of texts, merging only the words that are not one token."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.llm.encoding import whole_tokens, word_table

def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for every row of `docs`.

    The counts are those of the tokenizers library without added begin or end
    tokens. Words proved to be one token, the bulk of a text, are counted by
    looking them up; the library merges the others. A null text counts as empty;
    repeated rows and null ids are counted like any other. Only doc_id and text
    are read, nothing is shuffled, and each text is counted in one piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {w: 1 for w in whole_tokens(tokenizer_json)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, known = shared.value
        values_of = word_table(text, None, known).values_of
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                counts = [sum(values_of(t)) if t else 0 for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    sized = docs.select("doc_id", "text")
    counted = sized.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc_id"), "text")
    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(count, f"doc_id {kind}, n_tokens long").select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
