"""Corpus jobs over a folder of `<table>.parquet` tables. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.llm.common import WORD
from frameyard.llm.decontaminate import find_benchmark_items
from frameyard.llm.exact_dedup import group_equal_texts
from frameyard.llm.filter_audit import audit_filters
from frameyard.llm.jaccard import similarity_groups
from frameyard.llm.language import identify_languages, train
from frameyard.llm.line_dedup import remove_site_boilerplate
from frameyard.llm.mixing import mix_sources
from frameyard.llm.neighbours import search
from frameyard.llm.repeats import keyed, repeated_spans
from frameyard.llm.sharding import shard_by_size
from frameyard.llm.token_counts import count_tokens
from frameyard.llm.token_files import read_token_files, write_token_files
from frameyard.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Contents of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def words_in(text: str = "text") -> F.Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def page_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats on many pages."""
    return remove_site_boilerplate(table(spark, folder, "pages"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes; equal texts go to one shard where it can hold them.

    A document weighs its UTF-8 bytes plus 1. `grown_shard` is null: shards by size are laid out anew for another count.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    docs = table(spark, folder, "documents").select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("key"))
    placed = shard_by_size(docs, F.col("key"), F.col("doc_id"), F.col("size"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, directly or through a chain."""
    return similarity_groups(table(spark, folder, "documents"), width=3, percent=90).select("doc_id", "n_shingles", "component_id")


def cyclic_weights(sources: Sequence[str | None], sizes: Sequence[int]) -> tuple[list[float], float]:
    """Weights 1, 2, 3, 1, ... for a mix as large as all sources together."""
    return [i % 3 + 1.0 for i in range(len(sources))], float(sum(sizes))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    mixed = mix_sources(table(spark, folder, "documents"), words_in(), cyclic_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, folder: str, length: int = 200) -> DataFrame:
    """What is left of each document without the bytes of 200-byte strings that stand anywhere else."""
    docs = keyed(table(spark, folder, "documents")).select("doc_id", "text_key", "n_bytes", F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole"))
    spans = repeated_spans(table(spark, folder, "documents"), length, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    spans = spans.select("text_key", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("left"))
    zero = F.lit(0).cast("long")
    return docs.join(spans, ["text_key", "n_bytes"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("left", "whole").alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = train(docs, ~F.col("held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score", "is_ambiguous")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer(), limit=512)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files, and list each document as read back from them."""
    return read_token_files(write_token_files(table(spark, folder, "documents"), tokenizer(), end_id=2))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their first 32 principal components, each with variance 1."""
    return whiten(table(spark, folder, "embeddings"), limit=32)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, step by step, in all 120 orders."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one with the smallest id of those that have its text but for white space."""
    return group_equal_texts(table(spark, folder, "documents"))
