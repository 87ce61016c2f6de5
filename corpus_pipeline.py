"""From raw documents to token files: language, near duplicates, benchmark leaks, source mix, tokens.

Each stage takes the documents that the one before it kept, and returns documents
with the same columns; the last one returns the documents as they stand in the
token files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.llm.decontaminate import find_benchmark_items
from frameyard.llm.jaccard import similarity_groups
from frameyard.llm.jobs import table, tokenizer, words_in
from frameyard.llm.language import UNKNOWN, identify_languages, train
from frameyard.llm.mixing import mix_sources
from frameyard.llm.token_files import read_token_files, write_token_files
from frameyard.session import staged


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the key under which the operators report on a row."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing `lang` is filled in."""
    found = identify_languages(docs, train(docs, F.lit(True)))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("is_ambiguous"))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest doc_id."""
    groups = similarity_groups(docs, width=5, percent=80)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best")
    kept = groups.groupBy(F.coalesce("group_key", "row_key")).agg(best).select("best.row_key")
    return with_row_key(docs).join(kept, "row_key").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark")).select("row_key").distinct()
    return with_row_key(docs).join(leaks, "row_key", "left_anti").select(docs.columns)


def flattened(sources: Sequence[str | None], sizes: Sequence[int]) -> tuple[list[float], float]:
    """Weights that grow slower than the sources, for a mix that takes all of the largest source and repeats smaller ones."""
    weights = [n**0.7 for n in sizes]
    scale = max((n / w for n, w in zip(sizes, weights) if w), default=0.0)
    return weights, sum(min(3 * n, scale * w) for n, w in zip(sizes, weights))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to three times, until the sources have their weights. None is dropped."""
    taken = mix_sources(docs, words_in(), flattened).groupBy("row_key").agg((F.sum("taken") / F.sum("size")).alias("share"))
    copies = F.greatest(F.round(F.coalesce("share", F.lit(1))).cast("int"), F.lit(1))
    mixed = with_row_key(docs).join(taken, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return mixed.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files and list its documents as read back from them."""
    return read_token_files(write_token_files(docs, tokenizer(), end_id=2))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes a table that the next one reads."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
