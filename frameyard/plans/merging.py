"""Merging duplicate files in the source tables of a store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.operators.analytics import connected_components
from frameyard.operators.storage import with_objects
from frameyard.session import staged, temporary_tables
from frameyard.sources.store import TableStore


class Merge(NamedTuple):
    """`report` has a row per file that replaced others; `unused_objects` are the stored objects that only replaced files used."""

    report: DataFrame
    unused_objects: DataFrame


def files_to_merge(pairs: DataFrame, mediafiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every file of an owner who has several in one set of duplicates, with `kept_id`, the one that stays.

    That is an untrashed one before a trashed one, then the largest, then the one with the smallest id.
    """
    members = connected_components(pairs, "mediafile_1_id", "mediafile_2_id").withColumnRenamed("node", "id")
    files = with_objects(mediafiles.join(members, "id"), inventory.select("object_storage_url", "size_bytes"))
    files = files.withColumn("size", F.coalesce("size_bytes", F.lit(0)))
    best = F.min(F.struct(F.col("trashed_datetime").isNotNull(), -F.col("size"), "id")).getField("id")
    kept = files.groupBy("component", "user_id").agg(best.alias("kept_id"), F.count("*").alias("files")).where("files > 1").drop("files")
    return files.join(kept, ["component", "user_id"]).select("id", "kept_id", "user_id", "object_storage_url", "is_favorite", "size")


def relinked(links: DataFrame, merged: DataFrame, moved: str, other: str) -> DataFrame:
    """Links whose `moved` end was merged, led to the one that stays, each once under its smallest id. Other links stay as they are."""
    mapped = links.join(merged.select(F.col("id").alias(moved), "kept_id"), moved, "left")
    led = mapped.where("kept_id is not null").groupBy(F.col("kept_id").alias(moved), other).agg(F.min("id").alias("id"))
    return mapped.where("kept_id is null").select(links.columns).unionByName(led)


def repaired(pairs: DataFrame, merged: DataFrame) -> DataFrame:
    """Pairs with merged files replaced by the one that stays: smaller id first, no repeats, no pairs of a file with itself."""
    ends = pairs
    for i in (1, 2):
        ends = ends.join(merged.select(F.col("id").alias(f"mediafile_{i}_id"), F.col("kept_id").alias(f"kept_{i}")), f"mediafile_{i}_id", "left")
    one, two = F.coalesce("kept_1", "mediafile_1_id"), F.coalesce("kept_2", "mediafile_2_id")
    return ends.where(one != two).groupBy(F.least(one, two).alias("mediafile_1_id"), F.greatest(one, two).alias("mediafile_2_id")).agg(F.min("id").alias("id"))


def merge_duplicate_files(store: TableStore, inventory: DataFrame) -> Merge:
    """Keep one file per owner and set of duplicates; it takes over albums, tags, pairs and the favourite mark of the others.

    Pairs join files into sets, also through chains and across owners. All changed tables
    are published together. A second run finds nothing to merge.
    """
    files, pairs = store.read("mediafiles"), store.read("duplicates")
    with temporary_tables(store.spark) as lasting:
        merged = staged(files_to_merge(pairs, files, inventory), "merged-files")
        replaced = merged.where("id != kept_id")
        is_replaced = F.col("id") != F.col("kept_id")
        kept = merged.groupBy(F.col("kept_id").alias("id"), "user_id").agg(
            F.count_if(is_replaced).alias("replaced_files"), F.sum(F.when(is_replaced, F.col("size")).otherwise(0)).alias("replaced_bytes"), F.bool_or("is_favorite").alias("any_favorite")
        )
        left = files.join(replaced.select("id"), "id", "left_anti").join(kept.select("id", "any_favorite"), "id", "left")
        links = {"mediafiles_albums": "album_id", "mediafiles_tags": "tag_id"}
        with store.transaction() as tx:
            tx.replace("mediafiles", left.withColumn("is_favorite", F.coalesce("any_favorite", "is_favorite")).select(files.columns))
            for name, column in links.items():
                tx.replace(name, relinked(store.read(name), merged, "mediafile_id", column))
            tx.replace("duplicates", repaired(pairs, merged))

        report = kept
        for name, column in links.items():
            lists = store.read(name).join(kept.select(F.col("id").alias("mediafile_id")), "mediafile_id", "left_semi")
            lists = lists.groupBy(F.col("mediafile_id").alias("id")).agg(F.array_sort(F.collect_set(column)).alias(f"{column}s"))
            report = report.join(lists, "id", "left").withColumn(f"{column}s", F.coalesce(f"{column}s", F.array().cast("array<bigint>")))
        report = report.select(F.col("id").alias("mediafile_id"), "user_id", "replaced_files", "replaced_bytes", F.col("any_favorite").alias("is_favorite"), "album_ids", "tag_ids")
        unused = inventory.join(replaced.select("object_storage_url"), "object_storage_url", "left_semi").join(store.read("mediafiles"), "object_storage_url", "left_anti")
        return Merge(lasting(report, "merge-report"), lasting(unused, "unused-objects"))
