"""Bytes that files take in the object store, by owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frameyard.functions.dates import utc_month
from frameyard.operators.analytics import connected_components


def with_objects(mediafiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Files with size_bytes and content_type of the object at exactly their URL; null without one."""
    return mediafiles.join(inventory, "object_storage_url", "left")


def storage_by_owner(mediafiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Files and bytes per owner and UTC month, from their first upload month through the latest of all.

    Uploads and trashings are summed per owner and month, and running sums are then
    spread over the months until the owner's next change. A file without a known size counts as 0 bytes.
    """
    latest = mediafiles.agg(F.max(utc_month(F.col("uploaded_datetime")))).first()[0]
    size = F.coalesce("size_bytes", F.lit(0))
    uploaded, trashed = utc_month(F.col("uploaded_datetime")), utc_month(F.col("trashed_datetime"))
    zero = F.lit(0).cast("long")

    def event(month, files=zero, size_=zero, trash=zero, video=zero, unsized=zero):
        return F.struct(month.alias("month"), files.alias("files"), size_.alias("bytes"), trash.alias("trashed_bytes"), video.alias("video_bytes"), unsized.alias("unsized_files"))

    is_video = F.lower("content_type").startswith("video/")
    upload = event(uploaded, F.lit(1).cast("long"), size, video=F.when(is_video, size).otherwise(0), unsized=F.col("size_bytes").isNull().cast("long"))
    trash = event(F.when(trashed.isNotNull(), F.greatest(uploaded, trashed)), trash=size)
    totals = ["files", "bytes", "trashed_bytes", "video_bytes", "unsized_files"]
    events = with_objects(mediafiles, inventory).select("user_id", F.inline(F.array(upload, trash))).where(F.col("month") <= F.lit(latest))
    monthly = events.groupBy("user_id", "month").agg(*[F.sum(c).alias(c) for c in totals])

    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(latest))
    running = monthly.select(
        "user_id", F.col("month").alias("changed"), until.alias("until"), F.col("files").alias("new_files"), F.col("bytes").alias("new_bytes"), *[F.sum(c).over(so_far).alias(c) for c in totals]
    )
    filled = running.withColumn("month", F.explode(F.sequence("changed", "until", F.expr("interval 1 month"))))
    is_change = F.col("month") == F.col("changed")
    return filled.select("user_id", "month", F.when(is_change, F.col("new_files")).otherwise(0).alias("added_files"), F.when(is_change, F.col("new_bytes")).otherwise(0).alias("added_bytes"), *totals)


def reclaimable_space(pairs: DataFrame, mediafiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Bytes each owner would free by keeping only their largest file of each set of duplicates.

    Pairs join files into sets, also through chains and across owners.
    """
    members = connected_components(pairs, "mediafile_1_id", "mediafile_2_id").withColumnRenamed("node", "id")
    files = with_objects(mediafiles.join(members, "id"), inventory).withColumn("size", F.coalesce("size_bytes", F.lit(0)))
    sets = files.groupBy("user_id", "component").agg(F.count("*").alias("files"), (F.sum("size") - F.max("size")).alias("spare")).where("files > 1")
    return sets.groupBy("user_id").agg(F.count("*").alias("sets"), F.sum(F.col("files") - 1).alias("spare_files"), F.sum("spare").alias("spare_bytes"))


def reconcile_objects(mediafiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """URLs that only the files have ('lost': there is no object) or only the inventory has ('stray').

    Objects of trashed files should still exist. `files` counts the files with the URL,
    `live_files` those not in the trash; size_bytes is null for lost objects.
    """
    files = mediafiles.groupBy("object_storage_url").agg(F.count("*").alias("files"), F.count_if(F.col("trashed_datetime").isNull()).alias("live_files"))
    objects = inventory.select("object_storage_url", "size_bytes", F.lit(True).alias("is_stored"))
    both = files.join(objects, "object_storage_url", "full_outer").where("files is null or is_stored is null")
    zero = F.lit(0).cast("long")
    return both.select(
        "object_storage_url",
        F.when(F.col("files").isNull(), "stray").otherwise("lost").alias("problem"),
        F.coalesce("files", zero).alias("files"),
        F.coalesce("live_files", zero).alias("live_files"),
        "size_bytes",
    )
