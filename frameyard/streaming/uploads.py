"""Structured Streaming over the upload feed, as it grows file by file.

Both jobs read a folder of feed files incrementally (`maxFilesPerTrigger`),
keep their state in Spark's state store and write each micro-batch's updated
rows under a folder named for the batch id, so a replayed batch overwrites
its own output and a restart from the checkpoint neither loses nor repeats
rows. The final result is the latest update of every key.

* `stream_ingest_uploads`: one typed row per file URL, the first by
  (user_email, not favourite first, untrashed first, upload time); rows that
  cannot be typed go to a quarantine folder.
* `stream_daily_upload_counts`: distinct files per (uploader email, UTC upload
  day). Without a watermark the per-day state is kept until the stream ends,
  so late rows still count in their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameyard.functions.dates import utc_date
from frameyard.functions.parsing import parse_bool, parse_timestamp
from frameyard.schemas import feed_schema


def _typed(stream: DataFrame) -> DataFrame:
    blank_trash = F.col("trashed_datetime").isNull() | (F.col("trashed_datetime") == "")
    return stream.select(
        "*",
        parse_bool(F.col("is_favorite")).alias("t_favorite"),
        F.when(blank_trash, F.lit(None).cast("timestamp")).otherwise(parse_timestamp(F.col("trashed_datetime"))).alias("t_trashed"),
        parse_timestamp(F.col("uploaded_datetime")).alias("t_uploaded"),
        blank_trash.alias("t_untrashed"),
    )


def _valid(typed: DataFrame) -> F.Column:
    return (
        F.col("user_email").isNotNull()
        & F.col("object_storage_url").isNotNull()
        & F.col("t_favorite").isNotNull()
        & F.col("t_uploaded").isNotNull()
        & (F.col("t_untrashed") | F.col("t_trashed").isNotNull())
    )


def batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _read_feed(spark: SparkSession, feed_dir: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(feed_schema("feed_users_mediafiles")).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)


def latest(spark: SparkSession, path: str, key: list[str], schema_cols: list[str]) -> DataFrame:
    updates = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return updates.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*schema_cols)


def stream_ingest_uploads(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the upload stream over everything available, then return one typed row per URL.

    Quarantined rows are under `<out_dir>/quarantine`, checkpoints under `<out_dir>/_checkpoints`.
    """
    typed = _typed(_read_feed(spark, feed_dir, files_per_trigger))
    good = typed.where(_valid(typed))
    bad = typed.where(~_valid(typed)).select(*feed_schema("feed_users_mediafiles").names)
    winner = F.min(
        F.struct(
            F.col("user_email"),
            F.col("t_favorite").alias("is_favorite"),
            F.col("t_trashed").alias("trashed_datetime"),
            F.col("t_uploaded").alias("uploaded_datetime"),
        )
    )
    best = good.groupBy("object_storage_url").agg(winner.alias("w")).select("object_storage_url", "w.*")
    q1 = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/files")
        .foreachBatch(batch_writer(f"{out_dir}/files"))
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        bad.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .foreachBatch(batch_writer(f"{out_dir}/quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()
    cols = ["object_storage_url", "user_email", "is_favorite", "trashed_datetime", "uploaded_datetime"]
    return latest(spark, f"{out_dir}/files", ["object_storage_url"], cols)


def stream_daily_upload_counts(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the per-day count stream over everything available, then return the final counts."""
    typed = _typed(_read_feed(spark, feed_dir, files_per_trigger))
    ok = typed.where(F.col("user_email").isNotNull() & F.col("object_storage_url").isNotNull() & F.col("t_uploaded").isNotNull())
    seen = ok.select("user_email", utc_date(F.col("t_uploaded")).alias("upload_date"), "object_storage_url").dropDuplicates(
        ["user_email", "upload_date", "object_storage_url"]
    )
    counts = seen.groupBy("user_email", "upload_date").agg(F.count(F.lit(1)).cast("long").alias("files"))
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/counts")
        .foreachBatch(batch_writer(f"{out_dir}/counts"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest(spark, f"{out_dir}/counts", ["user_email", "upload_date"], ["user_email", "upload_date", "files"])
