"""Current contents of albums, from the log of additions and removals read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.schemas import OBSERVED_TABLES
from frameyard.session import staged
from frameyard.streaming.uploads import batch_writer, latest


def stream_album_contents(spark: SparkSession, log_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Take in the log entries that are new since the last call, then write and return the files now in each album.

    The state holds the last entry of each album and file, by time and then by id. An entry that
    arrives late changes nothing if a newer one is known, removals included, so there is no watermark.
    Changed entries and checkpoints are kept under `out_dir`, where the next call goes on.
    """
    log = spark.readStream.schema(OBSERVED_TABLES["album_link_log"].schema).option("maxFilesPerTrigger", files_per_trigger).parquet(log_dir)
    last = F.max(F.struct("logged_datetime", "id", "is_added")).alias("last")
    entries = log.groupBy("album_id", "mediafile_id").agg(last).select("album_id", "mediafile_id", "last.logged_datetime", "last.is_added")
    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/entries")
        .foreachBatch(batch_writer(f"{out_dir}/entries"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = ["album_id", "mediafile_id", "logged_datetime"]
    known = latest(spark, f"{out_dir}/entries", columns[:2], [*columns, "is_added"])
    return staged(known.where("is_added").select(columns), "album-contents")
