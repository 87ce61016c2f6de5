"""Session helpers: the shared folder for materialized data, and reliable checkpoints.

On a cluster, `spark.checkpoint.dir` names a folder every executor can reach
(HDFS, object store, NFS). Materialized intermediate results and the stores
created by the jobs live under it. Only when it is unset in local mode, as in
tests, is a fresh folder under the system temporary directory used instead.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Folders that `staged` wrote in this process, in the order they were made.
_staged: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from `spark.checkpoint.dir` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    Later steps read the written table, so nothing before it runs twice, a lost
    executor costs no more than the tasks it was running, and readers get only the
    columns they use.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    _staged.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this process."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that `staged` writes within the block once it ends.

    Yields a function like `staged` for results that are still read afterwards.
    """
    first, kept = len(_staged), []

    def lasting(df: DataFrame, label: str) -> DataFrame:
        out = staged(df, label)
        kept.append(_staged[-1])
        return out

    try:
        yield lasting
    finally:
        for path in _staged[first:]:
            if path not in kept:
                delete_folder(spark, path)
        _staged[first:] = kept


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint.

    Used where a result must not be recomputed differently (sampled range
    bounds) or where a long plan is reused. The data is written to the shared
    folder, so a lost executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
