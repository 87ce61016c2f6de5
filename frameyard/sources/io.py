"""Reading feeds and source tables, and shaping rows to a declared table.

* `read_feed_csv`: a headed comma-separated feed read as text with an explicit
  schema, bound by position; ragged rows fail the read.
* `read_typed_csv`: the same, then typed on load; one untypable value fails.
* `read_tables`: the Parquet tables of a folder, as declared.
* `conform`: rows shaped to a declared table (names, types, defaults).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frameyard.schemas import ALL_TABLES, FEEDS, OBSERVED_TABLES, Table
from frameyard.sources.quoted_csv import csv_rows

# Marks "no value" in CSV text. A character that never occurs in a feed, so
# that an unquoted empty field reads as null and a quoted one as "".
_UNUSED_NULL = "\u0000"

_CSV = {
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _UNUSED_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnPruning": "false",
}


def read_feed_csv(
    spark: SparkSession,
    path: str,
    feed: str | None = None,
    columns: tuple[str, ...] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """A feed as text: header skipped, columns bound by position, quotes honoured.

    Every declared column is read before anything is projected, so a short or
    long row always reaches the parser and fails the read. `multiline` allows
    quoted line breaks, at the cost of reading the files once more to find where rows begin.
    """
    cols = columns or FEEDS[feed]
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    if multiline:
        return csv_rows(spark, path).select(F.from_csv("text", schema.toDDL(), _CSV).alias("row")).select("row.*")
    return spark.read.schema(schema).options(header=True, enforceSchema=True, **_CSV).csv(path)


def stage_feed_folder(spark: SparkSession, folder: str, staging: str) -> dict[str, DataFrame]:
    """The feeds of a folder with one subfolder of headed CSV files per feed, staged as Parquet under `staging`.

    Every file is parsed once and in full, so a ragged row fails here, before
    anything is loaded. Values may hold quoted line breaks.
    """
    for feed in FEEDS:
        read_feed_csv(spark, f"{folder.rstrip('/')}/{feed}", feed, multiline=True).write.parquet(f"{staging}/{feed}.parquet")
    return read_tables(spark, staging, FEEDS)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...],
    typers: dict[str, callable],
    multiline: bool = False,
) -> DataFrame:
    """A feed typed on load: `typers` maps a column to a Column function that raises on bad text."""
    df = read_feed_csv(spark, path, columns=columns, multiline=multiline)
    return df.select(*[typers[c](F.col(c)).alias(c) if c in typers else F.col(c) for c in columns])


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write text rows as a headed CSV feed; null stays an unquoted empty field, "" is quoted."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with its declared columns (feeds: all text)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in FEEDS:
        return df.select(*[F.col(c).cast("string") for c in FEEDS[name]])
    decl = ALL_TABLES.get(name) or OBSERVED_TABLES[name]
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in decl.columns])


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def _default(col, run_ts: dt.datetime | None) -> Column:
    if col.default == "now":
        value = F.lit(run_ts) if run_ts is not None else F.current_timestamp()
    elif col.default == "today":
        value = F.lit(run_ts.date()) if run_ts is not None else F.current_date()
    else:
        value = F.lit(col.default)
    return value.cast(col.dtype)


def conform(df: DataFrame, decl: Table, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows shaped to a declared table.

    Columns are taken by name and cast to their declared type. An omitted
    column takes its default; an explicit null is kept, and in a required
    column it fails the job, as the table's rule demands. An omitted required
    column without a default is an error.
    """
    present = set(df.columns)
    out = []
    for c in decl.columns:
        if c.name in present:
            v = F.col(c.name).cast(c.dtype)
            if not c.nullable:
                v = F.when(v.isNull(), F.raise_error(F.lit(f"{decl.name}.{c.name} is required")).cast(c.dtype)).otherwise(v)
        elif c.has_default:
            v = _default(c, run_ts)
        elif c.nullable:
            v = F.lit(None).cast(c.dtype)
        else:
            raise ValueError(f"{decl.name}.{c.name} is required and has no default")
        out.append(v.alias(c.name))
    shaped = df.select(*out)
    for name, sql in decl.checks:
        # assert_true is null when the rule holds (or is unknown) and raises otherwise.
        shaped = shaped.where(F.assert_true(F.coalesce(F.expr(sql), F.lit(True)), f"rule {name} is broken").isNull())
    return shaped


def write_declared(df: DataFrame, decl: Table, path: str, run_ts: dt.datetime | None = None) -> None:
    """Store rows as a declared Parquet table at `path`, partitioned as declared."""
    out = conform(df, decl, run_ts)
    writer = out.write
    if decl.partition_by:
        writer = writer.partitionBy(*decl.partition_by)
    writer.parquet(path)


def read_declared(spark: SparkSession, decl: Table, path: str) -> DataFrame:
    return spark.read.schema(decl.schema).parquet(path).select(*decl.column_names)
