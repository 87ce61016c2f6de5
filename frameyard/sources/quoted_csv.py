"""Reading large CSV files whose quoted values hold line breaks, each file by several tasks.

A line break ends a row only outside quotes, and a task that begins in the middle of
a file can't see which side it is on. So the quotes of each block of a file are counted
first: a block begins inside a value exactly if an odd number of quotes come before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frameyard.session import staged

_PARTS = pa.schema([("path", pa.string()), ("block", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("header", pa.bool_()), ("text", pa.string())])


def joined_lines(lines: Iterator[tuple[str, int, str]], inside_at: set[tuple[str, int]]) -> Iterator[tuple]:
    """Rows made of `lines` (path, block, text), in order, as path, block, begins, ends, header, text.

    `inside_at` names the blocks that begin inside a quoted value. A row that crosses an edge of
    its block comes in parts, which tell whether it begins and ends there.
    """
    at, held, inside, begins, header = None, [], False, True, False
    for path, block, text in lines:
        if (path, block) != at:
            if held:
                yield *at, begins, False, header, "\n".join(held)
            at, held = (path, block), []
            inside = at in inside_at
            begins, header = not inside, block == 0
        held.append(text)
        inside ^= text.count('"') % 2 == 1
        if not inside:
            yield path, block, begins, True, header, "\n".join(held)
            held, begins, header = [], True, False
    if held:
        yield *at, begins, False, header, "\n".join(held)


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of headed CSV files, without their headers, as `text`.

    Quotes stand around values only, and are doubled inside them. Rows end with a line feed,
    or a carriage return and a line feed; in rows that end so, line breaks inside values become
    line feeds too. The driver gets the blocks at whose edges a value is
    cut, at most one for each `spark.sql.files.maxPartitionBytes` of input.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("path", "block").agg(F.sum(quotes).alias("quotes"))
    upto = F.sum("quotes").over(Window.partitionBy("path").orderBy("block"))
    cut = blocks.select("path", "block", ((upto - F.col("quotes")) % 2 == 1).alias("inside"), (upto % 2 == 1).alias("open")).where("inside or open").collect()
    inside_at = spark.sparkContext.broadcast({(r.path, r.block) for r in cut if r.inside})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = joined_lines((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), inside_at.value)
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _PARTS)], schema=_PARTS)

    parts = lines.mapInArrow(join, "path string, block long, begins boolean, ends boolean, header boolean, text string")
    whole = F.col("begins") & F.col("ends")
    if cut:
        parts = staged(parts, "csv-rows")
    rows = parts.where(whole & ~F.col("header")).select("text")
    if cut:
        row = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("path").orderBy("block", "begins"))
        pieces = parts.where(~whole).withColumn("row", row).groupBy("path", "row")
        text = F.array_join(F.sort_array(F.collect_list(F.struct("block", "begins", "text")))["text"], "\n")
        rows = rows.unionAll(pieces.agg(text.alias("text"), F.bool_or("header").alias("header")).where("not header").select("text"))
    returns = F.regexp_replace(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\r$", "")
    return rows.select(F.when(F.endswith("text", F.lit("\r")), returns).otherwise(F.col("text")).alias("text")).where("text != ''")
