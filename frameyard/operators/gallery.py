"""Features of the gallery computed from its tables: tag suggestions, the search index, how long uploaders stay."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from frameyard.functions.dates import utc_month

#: Words are maximal runs of letters, marks and numbers.
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def companion_tags(tags: DataFrame, links: DataFrame, top: int = 5) -> DataFrame:
    """For each tag, the `top` others of its user that most often go with it.

    `overlap` is the number of files with both tags divided by that of files with
    either. Pairs are made within each file's own list of tags and counted before the
    shuffle, so a tag on all files of a large library adds no more than its companions.
    """
    owned = links.select("mediafile_id", "tag_id").distinct().join(tags.select(F.col("id").alias("tag_id"), "user_id"), "tag_id")
    sizes = owned.groupBy("tag_id").agg(F.count("*").alias("files"))
    lists = owned.groupBy("mediafile_id", "user_id").agg(F.collect_list("tag_id").alias("all")).where(F.size("all") > 1)
    pairs = lists.select(F.explode("all").alias("a"), "all").select("a", F.explode(F.filter("all", lambda t: t > F.col("a"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("files_together"))

    def ends(tag: str, companion: str) -> Column:
        return F.struct(F.col(tag).alias("tag_id"), F.col(companion).alias("companion_tag_id"))

    both = counted.select("files_together", F.inline(F.array(ends("a", "b"), ends("b", "a"))))
    both = both.join(sizes, "tag_id").join(sizes.select(F.col("tag_id").alias("companion_tag_id"), F.col("files").alias("others")), "companion_tag_id")
    scored = both.withColumn("overlap", F.col("files_together") / (F.col("files") + F.col("others") - F.col("files_together")))
    order = Window.partitionBy("tag_id").orderBy(F.col("overlap").desc(), "companion_tag_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = tags.select(F.col("id").alias("companion_tag_id"), F.col("name").alias("companion_name"))
    return best.join(names, "companion_tag_id").select("tag_id", "rank", "companion_tag_id", "companion_name", "files_together", "overlap")


def uploader_retention(mediafiles: DataFrame) -> DataFrame:
    """Per month in which users began to upload, how many of them upload in it and in each later month.

    Every month through the latest upload has a row, also where nobody came back.
    """
    month = utc_month(F.col("uploaded_datetime"))
    latest = mediafiles.agg(F.max(month)).first()[0]
    monthly = mediafiles.groupBy("user_id", month.alias("month")).agg(F.count("*").alias("files"))
    began = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = began.groupBy("cohort_month", "month").agg(F.count("*").alias("active_users"), F.sum("files").alias("files"))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active_users").alias("cohort_users"))
    months = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("interval 1 month"))))
    zero = F.lit(0).cast("long")
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_users", F.coalesce("active_users", zero).alias("active_users"), F.coalesce("files", zero).alias("files")
    )


@pandas_udf(ArrayType(StringType()))
def search_words(text: pd.Series) -> pd.Series:
    """Distinct words of a text, fully case-folded and in NFC, so that 'Straße' and 'STRASSE' are one; none for a null."""

    def words(value: str | None) -> list[str]:
        found = _WORD.findall(unicodedata.normalize("NFC", value or ""))
        return sorted({unicodedata.normalize("NFC", unicodedata.normalize("NFD", w).casefold()) for w in found})

    return text.map(words)


def search_index(mediafiles: DataFrame, albums: DataFrame, tags: DataFrame, album_links: DataFrame, tag_links: DataFrame) -> DataFrame:
    """Which files of a user have a word in their file name, or in the name of one of the user's albums or tags on them.

    One row per user_id, word and mediafile_id, for files that are not in the trash.
    Each name is cut into words once, however many files it is on.
    """
    live = mediafiles.where("trashed_datetime is null")
    owners = live.select(F.col("id").alias("mediafile_id"), "user_id")
    file_name = F.substring_index("object_storage_url", "/", -1)
    found = [live.select("user_id", F.col("id").alias("mediafile_id"), search_words(file_name).alias("words"), F.lit(0).alias("place"))]
    for place, (named, links, column) in enumerate([(albums, album_links, "album_id"), (tags, tag_links, "tag_id")], 1):
        words = named.select(F.col("id").alias(column), "user_id", search_words("name").alias("words"))
        linked = links.select("mediafile_id", column).join(owners, "mediafile_id").join(words, [column, "user_id"])
        found.append(linked.select("user_id", "mediafile_id", "words", F.lit(place).alias("place")))
    rows = found[0].unionAll(found[1]).unionAll(found[2]).select("user_id", F.explode("words").alias("word"), "mediafile_id", "place")
    places = [F.bool_or(F.col("place") == i).alias(c) for i, c in enumerate(["in_file_name", "in_album", "in_tag"])]
    return rows.groupBy("user_id", "word", "mediafile_id").agg(*places)


def write_search_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index in order of user and word, so that a look-up reads only the row groups that may hold them."""
    keys = ["user_id", "word", "mediafile_id"]
    index.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)
