"""Remove the lines that a web site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(?:p|div|li|ul|ol|nav|br|hr|h[1-6]|title|head|header|footer|main|article|section|aside|table|tr|td|th|blockquote|pre|form|body|html)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page: cut at block elements and line breaks, tags removed, trimmed, blanks dropped."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, UNSEEN, " "), BREAKS, "\n"), "<[^>]*>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def host_of(url: Column) -> Column:
    """The host of an address in lower case, also where other parts break the rules; null without one.

    It stands after the scheme and `//`, and after a user name, before the port, path, query or fragment.
    """
    host = F.lower(F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)", 1))
    return F.when(host != "", host)


def remove_site_boilerplate(pages: DataFrame, max_ratio: float = 0.2, min_repeats: int = 2) -> DataFrame:
    """Drop each line that stands on more than `max_ratio` of its host's pages.

    A line is judged by the share of the host's pages that contain it, so a
    phrase that is common on one site stays on the others. A line that stands on fewer
    than `min_repeats` pages repeats nothing and stays, whatever its share.

    Returns page_id, host, text (the lines kept, in order), n_lines and n_removed
    for every row of `pages`. Pages whose url has no host keep all lines, a null
    html has none, and repeated rows count as pages of their own. Lines are
    counted per task before they are shuffled, so a host or line of a third of
    all pages is no hot spot. A host has at most (lines per page / max_ratio)
    repeated lines, so their list, joined to its pages, is short.
    """
    lined = pages.select("page_id", host_of(F.col("url")).alias("host"), F.coalesce(html_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    known = lined.where("host is not null")
    totals = known.groupBy("host").agg(F.count("*").alias("pages"))
    on_pages = known.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")).groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") >= min_repeats)
    repeated = on_pages.join(totals, "host").where(F.col("found") > max_ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("repeated"))
    joined = lined.join(repeated, "host", "left")
    kept = F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("repeated", F.xxhash64(x))))
    return joined.withColumn("kept", kept).select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed"))
