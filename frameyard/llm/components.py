"""Connected components of a graph of links, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from frameyard.session import staged



def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable, for every node of the undirected links a-b.

    Each round links every node's larger neighbours to its smallest neighbour, then
    does the same for its smaller ones; trees halve in depth, so rounds grow with
    the logarithm of the longest chain. A node with very many links is reduced to a
    minimum in each task before the shuffle.
    """
    links = staged(links.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).where("lo < hi").distinct(), "links")
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("hi").alias("lo"), F.col("lo").alias("hi"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("lo"), F.col("v").alias("hi")).where("lo < hi").distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi")
        small = small.select(F.col("m").alias("a"), F.col("lo").alias("b")).unionAll(small.select(F.col("m").alias("a"), F.col("hi").alias("b")))
        links = staged(small.where("a < b").select(F.col("a").alias("lo"), F.col("b").alias("hi")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            return roots.unionAll(links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        seen = state
