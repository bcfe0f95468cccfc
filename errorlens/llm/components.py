"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errorlens.llm.stages import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every node on an edge a, b.

    Alternates large-star and small-star steps, each of which hangs a node's
    neighbours on the smallest of them, until nothing changes. That takes about
    log(nodes) rounds of joins; no node's neighbours are gathered in one place.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("link"))
        links = stored(small.select("link.*").filter("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
