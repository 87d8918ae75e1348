"""Connected components of a link table, by alternating star contraction.

Every round hangs each node's larger neighbours, then its smaller ones, onto
the smallest id it knows, which halves long chains and leaves finished stars as
they are (Kiveris et al., "Connected Components in MapReduce and Beyond").
Each round is two grouped minima and two joins, so a node with very many links
costs one pre-aggregated row per task, and no component meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import stored


def _links(df: DataFrame) -> DataFrame:
    return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns a, b).

    `root` is the smallest node reachable.  Repeated links and links of a node
    to itself change nothing; an empty table gives an empty result.
    """
    links = stored(_links(links), "links")
    seen = _digest(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(_links(larger), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(_links(smaller.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
