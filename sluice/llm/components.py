"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored


def _to_least(links: DataFrame, smaller: bool) -> DataFrame:
    """One star step over links (u, v) with u > v.

    Every node's neighbours move to the least node among them and the node itself: neighbours
    above the node, or with ``smaller`` those below it together with the node. Least neighbours are
    found by a grouped minimum, so a node with very many neighbours is never gathered in one place.
    """
    if smaller:
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        return moved.union(least.select("u", F.col("least").alias("v"))).where("u != v").distinct()
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Least node reachable from every linked node: columns ``node`` and ``component``.

    ``links`` has two long columns. Steps alternate until all links point at the least node of
    their component; each is written to the shared folder. Nodes without a link are not listed.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now
        links = stored(_to_least(_to_least(links, smaller=False), smaller=True), "links")
