"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links node, near, each with the smallest of the node and its neighbours."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for all linked nodes but the roots.

    links has two columns of one orderable type; order and repeats don't
    matter. Each round hangs every node's larger neighbours on its smallest
    one, then its smaller neighbours too, until each component is a star; the
    number of rounds grows with the logarithm of the longest path. The links
    are written to the shared folder after each round; only a count and a
    checksum of them reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = staged(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return stars.select("node", F.col("near").alias("root"))
        before = now
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _smallest_neighbour(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        hung = _smallest_neighbour(larger)
        smaller = hung.select(F.explode(F.array(F.struct(F.col("near").alias("node")), F.struct(F.col("node")))).alias("_"), "least")
        stars = staged(smaller.select("_.node", F.col("least").alias("near")).where("node != near").distinct(), "links")
