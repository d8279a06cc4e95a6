"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (a, b: long) to the smallest node it reaches.

    Alternates large-star and small-star steps: each links neighbours to
    the smallest one known, so a component turns into a star in a number of
    rounds that grows with the logarithm of its size.  Returns node, root
    for nodes other than the roots.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.union(least).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
