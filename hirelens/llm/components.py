"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """Point every neighbour that is larger than its node to the node's smallest neighbour, or itself."""
    both = links.union(links.select("root", "node").toDF("node", "root"))
    centres = both.groupBy("node").agg(F.least("node", F.min("root")).alias("centre"))
    return (both.join(centres, "node").where("root > node").select(F.col("root").alias("node"),
                                                                   F.col("centre").alias("root")))


def _short_stars(links: DataFrame) -> DataFrame:
    """Join the roots of each node to the smallest of them.  ``root`` is below ``node`` in every link."""
    centres = links.groupBy("node").agg(F.min("root").alias("centre"))
    others = links.join(centres, "node").where("root > centre").select(F.col("root").alias("node"),
                                                                       F.col("centre").alias("root"))
    return centres.toDF("node", "root").union(others).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked (node, root) integer, the smallest integer it is connected to, unless that is itself.

    Alternating star steps shorten every path; the number of links never grows, and the number of
    steps grows with the logarithm of the longest path.
    """
    links = checkpointed(links.where("node <> root").select(F.greatest("node", "root").alias("node"),
                                                            F.least("node", "root").alias("root")).distinct())
    while True:
        links = checkpointed(_short_stars(_stars(links).distinct()))
        # Done when every node has one root and no root has a root of its own.
        roots = links.select(F.col("root").alias("node")).distinct()
        open_ends = links.groupBy("node").count().where("count > 1").select("node").union(
            roots.join(links, "node", "left_semi"))
        if open_ends.isEmpty():
            return links
