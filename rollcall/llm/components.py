"""Connected components of a graph whose links stay in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mirrored(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")


def _to_least(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = _mirrored(links)
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.toDF("high", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is the component's least node.

    Both kinds of step keep the components and shorten the paths to the least node, until
    every node is linked to it directly. The number of rounds grows with the logarithm of
    the size of the largest component. Each round is written to the checkpoint folder.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    mark = (F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    state = None
    while True:
        ordered = _smaller_to_least(_to_least(ordered)).distinct().checkpoint()
        found = ordered.agg(*mark).first()
        if found == state:
            break
        state = found
    return ordered.toDF("node", "root").unionAll(ordered.select("low", "low").distinct())
