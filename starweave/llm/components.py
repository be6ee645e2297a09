"""Connected components of links that live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave import session


def stored(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, free of its lineage."""
    session.checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    Each round points the neighbours of a node at the smallest node among them,
    first the larger neighbours, then the smaller ones, until every node points at
    its component's smallest.  The number of links never grows, and rounds grow
    with the logarithm of a component's length.
    """
    a, b = F.col("a"), F.col("b")
    pairs = stored(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                   .where(a != b).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        larger = (both.join(lowest, "a").where(b > a)
                  .select(b.alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").where(b != F.col("low"))
                   .select(b.alias("a"), F.col("low").alias("b")))
        pairs = stored(lowest.select("a", F.col("low").alias("b")).union(smaller).distinct())
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    nodes = pairs.select(a.alias("node"), b.alias("component"))
    return nodes.union(pairs.select(b.alias("node"), b.alias("component")).distinct())
