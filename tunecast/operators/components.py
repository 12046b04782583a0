"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.sources.tables import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them: the larger neighbours, or the others and the node."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least, "u")
    out = joined.where("v > u") if larger else joined
    pairs = out.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        pairs = pairs.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return pairs.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of links (a, b), the component being its smallest id.

    Alternates large and small stars until nothing changes; each round reduces per node before it
    joins, so a node with very many links is spread over tasks. Links of a node with itself are ignored.
    """
    # Every link points from the larger id to the smaller one.
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        new = stored(_stars(_stars(now, True), False), "links")
        found = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        now, mark = new, found
    return new.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        new.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
