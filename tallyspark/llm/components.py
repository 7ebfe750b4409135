"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Each ``node`` of the undirected edges (``a``, ``b``) with the smallest node it reaches, as ``component``.

    Alternates two steps until every component is a star around its smallest node:
    every node points its larger neighbours, then its smaller ones, to the smallest
    neighbour. Both are a grouped minimum joined back, so a node with many links is
    never gathered in one task, and the number of rounds grows with the logarithm of
    the longest path. An edge from a node to itself does not count.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(joined.select("a", "least")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour and no larger one, or larger ones only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1 and below > 0").isEmpty()
