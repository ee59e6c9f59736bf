"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging


def connected_components(edges: DataFrame, staged: Staging, name: str) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node that it reaches.

    Alternates two steps until every component is a star around its smallest
    node.  The large-star step links each node's larger neighbours to the
    smallest node around it; the small-star step does so with its smaller
    neighbours and itself.  Minima are combined before they are shuffled.
    Those of the large-star step are staged before they are joined, so that
    the join can split a node with very many links over tasks.

    Returns ``node`` and ``component`` for every node that has a link to another.
    """
    def tidy(links: DataFrame) -> DataFrame:
        return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where(F.col("a") > F.col("b")).distinct())

    def stars(links: DataFrame) -> bool:
        """Whether every node either has one smaller neighbour and no larger one, or only larger ones."""
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
        return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
                .where((F.col("up") > 1) | (F.col("up") > F.col("least"))).isEmpty())

    links, turn = staged.table(tidy(edges), f"{name}-0"), 0
    while not stars(links):
        turn += 1
        both = links.union(links.select("b", "a"))
        near = staged.table(both.groupBy("a").agg(F.min("b").alias("least")), f"{name}-near-{turn}")
        large = staged.table(
            tidy(links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(near, "a")
                 .select(F.col("far").alias("a"), F.least("a", "least").alias("b"))), f"{name}-large-{turn}")
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        links = staged.table(
            tidy(large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(low)), f"{name}-{turn}")
        for done in (f"{name}-{turn - 1}", f"{name}-near-{turn}", f"{name}-large-{turn}"):
            staged.drop(done)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
