"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (two columns of node ids) its component's smallest id.

    Two steps alternate until nothing changes: each node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. The links of a component shrink
    to a star around its smallest node. A node with very many links costs no task more
    than its share: smallest neighbours are aggregated before the shuffle, and skewed
    joins are split. Every round is checkpointed, so a lost executor costs one round.

    Returns ``node`` and ``component``. Links with a null end and links of a node with
    itself are ignored, so a node without other links is not returned.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull().alias("left"),
                          F.col(b).isNotNull().alias("right"))
             .where("left AND right AND a <> b").select("a", "b").distinct())
    edges = materialize(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # larger neighbours of each node to its smallest one
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        # smaller neighbours of each node, and the node itself, to its smallest one
        edges = (edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct())
        edges = materialize(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
