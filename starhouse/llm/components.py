"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.staging import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is its smallest node.

    Alternates two star contractions until the edges stop changing: every node's
    larger neighbours, then its smaller ones, are hung on the smallest node it
    knows.  Each step is an aggregation and a join on the node, so a node with
    very many links is pre-aggregated and its join can be split; the number of
    rounds grows with the logarithm of the longest chain.  Nodes without a link
    to another node are not returned.  NULL ends are ignored.
    """
    stars = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    seen = _digest(stars)
    while True:
        stars = cut_lineage(_hang_smaller(_hang_larger(stars)))
        now = _digest(stars)
        if now == seen:
            roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            return stars.select("node", F.col("root").alias("component")).unionByName(roots)
        seen = now


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
    return (
        both.join(smallest, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(smallest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(smallest.select("node", F.col("low").alias("root"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
