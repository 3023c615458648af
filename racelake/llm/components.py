"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import temporary_table


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a long, b long); the component is its
    smallest node. Nodes without a link to another node have no row.

    Alternates two steps until nothing changes: each node's larger neighbours are tied
    to its smallest neighbour, then its smaller neighbours are. Every step is a minimum
    per node, combined before the shuffle and stored, and a join of two stored tables, which
    adaptive execution can split at a node with very many links; the number of rounds grows with the logarithm of the
    longest chain.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    tree = temporary_table(spark, pairs, "links")
    state = _fingerprint(tree)
    while state[0]:
        tree = temporary_table(spark, _tie_smaller(spark, _tie_larger(spark, tree)), "links")
        before, state = state, _fingerprint(tree)
        if state == before:
            break
    return tree.select("node", F.col("to").alias("component"))


def _fingerprint(tree: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of links."""
    mixed = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(tree.agg(F.count("*"), F.sum(mixed)).first())


def _tie_larger(spark: SparkSession, tree: DataFrame) -> DataFrame:
    both = tree.unionByName(tree.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = temporary_table(spark, both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("smallest")), "smallest-neighbours")
    return both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("smallest").alias("to"))


def _tie_smaller(spark: SparkSession, tree: DataFrame) -> DataFrame:
    smallest = temporary_table(spark, tree.groupBy("node").agg(F.min("to").alias("smallest")), "smallest-neighbours")
    moved = tree.join(smallest, "node").where("to <> smallest").select(F.col("to").alias("node"), F.col("smallest").alias("to"))
    return moved.unionByName(smallest.select("node", F.col("smallest").alias("to"))).distinct()
