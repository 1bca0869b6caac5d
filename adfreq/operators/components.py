"""Connected components of a graph that only fits on a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def _checksum(edges: DataFrame) -> tuple:
    """Count and content of an edge set without duplicates."""
    content = F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), content).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links the labels of each node to the smallest among them and the node."""
    smallest = edges.groupBy("node").agg(F.min("label").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    return edges.join(smallest, "node").select("node", F.col("label").alias("near"), "smallest")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an edge: the smallest node it is
    connected with, itself included.

    ``edges`` has two columns of one type that can be ordered; direction,
    repeated edges and loops don't matter, and edges with a null end are
    ignored.  Each round links the larger neighbours of every node to its
    smallest neighbour, then the smaller ones likewise, which turns any graph
    into stars in few rounds: a chain of n nodes takes about log n, in
    whatever order its nodes come.  Only minima are gathered by node, so a
    node with very many edges is no problem.  Each round is checkpointed.
    """
    a, b = edges.columns
    edges = edges.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
    current = edges.where("node <> label").distinct().checkpoint()
    before = _checksum(current)
    for _ in range(MAX_ROUNDS):
        both = current.union(current.select("label", "node"))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("smallest").alias("label"))
        small = _to_smallest(large)
        small = small.select(F.col("near").alias("node"), F.col("smallest").alias("label")).union(small.select("node", "smallest"))
        current = small.where("node <> label").distinct().checkpoint()
        after = _checksum(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = current.select(F.col("label").alias("node"), "label").distinct()
    alone = edges.where("node = label").join(current.union(roots), "node", "left_anti")
    return current.union(roots).union(alone.distinct())
