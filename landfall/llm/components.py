"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import Staging


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """(node, root) for every node of `edges` (a, b: long); root is the smallest node reachable.

    Alternates the large-star and small-star steps until the edges stop changing, which takes a
    number of rounds logarithmic in the longest chain. A node with very many edges is aggregated
    before its shuffle, and its join is one that adaptive execution can split. Loops and repeated
    edges change nothing; an empty table gives an empty one; edges with NULL are ignored.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = staging.write(state, "edges-0")
    mark, round_ = None, 0
    while True:
        seen = state.agg(F.count("a").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if seen["n"] == 0 or tuple(seen) == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        mark, round_ = tuple(seen), round_ + 1
        state = staging.write(_small_star(_large_star(state)), f"edges-{round_}")
        staging.drop(f"edges-{round_ - 1}")
