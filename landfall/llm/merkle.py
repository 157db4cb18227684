"""A manifest of a table as a Merkle tree, in which any row can be checked or replaced by itself.

The rows of each group form a tree of hashes in the order of their ids; the tops of these trees form
another one, whose top stands for the whole table. A parent keeps the state of its hash as it was
before each child. To put another child in, that state is taken up again with the new child and
those to its right; what lies to its left isn't hashed again.

Trees grow in blocks of a few thousand neighbours, so a group of any size is spread over many tasks,
and a few rounds of blocks reach the top.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.llm.staging import Staging

NODE = "tree string, at long, block long, count long, node string"
#: A node's siblings to its left and right at each level up to the top, joined where there are several.
PATH = "left array<string>, right array<string>, subroot string, root string"


def row_hash(*values: Column) -> Column:
    """The SHA-256 of some values: each as its number of bytes, a colon and its text, or `-` for NULL."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(s, F.lit("-")) for s in sized)), 256)


class HashTree:
    """Some levels above a run of neighbouring nodes, with the hash state before each child kept."""

    def __init__(self, nodes: list[str], levels: int, arity: int) -> None:
        self.arity, self.levels, nodes = arity, [], [node.encode() for node in nodes]
        for _ in range(levels):
            states, parents = [], []
            for i in range(0, len(nodes), arity):
                state = sha256()
                for node in nodes[i : i + arity]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """What lies left and right of a node, and of each parent above it."""
        left, right = [], []
        for nodes, _ in self.levels:
            first = at - at % self.arity
            left.append(b"".join(nodes[first:at]).decode())
            right.append(b"".join(nodes[at + 1 : first + self.arity]).decode())
            at //= self.arity
        return left, right

    def fold(self, at: int, node: bytes) -> bytes:
        """The top as it is with another node at a place."""
        for nodes, states in self.levels:
            state = states[at].copy()
            state.update(node)
            state.update(b"".join(nodes[at + 1 : at - at % self.arity + self.arity]))
            node, at = state.hexdigest().encode(), at // self.arity
        return node


def _height(count: int, arity: int) -> int:
    """Levels above `count` nodes until one is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // arity), levels + 1
    return levels


def _numbered(rows: DataFrame, order: list[str], block: int, staging: Staging, name: str) -> DataFrame:
    """`rows` with their place (`at`) in their tree, its `block`, and the tree's `count` of rows.

    A range sort spreads a tree over many tasks; places follow from the rows of each task before it.
    """
    order = ["tree", *order]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = staging.write(ranged.withColumn("row", F.monotonically_increasing_id()), name)
    ranged = ranged.withColumn("task", F.shiftright("row", 33))
    spans = ranged.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = W.partitionBy("tree")  # one row per task
    earlier = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    spans = spans.select("tree", "task", (F.col("first") - earlier).alias("shift"), F.sum("rows").over(tree).alias("count"))
    placed = ranged.join(spans, ["tree", "task"]).withColumn("at", F.col("row") - F.col("shift"))
    return placed.withColumn("block", F.expr(f"at div {block}")).drop("row", "task", "shift")


def _grow(nodes: DataFrame, arity: int, levels: int, staging: Staging, name: str) -> list[DataFrame]:
    """`nodes` and the nodes some levels above them, again and again until each tree has one."""
    block = arity**levels

    def above(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        tree, at, count = (rows[c][0].as_py() for c in ("tree", "at", "count"))
        top = HashTree(rows["node"].to_pylist(), min(levels, _height(count, arity)), arity).top
        return pa.table({"tree": [tree], "at": [at // block], "block": [at // block // block], "count": [-(-count // block)], "node": [top[0].decode()]})

    most, rounds = nodes.agg(F.max("count")).first()[0] or 0, [nodes]
    while len(rounds) == 1 or most > 1:
        grown = rounds[-1].select("tree", "at", "block", "count", "node").groupBy("tree", "block").applyInArrow(above, NODE)
        rounds.append(staging.write(grown, f"{name}-{len(rounds)}"))
        most = -(-most // block)
    return rounds


def _paths(nodes: DataFrame, above: DataFrame, arity: int, levels: int) -> DataFrame:
    """`nodes` with their paths to the root, from the paths of the nodes above their blocks.

    Where `nodes` has a column `replacement`, `folded_root` is the root as it is with that in place of
    the node (NULL: with the node itself).
    """
    folding = "replacement" in nodes.columns
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(PATH + ", folded_root string" * folding).fields])

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        up, nodes = above.to_pylist()[0], rows["node"].to_pylist()
        tree = HashTree(nodes, min(levels, _height(rows["count"][0].as_py(), arity)), arity)
        sides = [tree.siblings(i) for i in range(len(nodes))]
        found = {"left": [s[0] + up["left"] for s in sides], "right": [s[1] + up["right"] for s in sides]}
        found |= {c: [up[c]] * len(nodes) for c in ("subroot", "root")}
        if folding:
            rest = [(sha256(a.encode()), b.encode()) for a, b in zip(up["left"], up["right"])]
            found["folded_root"] = []
            for i, replacement in enumerate(rows["replacement"].to_pylist()):
                node = tree.fold(i, (replacement or nodes[i]).encode())
                for state, right in rest:
                    state = state.copy()
                    state.update(node)
                    state.update(right)
                    node = state.hexdigest().encode()
                found["folded_root"].append(node.decode())
        for name, values in found.items():
            rows = rows.append_column(name, pa.array(values, pa.list_(pa.string()) if name in ("left", "right") else pa.string()))
        return rows

    above = above.select("tree", F.col("at").alias("block"), "left", "right", "subroot", "root")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(extend, schema)


def manifest(
    rows: DataFrame, leaf: Column, group: str, id: str, staging: Staging, replacement: Column | None = None,
    arity: int = 2, levels: int = 12,
) -> DataFrame:
    """One row per row of `rows`: its id, `leaf`, and its place in the Merkle tree of the table.

    `leaf` is the hash of a row, such as `row_hash` gives. The rows of each value of `group` (NULL
    first, then in the order of its bytes) form a tree in the order of their ids (NULL first, then
    equal ids by their leaves), in which up to `arity` neighbours have one parent, a single one too;
    the tops of the groups form the last tree. Columns: the id, `leaf`, `left` and `right` (the
    siblings on either side at each level up to the root, joined), `subroot`, `root` and
    `folded_root`: the root as it is with `replacement` in place of the leaf (NULL: the leaf itself).
    It equals `root` exactly if the row is unchanged. An empty table gives an empty one.
    """
    block = arity**levels
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    changed = F.lit(None).cast("string") if replacement is None else replacement
    leaves = rows.select(F.col(id).alias("id"), tree.alias("tree"), leaf.alias("node"), changed.alias("replacement"))
    leaves = _numbered(staging.write(leaves, "leaves"), ["id", "node"], block, staging, "ordered")
    trees = _grow(leaves, arity, levels, staging, "tree")
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    forest = _grow(_numbered(tops, ["name"], block, staging, "tops"), arity, levels, staging, "forest")

    none = F.array().cast("array<string>")
    paths = forest[-1].select("tree", "at", none.alias("left"), none.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes in forest[-2::-1]:
        paths = _paths(nodes, paths, arity, levels)
    paths = paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.col("node").alias("subroot"), "root")
    for nodes in trees[-2::-1]:
        paths = _paths(nodes, paths, arity, levels)
    return paths.select(F.col("id").alias(id), F.col("node").alias("leaf"), "left", "right", "subroot", "root", "folded_root")
