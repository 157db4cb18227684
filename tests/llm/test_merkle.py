"""The Merkle manifest against a tree built in one place, with odd rows and small blocks."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from landfall.llm import merkle
from landfall.llm.staging import Staging


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        levels.append(nodes)
    return levels


def _plain_manifest(rows: list[tuple], arity: int, changed: set) -> Counter:
    """(id, leaf, siblings, subroot, root, folded root) of every row."""
    groups = defaultdict(list)
    for id, group, text in rows:
        groups[group].append(((id is not None, id or 0, _leaf(id, text)), id, text))
    trees = {g: _levels([key[2] for key, *_ in sorted(members)], arity) for g, members in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    top, found = _levels([trees[g][-1][0] for g in order], arity), Counter()
    for group, members in groups.items():
        for i, (key, id, text) in enumerate(sorted(members)):
            node, beside = _leaf(id, text + "!" if id in changed else text), []
            for levels, at in ((trees[group], i), (top, order.index(group))):
                for level in levels[:-1]:
                    first = at - at % arity
                    left, right = level[first:at], level[at + 1 : first + arity]
                    beside += left + right
                    node, at = _hash(*left, node, *right), at // arity
            found[id, key[2], "".join(beside), trees[group][-1][0], top[-1][0], node] += 1
    return found


@pytest.mark.parametrize(("arity", "levels"), [(2, 2), (3, 1), (2, 12)])
def test_manifest(spark, arity, levels):
    rows = [(i * 7 % 101, "en" if i % 3 else "de", f"text {i}") for i in range(70)]
    rows += [(500 + i, group, "é" * i) for i, group in enumerate([None, "", "fr", "zz", "é", "Z"])]
    rows += [(None, "en", "no id"), (None, "en", "no id"), (3, "en", "same id"), (600, "en", None)]
    changed = {501, 7, 14}
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, node string, tree int").repartition(5)
    other = F.when(F.col("doc_id").isin(changed), merkle.row_hash(F.col("doc_id"), F.concat("text", F.lit("!"))))
    leaf = merkle.row_hash(F.col("doc_id"), F.col("text"))
    got = merkle.manifest(table, leaf, "lang", "doc_id", Staging(spark, "test"), other, arity, levels)
    found = Counter((r.doc_id, r.leaf, "".join(a + b for a, b in zip(r.left, r.right)), r.subroot, r.root, r.folded_root) for r in got.collect())
    assert found == _plain_manifest(rows, arity, changed)
    assert {r.doc_id for r in got.where("folded_root != root").collect()} == changed


def test_no_rows_and_one_row(spark):
    table = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    leaf, staging = merkle.row_hash(F.col("text")), Staging(spark, "test")
    assert merkle.manifest(table.limit(0), leaf, "lang", "doc_id", staging).count() == 0
    (row,) = merkle.manifest(table, leaf, "lang", "doc_id", Staging(spark, "test")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf("a") and row.left == row.right == []
