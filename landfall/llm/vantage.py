"""All close pairs among 64-bit fingerprints, found with vantage-point trees.

Two fingerprints that differ in at most `k` bits differ in at most `k // 2` bits in one of their
halves. So each half has a tree of its own, searched with that smaller radius. A node of a tree
has a vantage value and a radius: what lies within the radius goes to the left, the rest to the
right, and what lies so near the boundary that its partner may be on the other side goes to the
right as well. The triangle inequality makes this complete: close halves have close distances
to the vantage value. A tree built from a bounded sample deals the fingerprints out to shards,
and each shard builds a deeper one for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 1024
#: Vantage values tried at each node, and elements of a distance matrix computed at once.
TRIES, BLOCK = 12, 1 << 22


def half(values: np.ndarray, which: int) -> np.ndarray:
    return (values >> np.uint64(32 * which)).astype(np.uint32)


def _split(halves: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """The vantage value and boundary that leave the fewest pairs to compare, or None if none helps."""
    best, found = 0.8 * float(len(halves)) ** 2, None
    for vantage in rng.choice(halves, TRIES):
        counts = np.bincount(np.bitwise_count(halves ^ vantage), minlength=33)
        left = np.cumsum(counts).astype(float)
        right = len(halves) - np.concatenate([np.zeros(radius), left])[: len(left)]
        cost = left**2 + right**2
        at = int(np.argmin(cost))
        if cost[at] < best:
            best, found = float(cost[at]), (int(vantage), at)
    return found


def _sides(halves: np.ndarray, vantage: int, boundary: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(halves ^ np.uint32(vantage))
    return distance <= boundary, distance.astype(np.int16) > boundary - radius


def build(halves: np.ndarray, radius: int, leaf: int, rng: np.random.Generator, leaves: list | None = None) -> tuple | int:
    """A tree over a sample: (vantage, boundary, left, right), with numbered leaves of about `leaf` values."""
    leaves = [] if leaves is None else leaves
    found = _split(halves, radius, rng) if len(halves) > leaf else None
    if not found:
        leaves.append(len(halves))
        return len(leaves) - 1
    left, right = _sides(halves, *found, radius)
    return (*found, build(halves[left], radius, leaf, rng, leaves), build(halves[right], radius, leaf, rng, leaves))


def place(tree: tuple | int, halves: np.ndarray, radius: int, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows that go there) for each leaf that gets any."""
    rows = np.arange(len(halves)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    vantage, boundary, below, above = tree
    left, right = _sides(halves[rows], vantage, boundary, radius)
    yield from place(below, halves, radius, rows[left])
    yield from place(above, halves, radius, rows[right])


def _clusters(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(root, member) links that join every pair of `values` at most `bits` apart, one per member."""
    step = max(1, BLOCK // max(1, len(values)))
    near = lambda some, all_: np.bitwise_count(some[:, None] ^ all_[None, :]) <= bits
    linked = [near(values[i : i + step], values).sum(axis=1) > 1 for i in range(0, len(values), step)]
    rest = values[np.concatenate(linked)] if linked else values
    while len(rest):
        root, front, rest, members = rest[0], rest[:1], rest[1:], []
        while len(front) and len(rest):
            step = max(1, BLOCK // len(rest))
            some, front = front[:step], front[step:]
            hit = near(some, rest).any(axis=0)
            members.append(rest[hit])
            front, rest = np.concatenate([front, rest[hit]]), rest[~hit]
        if members:
            found = np.concatenate(members)
            yield np.full(len(found), root), found


def links(values: np.ndarray, bits: int, which: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all pairs of distinct `values` at most `bits` apart whose halves `which` are close."""
    radius = bits // 2
    found = _split(half(values, which), radius, rng) if len(values) > LEAF else None
    if not found:
        yield from _clusters(values, bits)
        return
    for side in _sides(half(values, which), *found, radius):
        yield from links(values[side], bits, which, rng)


def near_links(
    fingerprints: DataFrame, bits: int = 3, sample_rows: int = 50_000, shard_rows: int = 30_000, seed: int = 11
) -> DataFrame:
    """Links (a, b) that connect every pair of fingerprints at most `bits` apart.

    `fingerprints` has one column `fp` of distinct longs and is read several times. The trees are
    built from at most about `sample_rows` of them; the sample shapes only the shards, not the
    result. A group of n mutually close fingerprints gives n - 1 links, not all pairs. A shard that
    no vantage value splits is dealt to several tasks as pairs of blocks of `shard_rows`.
    """
    total = fingerprints.count()
    share = min(1.0, sample_rows / max(1, total))
    sample = fingerprints.sample(share, seed).limit(2 * sample_rows).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    radius, leaf = bits // 2, max(16, int(shard_rows * len(sample) / max(1, total)))
    trees = [build(half(sample, which), radius, leaf, np.random.default_rng(seed)) for which in (0, 1)]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for which, tree in enumerate(trees):
                for shard, rows in place(tree, half(values, which), radius):
                    yield pd.DataFrame({"half": which, "shard": shard, "fp": values[rows].view(np.int64)})

    placed = fingerprints.mapInPandas(shards, "half int, shard int, fp long")
    sizes = placed.groupBy("half", "shard").count().where(F.col("count") > 2 * shard_rows)
    blocks = {(r["half"], r["shard"]): -(-r["count"] // shard_rows) for r in sizes.collect()}  # a row per shard of the trees

    def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in shards(batches):
            n = blocks.get((batch["half"].iat[0], batch["shard"].iat[0]), 1)
            own = (batch["fp"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n)
            for other in range(n):
                yield batch.assign(low=np.minimum(own, other).astype(np.int32), high=np.maximum(own, other).astype(np.int32))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["fp"].to_numpy(np.int64).view(np.uint64))
        found = list(links(values, bits, key[0], np.random.default_rng(seed)))
        ends = [np.concatenate([x[i] for x in found]).view(np.int64) if found else np.array([], np.int64) for i in (0, 1)]
        return pd.DataFrame({"a": ends[0], "b": ends[1]}).drop_duplicates()

    dealt = fingerprints.mapInPandas(in_blocks, "half int, shard int, fp long, low int, high int")
    return dealt.groupBy("half", "shard", "low", "high").applyInPandas(search, "a long, b long")
