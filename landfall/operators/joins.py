"""Join helpers that keep a join distributed whatever the size of its sides.

`join_small` broadcasts a side only after a bounded count proves it small; beyond the bound it
falls back to `join_salted`, a shuffle join that splits hot keys over several tasks. Arrival
data is skewed (one port of entry holds about a tenth of all rows), so a plain shuffle join
would send a tenth of the table to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast. Dimension rows here are under 1 KB, so the
# bound keeps a broadcast below roughly 100 MB.
DEFAULT_BROADCAST_ROWS = 100_000
# A key is hot when it holds at least this share of the large side's rows.
HOT_KEY_SHARE = 0.001
# Tasks over which the rows of one hot key are spread.
DEFAULT_SALTS = 32


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when `df` has at most `limit` rows; reads no more than limit + 1 rows' worth."""
    return df.limit(limit + 1).count() <= limit


def all_small(dfs: Sequence[DataFrame], limit: int = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """For each DataFrame, whether it has at most `limit` rows; one job for all of them, each
    side reading no more than limit + 1 rows' worth."""
    from functools import reduce

    counts = [df.limit(limit + 1).agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n")) for i, df in enumerate(dfs)]
    found = {r["i"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}
    return [found[i] <= limit for i in range(len(dfs))]


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
    known_small: bool | None = None,
) -> DataFrame:
    """Join a large DataFrame to a usually small one.

    The small side is broadcast when a bounded count shows at most `max_broadcast_rows` rows
    (`known_small` passes the result of a count the caller already made). Otherwise the join
    shuffles both sides, with hot keys of the large side salted. Semi and anti joins add no rows,
    so beyond the bound they are plain shuffle joins.
    """
    if known_small is None:
        known_small = row_count_at_most(small, max_broadcast_rows)
    if known_small:
        return large.join(F.broadcast(small), on, how)
    if isinstance(on, Column) or how not in ("inner", "left"):
        return large.join(small, on, how)
    return join_salted(large, small, list(on), how, salts=salts)


# Share of the large side's rows sampled to find hot keys; a key holding 0.1% of the rows
# has about 30 sampled rows per 3 million, so it is found reliably.
HOT_KEY_SAMPLE = 0.01


def hot_keys(
    df: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE, sample: float = HOT_KEY_SAMPLE, seed: int = 17
) -> DataFrame:
    """Key values holding about `share` of the rows of `df` or more, as a small DataFrame.

    Found on a seeded sample of the key columns only, then collected: at most 1/share keys can
    qualify, so the set is small by construction and becomes a fixed literal of the join
    plan (a recomputed task sees the same set). Which keys are salted never changes the join
    result, only how its work is spread.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    sampled = df.select(*keys).where(not_null).sample(False, sample, seed=seed)
    total = sampled.count()
    threshold = max(2, int(total * share))
    limit = int(1 / share) + 1
    hot = (
        sampled.groupBy(*keys).count().where(F.col("count") >= threshold)
        .orderBy(F.col("count").desc()).limit(limit).drop("count").collect()
    )
    schema = df.select(*keys).schema
    return df.sparkSession.createDataFrame([tuple(r) for r in hot], schema).withColumn("_hot", F.lit(True))


def join_salted(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Shuffle equi-join on `keys` that spreads each hot key of `large` over `salts` tasks.

    Rows of a hot key get a salt from a hash of their own columns, so a recomputed task
    (after a lost executor) reproduces the same split. Rows of `small` with a hot key are
    copied once per salt; all other rows keep salt 0. Rows of `large` with a NULL key match
    nothing, so they are spread too. Supports inner and left joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"join_salted supports inner and left joins, not {how}")
    hot = F.broadcast(hot_keys(large, keys, share))  # at most 1/share rows
    salt_range = F.sequence(F.lit(0), F.lit(salts - 1))
    large_cols = [F.col(c) for c in large.columns]
    spread = F.coalesce("_hot", F.lit(False))
    for k in keys:
        spread = spread | F.col(k).isNull()
    salted_large = (
        large.join(hot, list(keys), "left")
        .withColumn(
            "_salt",
            F.when(spread, F.pmod(F.xxhash64(*large_cols), F.lit(salts))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salted_small = (
        small.join(hot, list(keys), "left")
        .withColumn("_salt", F.explode(F.when(F.col("_hot"), salt_range).otherwise(F.array(F.lit(0)))))
        .drop("_hot")
    )
    return salted_large.join(salted_small, [*keys, "_salt"], how).drop("_salt")
