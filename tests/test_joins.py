"""The salted shuffle join returns exactly the rows of a plain join, hot keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall.operators.joins import hot_keys, join_salted, join_small

from conftest import canon


def _skewed(spark):
    # One key holds a third of the rows, as a hot port of entry would; some keys are NULL.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(
            F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))
        ).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2), ("K1", 3), ("K2", 4), ("K99", 5), (None, 6)], "k string, w int"
    )
    return big, small


def test_hot_keys_found(spark):
    big, _ = _skewed(spark)
    assert [r.k for r in hot_keys(big, ["k"], share=0.2, sample=0.5).collect()] == ["HOT"]


def test_salted_inner_and_left_match_plain_join(spark):
    big, small = _skewed(spark)
    for how in ("inner", "left"):
        plain = big.join(small, ["k"], how).select("k", "v", "w")
        salted = join_salted(big, small, ["k"], how, salts=7, share=0.01).select("k", "v", "w")
        assert canon(salted.collect()) == canon(plain.collect())


def test_join_small_falls_back_beyond_the_bound(spark):
    big, small = _skewed(spark)
    plain = big.join(small, ["k"], "inner").select("k", "v", "w")
    fallback = join_small(big, small, ["k"], "inner", max_broadcast_rows=2).select("k", "v", "w")
    assert canon(fallback.collect()) == canon(plain.collect())


def test_semi_and_anti_joins_work_beyond_the_bound(spark):
    big, small = _skewed(spark)
    for how in ("left_semi", "left_anti"):
        plain = big.join(small, ["k"], how)
        assert canon(join_small(big, small, ["k"], how, max_broadcast_rows=2).collect()) == canon(plain.collect())
