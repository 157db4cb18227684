"""Approximate summaries of the immigration table, each a single mergeable aggregation.

HyperLogLog++ sketches (distinct counts) and Greenwald-Khanna summaries (quantiles) are
built per task and merged in the shuffle, so memory per group stays fixed however many rows
the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions.columns import stay_days

# Relative standard deviation of the distinct-count sketch; 1% keeps the estimate within the
# 5% target with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def distinct_admissions_approx(imm: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct admission numbers per file month; deterministic for the same input."""
    return imm.groupBy("year", "month").agg(
        F.approx_count_distinct("admnum", rsd).cast("double").alias("distinct_admissions")
    )


def approx_top_ports(imm: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports with at least `share` of their month's arrivals, with their counts.

    Ports are a bounded code set, so per-(month, port) counts from a partial aggregation are
    already a small, exact summary (a frequency sketch would only add error); the month total
    comes from a window over those counts.
    """
    counts = imm.groupBy("year", "month", "airport_code").agg(F.count(F.lit(1)).alias("_n"))
    w = W.partitionBy("year", "month")
    return (
        counts.withColumn("_total", F.sum("_n").over(w))
        .where(F.col("airport_code").isNotNull() & (F.col("_n") >= F.col("_total") * share))
        .select("year", "month", "airport_code", F.col("_n").cast("double").alias("est_arrivals"))
    )


def approx_stay_quantiles(imm: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile length of stay per visa category."""
    stay = stay_days("arrival_date", "departure_date")
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return (
        imm.select("visa_code", stay.alias("stay"))
        .where(F.col("stay").isNotNull())
        .groupBy("visa_code")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select("visa_code", "stays", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )
