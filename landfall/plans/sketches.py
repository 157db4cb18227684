"""Stored sketches of distinct admission numbers, from which any range of months is answered.

One HyperLogLog sketch for each port and month has a bounded size, however many arrivals it covers, and
sketches merge without counting a number twice. So a range reads only sketches, never the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import month_index
from landfall.plans.storage import read_stored, table_location

SKETCHES = "admission_sketches"
#: A sketch has 2**14 buckets: at most 16 KB, and a standard error below 1%.
LOG_BUCKETS = 14


def store_admission_sketches(imm: DataFrame, warehouse: str) -> None:
    """Store one sketch per port, year and month; only the months in `imm` are replaced."""
    sketches = imm.groupBy("year", "month", "airport_code").agg(F.hll_sketch_agg("admnum", LOG_BUCKETS).alias("sketch"))
    by_month = sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month")
    by_month.parquet(table_location(warehouse, SKETCHES))


def distinct_admissions(spark: SparkSession, warehouse: str, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """The estimated number of distinct admission numbers of each port from one (year, month) to another.

    A number found in several months counts once. A port with arrivals but no numbers has 0.
    """
    start, end = (year * 12 + month - 1 for year, month in (first, last))
    months = read_stored(spark, warehouse, SKETCHES).where(month_index("year", "month").between(start, end))
    merged = months.groupBy("airport_code").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("airport_code", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_admissions"))
