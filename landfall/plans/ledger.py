"""The ledger of delivered files: which of them the immigration table holds.

All loads share it. A load notes the files it has stored after writing them, and strikes out the files
of a month before it replaces that month. So a load that stops in between leaves a file out of the
ledger, never in it without its rows, and writing a file again replaces its folder. Notes are
appended; the last one of a file counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landfall.plans.storage import read_stored, table_exists, table_location

LEDGER = "_loaded_files"
#: `whole` is false for a file that a stream stores part by part.
NOTE_SCHEMA = "source_file string, load_month date, row_count bigint, held boolean, whole boolean, noted_at timestamp"


def read_notes(spark: SparkSession, warehouse: str) -> DataFrame:
    """All notes, oldest included; none if nothing was loaded yet."""
    try:
        return spark.read.schema(NOTE_SCHEMA).parquet(table_location(warehouse, LEDGER))
    except AnalysisException:
        return spark.createDataFrame([], NOTE_SCHEMA)


def read_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """The last note of each file that was ever loaded; `held` tells whether its rows are still stored."""
    last = F.max_by(F.struct("load_month", "row_count", "held", "whole"), "noted_at").alias("last")
    return read_notes(spark, warehouse).groupBy("source_file").agg(last).select("source_file", "last.*")


def _append(notes: DataFrame, warehouse: str) -> None:
    notes = notes.withColumn("noted_at", F.current_timestamp()).select("source_file", "load_month", "row_count", "held", "whole", "noted_at")
    notes.coalesce(1).write.mode("append").parquet(table_location(warehouse, LEDGER))


def note_files(spark: SparkSession, warehouse: str, files: DataFrame, months: list[_dt.date], whole: bool = True) -> None:
    """Note that the table holds `files` (source_file, load_month), all of `months`, with their rows there."""
    stored = read_stored(spark, warehouse, "immigration").where(F.col("load_month").isin(months))
    counts = stored.groupBy("source_file").agg(F.count("*").alias("row_count"))
    counted = files.select("source_file", "load_month").join(counts, "source_file", "left").fillna(0, ["row_count"])
    _append(counted.withColumns({"held": F.lit(True), "whole": F.lit(whole)}), warehouse)


def strike_out_months(spark: SparkSession, warehouse: str, months: list[_dt.date]) -> None:
    """Note that the rows of all files of some months are about to be removed."""
    if not table_exists(spark, warehouse, LEDGER):
        return
    gone = read_ledger(spark, warehouse).where(F.col("held") & F.col("load_month").isin(months))
    if not gone.isEmpty():
        _append(gone.withColumns({"held": F.lit(False), "row_count": F.lit(0).cast("bigint")}), warehouse)
