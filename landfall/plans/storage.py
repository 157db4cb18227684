"""Table layout of the warehouse: whole tables, and monthly tables partitioned by load_month.

A month is defined by its file, not by the dates of its rows, so monthly tables carry a
separate `load_month` partition column. Replacing a month overwrites that month's directory
only, so reruns are idempotent and leave other months alone; reading one month prunes to
its directory. A monthly table with a `source_file` column keeps each delivered file in a
directory of its own below the month, so a file can be added, or written again, by itself.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landfall.schemas import IMMIGRATION_TABLE_SCHEMA

# Tables read under a declared schema, so that they can be read while they hold no file.
DECLARED = {"immigration": IMMIGRATION_TABLE_SCHEMA}


class DataQualityError(RuntimeError):
    """A gate found a stored table or month empty or missing."""


def table_location(warehouse: str, table: str) -> str:
    return os.path.join(warehouse, table)


def as_date(month) -> _dt.date:
    if isinstance(month, _dt.datetime):
        return month.date()
    if isinstance(month, _dt.date):
        return month
    return _dt.date.fromisoformat(str(month))


def month_location(warehouse: str, table: str, month) -> str:
    return os.path.join(table_location(warehouse, table), f"load_month={as_date(month).isoformat()}")


def write_table(df: DataFrame, warehouse: str, table: str) -> str:
    """Replace a whole table."""
    path = table_location(warehouse, table)
    df.write.mode("overwrite").parquet(path)
    return path


def read_stored(spark: SparkSession, warehouse: str, table: str, with_parts: bool = False) -> DataFrame:
    """A stored table; `with_parts` keeps the column that says which landed part a row came from."""
    reader = spark.read.schema(DECLARED[table]) if table in DECLARED else spark.read
    df = reader.parquet(table_location(warehouse, table))
    return df if with_parts else df.drop("landed_part")


def _by_file(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "source_file"]


def write_month(df: DataFrame, warehouse: str, table: str, month) -> str:
    """Replace one month of a monthly table by overwriting that month's directory.

    An empty frame still empties the month, so a later gate cannot pass on stale rows.
    """
    path = month_location(warehouse, table, month)
    df.drop("load_month").write.mode("overwrite").partitionBy(*_by_file(df)).parquet(path)
    return path


def write_months(df: DataFrame, warehouse: str, table: str) -> None:
    """Replace the months present in `df`, or in a table kept by file the files present in it;
    others stay (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_month", *_by_file(df))
        .parquet(table_location(warehouse, table))
    )


def read_month(spark: SparkSession, warehouse: str, table: str, month) -> DataFrame:
    """One stored month, with its load_month column; the filter prunes to one directory.

    The delivered file of each row, where a table is kept by file, is left out.
    """
    m = as_date(month)
    try:
        df = read_stored(spark, warehouse, table)
    except AnalysisException as e:
        raise DataQualityError(f"table {table} is missing: {e}") from e
    return df.where(F.col("load_month") == F.lit(m)).drop("source_file")


def table_exists(spark: SparkSession, warehouse: str, table: str) -> bool:
    """Whether a stored table can be read (works for any file system Spark can list)."""
    try:
        read_stored(spark, warehouse, table).schema
    except AnalysisException:
        return False
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on any store that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created, on any store that Spark writes to."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def months_of(year: int) -> list[_dt.date]:
    return [_dt.date(year, m, 1) for m in range(1, 13)]
