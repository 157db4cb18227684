"""Readers of the raw inputs and of stored tables.

Raw inputs live in one folder as Parquet tables named after their contents. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.schemas import AIRPORT_LIST_SCHEMA, ARRIVAL_FILES_SCHEMA, DEMOGRAPHICS_SCHEMA, RAW_ARRIVAL_SCHEMA

if TYPE_CHECKING:
    import pyarrow as pa


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw input table of folder `root` by name."""
    return spark.read.parquet(table_path(root, name))


def check_declared_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail when any file at `path` lacks a declared column or carries it with another type.

    The executors read the files' footers, and the error names files and columns (at most five). A
    column that the folder names hold, as in a partitioned table, need not be in the files.
    """
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem
        from pyspark.sql.pandas.types import from_arrow_type

        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                store, name = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", file)))
                with store.open_input_file(name) as data:
                    own = {f.name: from_arrow_type(f.type).simpleString() for f in pq.read_schema(data)}
                for column, kind in declared.items():
                    if column not in own and f"/{column}=" not in file:
                        found.append(f"{file}: missing column {column}")
                    elif own.get(column, kind) != kind:
                        found.append(f"{file}: column {column} is {own[column]}, declared {kind}")
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["problem"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    if wrong := [r["problem"] for r in files.select("path").mapInArrow(problems, "problem string").limit(5).collect()]:
        raise ValueError("; ".join(wrong))


def read_arrival_records(spark: SparkSession, root: str, validate: bool = True) -> DataFrame:
    """Raw arrival records under their declared 29-column schema, never an inferred one."""
    path = table_path(root, "arrival_records")
    if validate:
        check_declared_schema(spark, path, RAW_ARRIVAL_SCHEMA)
    return spark.read.schema(RAW_ARRIVAL_SCHEMA).parquet(path)


def read_arrival_files(spark: SparkSession, root: str) -> DataFrame:
    """The delivery log of arrival files."""
    df = read_table(spark, root, "arrival_files")
    return df.select(
        F.col("source_file").cast("string"),
        F.col("file_month").cast("date"),
        F.col("delivered_at").cast("timestamp"),
        F.col("kind").cast("string"),
    )


def read_code_list_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_list_lines")


def read_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airport_codes")


def read_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_demographics")


def scan_text(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A code-list text file as (list_name, line_no, value) rows, read on the executors.

    Line numbers come from each row's position in its file, so no row passes the driver.
    """
    lines = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    from pyspark.sql import Window as W

    w = W.partitionBy("_file").orderBy("_pos")
    return lines.select(
        F.lit(list_name).alias("list_name"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col("value"),
    )


# Column names of the raw demographics CSV, as headed in the file, to our snake-case names.
DEMOGRAPHICS_CSV_NAMES = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}


def demographics_headers() -> StructType:
    """The declared types of the demographics list under the names of its CSV header."""
    headers = {name: header for header, name in DEMOGRAPHICS_CSV_NAMES.items()}
    return StructType([StructField(headers[f.name], f.dataType) for f in DEMOGRAPHICS_SCHEMA.fields])


def scan_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """A CSV file with a header. Types are inferred unless a schema is given.

    A given schema binds by header name: the file may have its columns in another order, and further
    ones, which are left out. A declared column that the header lacks fails.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    header = reader.csv(path).columns
    if missing := [f.name for f in schema.fields if f.name not in header]:
        raise ValueError(f"{path}: the header lacks {', '.join(missing)}")
    declared = {f.name: f for f in schema.fields}
    own = StructType([declared.get(name, StructField(name, StringType())) for name in header])
    return reader.schema(own).option("enforceSchema", False).csv(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_delivered_lists(
    spark: SparkSession, code_lists: dict[str, str], airports: str, demographics: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Code-list lines, airport list and demographics from the files they are delivered as.

    `code_lists` maps each list's name to its text file; the other two are the paths of CSV files,
    read under declared types.
    """
    lines = reduce(DataFrame.unionByName, [scan_text(spark, path, name) for name, path in sorted(code_lists.items())])
    return lines, scan_airport_csv(spark, airports, AIRPORT_LIST_SCHEMA), scan_demographics_csv(spark, demographics, demographics_headers())


def scan_airport_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The comma-separated airport list, in the shape of the airport_codes table."""
    return scan_csv(spark, path, schema)


def scan_demographics_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The semicolon-separated city demographics list, with snake-case column names."""
    df = scan_csv(spark, path, schema, sep=";")
    return df.withColumnsRenamed({k: v for k, v in DEMOGRAPHICS_CSV_NAMES.items() if k in df.columns})


__all__ = [
    "ARRIVAL_FILES_SCHEMA",
    "RAW_ARRIVAL_SCHEMA",
    "check_declared_schema",
    "read_airport_codes",
    "read_arrival_files",
    "read_arrival_records",
    "read_city_demographics",
    "read_code_list_lines",
    "read_delivered_lists",
    "read_table",
    "scan_airport_csv",
    "scan_csv",
    "scan_demographics_csv",
    "scan_text",
    "table_path",
]
