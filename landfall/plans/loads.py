"""Load jobs: dimensions, one month, a year's backfill, its resumption, and the gates.

Every job is a function over DataFrames and a warehouse folder. Dimensions are rebuilt as
whole tables; arrivals and the fact are written month by month, and each written month is
gated on a non-zero row count read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators import labels
from landfall.operators.arrivals import immigration, rows_of_files
from landfall.operators.fact import imm_city_demographics
from landfall.operators.places import airport_detail, cities_demographics
from landfall.plans.ledger import note_files, read_notes, strike_out_months
from landfall.plans.storage import (
    DataQualityError,
    as_date,
    read_month,
    read_stored,
    table_exists,
    table_location,
    write_month,
    write_months,
    write_table,
)
from landfall.schemas import CODE_LISTS

IMMIGRATION = "immigration"
FACT = "imm_city_demographics"
PROGRESS = "_backfill_progress"

# Months that a backfill reads in one pass over the arrivals and notes as complete together.
MONTHS_AT_ONCE = 6
TABLE_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_month", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_COUNT_SCHEMA)


def _write_counted(df: DataFrame, warehouse: str, table: str) -> int:
    """Replace a whole table and return the rows written, counted from the written files
    (a count of Parquet files reads only their footers)."""
    write_table(df, warehouse, table)
    return read_stored(df.sparkSession, warehouse, table).count()


# Dimension tables are small and independent, so their writes run as concurrent Spark jobs.
DIMENSION_WRITERS = 4


def _dimension_builds(lines: DataFrame, airports: DataFrame, demographics: DataFrame) -> list[tuple[str, DataFrame]]:
    builds = [(table, build(lines)) for table, build in labels.DIMENSIONS.items()]
    builds.append(("airport_detail", airport_detail(airports)))
    builds.append(("cities_demographics", cities_demographics(demographics)))
    return builds


def _write_all(builds: list[tuple[str, DataFrame]], warehouse: str, count: bool) -> list[tuple[str, int]]:
    """Write each (table, frame) and optionally count it back, several tables at a time."""
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        table, df = item
        if count:
            return table, _write_counted(df, warehouse, table)
        write_table(df, warehouse, table)
        return table, -1

    with ThreadPoolExecutor(max_workers=DIMENSION_WRITERS) as pool:
        return list(pool.map(one, builds))


def load_code_lists(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Parse the five code lists and replace their tables; a malformed line fails the job
    before any table is replaced. Returns rows written per table."""
    labels.assert_well_formed(lines)
    builds = [(table, build(lines)) for table, build in labels.DIMENSIONS.items()]
    return _counts_frame(spark, _write_all(builds, warehouse, count=True))


def load_airport_detail(spark: SparkSession, airports: DataFrame, warehouse: str) -> DataFrame:
    return _counts_frame(spark, [("airport_detail", _write_counted(airport_detail(airports), warehouse, "airport_detail"))])


def load_cities_demographics(spark: SparkSession, demographics: DataFrame, warehouse: str) -> DataFrame:
    rows = _write_counted(cities_demographics(demographics), warehouse, "cities_demographics")
    return _counts_frame(spark, [("cities_demographics", rows)])


def load_dimensions(
    spark: SparkSession, lines: DataFrame, airports: DataFrame, demographics: DataFrame, warehouse: str
) -> DataFrame:
    """Rebuild all seven dimension tables in one job; rerunning gives the same tables."""
    labels.assert_well_formed(lines)
    rows = _write_all(_dimension_builds(lines, airports, demographics), warehouse, count=True)
    return _counts_frame(spark, rows)


def write_dimensions(
    spark: SparkSession, lines: DataFrame, airports: DataFrame, demographics: DataFrame, warehouse: str
) -> None:
    """Replace all seven dimension tables without counting them (for loads that only read them)."""
    labels.assert_well_formed(lines)
    _write_all(_dimension_builds(lines, airports, demographics), warehouse, count=False)


def gate_month(spark: SparkSession, warehouse: str, table: str, month) -> DataFrame:
    """Count the stored rows of one month; fail when the month is missing or empty."""
    m = as_date(month)
    n = read_month(spark, warehouse, table, m).count()
    if n == 0:
        raise DataQualityError(f"{table} has no rows for load_month {m.isoformat()}")
    return spark.createDataFrame([(table, m, n, True)], REPORT_SCHEMA)


def check_immigration_month(spark: SparkSession, warehouse: str, month) -> DataFrame:
    return gate_month(spark, warehouse, IMMIGRATION, month)


def check_fact_month(spark: SparkSession, warehouse: str, month) -> DataFrame:
    return gate_month(spark, warehouse, FACT, month)


def _regular_files(files: DataFrame, months: list[_dt.date]) -> DataFrame:
    """The regular files of some months, each once: source_file and load_month."""
    wanted = F.col("file_month").isin(months) & (F.col("kind") == "regular")
    return files.where(wanted).select("source_file", F.col("file_month").alias("load_month")).distinct()


def _write_immigration_month(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, month) -> DataFrame:
    """Write one file month of arrivals into its partition and gate it; returns the gate's row."""
    m = as_date(month)
    month_files = _regular_files(files, [m])
    _note_progress(spark, warehouse, [m], completed=False)
    strike_out_months(spark, warehouse, [m])
    write_month(immigration(rows_of_files(raw, month_files), keep=("load_month", "source_file")), warehouse, IMMIGRATION, m)
    note_files(spark, warehouse, month_files, [m])
    return gate_month(spark, warehouse, IMMIGRATION, m)


def load_month_immigration(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, month) -> DataFrame:
    """Write one file month of arrivals into its partition, then gate it. Returns the month's
    stored rows."""
    _write_immigration_month(spark, raw, files, warehouse, month)
    return read_month(spark, warehouse, IMMIGRATION, month)


def build_fact_month(spark: SparkSession, warehouse: str, month, match_state: bool = False) -> DataFrame:
    """The fact rows of one stored arrivals month, read with partition pruning."""
    arrivals = read_month(spark, warehouse, IMMIGRATION, month)
    detail = read_stored(spark, warehouse, "airport_detail")
    cities = read_stored(spark, warehouse, "cities_demographics")
    return imm_city_demographics(arrivals, detail, cities, match_state=match_state, keep=("load_month",))


def _write_fact_month(spark: SparkSession, warehouse: str, month, match_state: bool = False) -> DataFrame:
    """Write one month of the fact table from the stored arrivals month and gate it; returns
    the gate's row."""
    m = as_date(month)
    write_month(build_fact_month(spark, warehouse, m, match_state), warehouse, FACT, m)
    gate = gate_month(spark, warehouse, FACT, m)
    _note_progress(spark, warehouse, [m], completed=True)
    return gate


def load_month_fact(spark: SparkSession, warehouse: str, month, match_state: bool = False) -> DataFrame:
    """Write one month of the fact table from the stored arrivals month, then gate it."""
    _write_fact_month(spark, warehouse, month, match_state)
    return read_month(spark, warehouse, FACT, month)


def load_month(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, month) -> DataFrame:
    """Load a month's arrivals, gate them, build and write its fact rows, gate those.

    Each gate counts the month read back from storage; a failed arrivals gate raises before
    the fact step runs. Returns the two gates' rows.
    """
    m = as_date(month)
    first = _write_immigration_month(spark, raw, files, warehouse, m)
    second = _write_fact_month(spark, warehouse, m)
    return first.union(second)


def _report(spark: SparkSession, warehouse: str, months: list[_dt.date]) -> DataFrame:
    """Stored rows per requested month of both monthly tables, from one pruned aggregation each."""
    per_table = [
        read_stored(spark, warehouse, table).where(F.col("load_month").isin(months))
        .groupBy("load_month").count().withColumn("table_name", F.lit(table))
        for table in (IMMIGRATION, FACT)
    ]
    counts = {(r["table_name"], r["load_month"]): r["count"] for r in per_table[0].unionByName(per_table[1]).collect()}
    rows = [(table, m, int(counts.get((table, m), 0)), counts.get((table, m), 0) > 0) for table in (IMMIGRATION, FACT) for m in months]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _progress_path(warehouse: str) -> str:
    return table_location(warehouse, PROGRESS)


def completed_months(spark: SparkSession, warehouse: str) -> set[_dt.date]:
    """Months whose both tables were written and gated, and not been touched since."""
    if not table_exists(spark, warehouse, PROGRESS):
        return set()
    last = spark.read.parquet(_progress_path(warehouse)).groupBy("load_month").agg(F.max_by("completed", "noted_at").alias("completed"))
    return {r["load_month"] for r in last.where("completed").collect()}


def _note_progress(spark: SparkSession, warehouse: str, months: list[_dt.date], completed: bool) -> None:
    """Note that months are complete, or are about to be rewritten; the last note of a month counts."""
    noted = spark.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, months))).alias("load_month"))
    noted = noted.select("load_month", F.lit(completed).alias("completed"), F.current_timestamp().alias("noted_at"))
    noted.write.mode("append").parquet(_progress_path(warehouse))


def load_months(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, months: list[_dt.date]) -> None:
    """Load several months of both tables in one pass each, replacing only those months.

    Every requested month must have incoming arrivals before anything is written, and every
    month must have fact rows before the fact table is touched. Both gates are count-only
    queries, so Spark reads just the columns they need (file name and mode for arrivals, join
    keys and month for the fact) before the full rows are read once for the write.
    """
    if not months:
        return
    month_files = _regular_files(files, months)
    incoming = immigration(rows_of_files(raw, month_files), keep=("load_month", "source_file"))
    present = {r["load_month"] for r in incoming.groupBy("load_month").count().collect()}
    missing = [m for m in months if m not in present]
    if missing:
        raise DataQualityError(f"no incoming arrivals for {', '.join(m.isoformat() for m in missing)}")
    _note_progress(spark, warehouse, months, completed=False)
    strike_out_months(spark, warehouse, months)
    if table_exists(spark, warehouse, IMMIGRATION):
        earlier = read_stored(spark, warehouse, IMMIGRATION).where(F.col("load_month").isin(months))
        for r in earlier.select("load_month").distinct().collect():  # may hold files that do not come again
            write_month(incoming.limit(0), warehouse, IMMIGRATION, r["load_month"])
    write_months(incoming, warehouse, IMMIGRATION)
    note_files(spark, warehouse, month_files, months)

    stored = read_stored(spark, warehouse, IMMIGRATION).where(F.col("load_month").isin(months))
    detail = read_stored(spark, warehouse, "airport_detail")
    cities = read_stored(spark, warehouse, "cities_demographics")
    fact = imm_city_demographics(stored, detail, cities, keep=("load_month",))
    fact_months = {r["load_month"] for r in fact.groupBy("load_month").count().collect()}
    empty = [m for m in months if m not in fact_months]
    if empty:
        raise DataQualityError(f"{FACT} would have no rows for {', '.join(m.isoformat() for m in empty)}")
    write_months(fact, warehouse, FACT)


def outdated_fact_months(spark: SparkSession, warehouse: str) -> list[_dt.date]:
    """Months whose stored arrivals changed after their fact rows were last built."""
    changed = read_notes(spark, warehouse).groupBy("load_month").agg(F.max("noted_at").alias("changed_at"))
    if table_exists(spark, warehouse, PROGRESS):
        notes = spark.read.parquet(_progress_path(warehouse)).where("completed")
        built = notes.groupBy("load_month").agg(F.max("noted_at").alias("built_at"))
        changed = changed.join(built, "load_month", "left").where("built_at is null or built_at < changed_at")
    return sorted(r["load_month"] for r in changed.select("load_month").collect())


def refresh_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bring the fact table in line with the stored arrivals; returns the whole fact table.

    Only months whose arrivals changed since their fact rows were built are rebuilt, from the stored
    dimensions. A month left without fact rows is stored empty. Running again writes nothing.
    """
    months = outdated_fact_months(spark, warehouse)
    for month in months:
        write_month(build_fact_month(spark, warehouse, month), warehouse, FACT, month)
        _note_progress(spark, warehouse, [month], completed=True)
    return read_stored(spark, warehouse, FACT)


def _load_in_batches(
    spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, months: list[_dt.date], at_once: int
) -> None:
    """Load, gate and note `at_once` months after another, so that a stop loses at most those."""
    for i in range(0, len(months), at_once):
        some = months[i : i + at_once]
        load_months(spark, raw, files, warehouse, some)
        failed = [r for r in _report(spark, warehouse, some).collect() if not r["passed"]]
        if failed:
            raise DataQualityError(f"empty months after load: {failed}")
        _note_progress(spark, warehouse, some, completed=True)


def backfill(
    spark: SparkSession, raw: DataFrame, files: DataFrame, lines: DataFrame, airports: DataFrame,
    demographics: DataFrame, warehouse: str, months: list[_dt.date], at_once: int = MONTHS_AT_ONCE,
) -> DataFrame:
    """Build dimensions once, load the months in batches, report 2 rows per month."""
    months = [as_date(m) for m in months]
    write_dimensions(spark, lines, airports, demographics, warehouse)
    _load_in_batches(spark, raw, files, warehouse, months, at_once)
    return _report(spark, warehouse, months)


def resume_backfill(
    spark: SparkSession, raw: DataFrame, files: DataFrame, lines: DataFrame, airports: DataFrame,
    demographics: DataFrame, warehouse: str, months: list[_dt.date], at_once: int = MONTHS_AT_ONCE,
) -> DataFrame:
    """Finish a stopped backfill: months recorded as completed stay untouched; partly written
    or missing months are loaded again whole (each replaces its own partition)."""
    months = [as_date(m) for m in months]
    done = completed_months(spark, warehouse)
    todo = [m for m in months if m not in done]
    if todo:
        if not all(table_exists(spark, warehouse, t) for t in (*labels.DIMENSIONS, "airport_detail", "cities_demographics")):
            write_dimensions(spark, lines, airports, demographics, warehouse)
        _load_in_batches(spark, raw, files, warehouse, todo, at_once)
    return _report(spark, warehouse, months)


def rerun_month(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, month) -> DataFrame:
    """Reload one month of both tables; the month is replaced, never appended to."""
    return load_month(spark, raw, files, warehouse, month)


__all__ = [
    "CODE_LISTS",
    "DataQualityError",
    "backfill",
    "check_fact_month",
    "check_immigration_month",
    "completed_months",
    "gate_month",
    "load_airport_detail",
    "load_cities_demographics",
    "load_code_lists",
    "load_dimensions",
    "load_month",
    "load_month_fact",
    "load_month_immigration",
    "load_months",
    "outdated_fact_months",
    "refresh_fact",
    "rerun_month",
    "resume_backfill",
]


# Oracle SQL of the jobs' results for the default month and year, used by the tests.
_M = "DATE '2016-04-01'"


def _month_imm_sql(month_sql: str) -> str:
    from landfall.operators.arrivals import IMMIGRATION_SQL

    return (
        f"SELECT *, {month_sql} AS load_month FROM ({IMMIGRATION_SQL} AND source_file IN "
        f"(SELECT source_file FROM arrival_files WHERE kind = 'regular' AND file_month = {month_sql}))"
    )


def _month_fact_sql(month_sql: str) -> str:
    from landfall.operators.fact import fact_sql

    return f"SELECT *, {month_sql} AS load_month FROM ({fact_sql(False, _month_imm_sql(month_sql))})"


def _report_sql(months_sql: str) -> str:
    return f"""
WITH m AS (SELECT CAST(unnest({months_sql}) AS DATE) AS load_month),
c AS (
  SELECT 'immigration' AS table_name, m.load_month, (SELECT count(*) FROM ({_month_imm_sql('m.load_month')})) AS row_count FROM m
  UNION ALL
  SELECT 'imm_city_demographics', m.load_month, (SELECT count(*) FROM ({_month_fact_sql('m.load_month')})) FROM m)
SELECT table_name, load_month, row_count, row_count > 0 AS passed FROM c
"""


LOAD_MONTH_IMMIGRATION_SQL = _month_imm_sql(_M)
LOAD_MONTH_FACT_SQL = _month_fact_sql(_M)
LOAD_MONTH_SQL = _report_sql(f"[{_M}]")
CHECK_IMMIGRATION_MONTH_SQL = f"SELECT * FROM ({LOAD_MONTH_SQL}) WHERE table_name = 'immigration'"
CHECK_FACT_MONTH_SQL = f"SELECT * FROM ({LOAD_MONTH_SQL}) WHERE table_name = 'imm_city_demographics'"
BACKFILL_YEAR_SQL = _report_sql("generate_series(DATE '2016-01-01', DATE '2016-12-01', INTERVAL 1 MONTH)")


def _code_list_counts_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM code_list_lines WHERE list_name = '{list_name}'"
        for list_name, (table, _, _) in CODE_LISTS.items()
    )
    return rows


def _dimension_counts_sql() -> str:
    from landfall.operators.places import AIRPORT_DETAIL_SQL, CITIES_DEMOGRAPHICS_SQL

    return (
        f"{_code_list_counts_sql()} UNION ALL SELECT 'airport_detail', count(*) FROM ({AIRPORT_DETAIL_SQL}) "
        f"UNION ALL SELECT 'cities_demographics', count(*) FROM ({CITIES_DEMOGRAPHICS_SQL})"
    )


LOAD_CODE_LISTS_SQL = _code_list_counts_sql()
LOAD_DIMENSIONS_SQL = _dimension_counts_sql()
REFRESH_AND_LOAD_MONTH_SQL = (
    f"SELECT table_name, CAST(NULL AS DATE) AS load_month, row_count FROM ({LOAD_DIMENSIONS_SQL}) "
    f"UNION ALL SELECT table_name, load_month, row_count FROM ({LOAD_MONTH_SQL})"
)
