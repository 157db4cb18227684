"""Arrival-record transforms: the typed immigration table and the cleaning steps before it.

All of them are narrow projections and filters, except where rows of one record meet across
files (dedupe, latest version), which shuffle once on the record number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions.columns import cast_bigint, cast_int, sas_date
from landfall.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from landfall.schemas import RAW_ARRIVAL_COLUMNS

AIR = 1


def immigration(
    raw: DataFrame, transport_code: int | None = AIR, keep: tuple[str, ...] = (), legacy_admnum: bool = False
) -> DataFrame:
    """Typed, renamed arrivals of one transport mode (air by default).

    One select does the casts and renames, and the mode filter follows it; Catalyst evaluates
    the filter before the projection and the scan reads only the raw columns named here. `keep` carries extra
    input columns (such as a load month) through. Repeated rows stay; nothing is trimmed.
    Admission numbers exceed 32 bits and are kept as bigint; `legacy_admnum=True` applies the
    saturating int cast instead, as tables built for 32-bit readers had it.
    """
    out = raw.select(
        cast_int("cicid").alias("cicid"),
        cast_int("i94mon").alias("month"),
        cast_int("i94yr").alias("year"),
        cast_int("i94cit").alias("birth_country"),
        cast_int("i94res").alias("residence_country"),
        F.col("i94addr").alias("state_code"),
        F.col("i94port").alias("airport_code"),
        cast_int("i94visa").alias("visa_code"),
        cast_int("i94mode").alias("transport_code"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        F.col("gender"),
        cast_int("biryear").alias("birth_year"),
        F.col("visatype"),
        F.col("airline"),
        F.col("fltno"),
        (cast_int("admnum") if legacy_admnum else cast_bigint("admnum")).alias("admnum"),
        F.col("matflag"),
        *[F.col(k) for k in keep],
    )
    if transport_code is not None:
        out = out.where(F.col("transport_code") == transport_code)
    return out


def dedupe_arrival_records(raw: DataFrame) -> DataFrame:
    """Exact repeated rows removed; NULLs compare equal and NaN equals NaN.

    Few rows are repeats, so they are dealt out by record number before repeats are dropped: a task
    then holds one part of the records, not all rows that it read.
    """
    return raw.select(*RAW_ARRIVAL_COLUMNS).repartition("cicid").distinct()


def file_deliveries(files: DataFrame) -> DataFrame:
    """One row per logged file: file_month, first and last delivery time.

    A file logged twice (delivered again) becomes one row.
    """
    return files.groupBy("source_file").agg(
        F.min("file_month").alias("file_month"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.min("kind").alias("kind"),
    )


def logged_records(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Raw records of logged files, each with its file's month and delivery times.

    Records of unlogged files drop out; a file logged twice contributes its rows once. The
    file log is a few rows per million records, so it is normally broadcast.
    """
    return join_small(raw, file_deliveries(files), ["source_file"], "inner")


def ingest_arrival_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every record of a logged file, tagged with load_month and its first delivery time."""
    return logged_records(raw, files).select(
        *RAW_ARRIVAL_COLUMNS,
        F.col("file_month").alias("load_month"),
        F.col("first_delivered_at").alias("delivered_at"),
    )


def latest_row_per_record(rows: DataFrame, order: list) -> DataFrame:
    """One row per cicid: the first by `order`.

    A row_number window keyed by cicid. No record has more than a few versions, so no key is hot, and
    few rows would drop out before the shuffle: rows are dealt out first, so that tasks sort one part of
    the records each, not all rows that they read.
    """
    # As text, since Spark deals fractional numbers out once more for a window. Adding 0 makes -0 equal to 0.
    dealt = rows.withColumn("_key", (F.col("cicid") + F.lit(0.0)).cast("string")).repartition("_key")
    w = W.partitionBy("_key").orderBy(*order)
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_key")


def latest_arrival_version(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The row of each record number from the file delivered last; one row per cicid.

    Copies within that file are identical, so any one of them is the record's row.
    """
    rows = logged_records(raw, files)
    latest = latest_row_per_record(rows, [F.col("last_delivered_at").desc(), F.col("source_file").desc()])
    return latest.select(*RAW_ARRIVAL_COLUMNS)


def rows_of_files(raw: DataFrame, wanted: DataFrame) -> DataFrame:
    """Raw rows of the `wanted` files, with the other columns of that table.

    The scan gets the smallest and largest wanted name as a filter, so it skips the parts of the
    arrivals that lie outside. One job finds both names and whether the list is small.
    """
    first, last, count = wanted.agg(F.min("source_file"), F.max("source_file"), F.count("*")).first()
    within = raw.where(F.col("source_file").between(F.lit(first), F.lit(last)))
    return join_small(within, wanted, ["source_file"], "inner", known_small=count <= DEFAULT_BROADCAST_ROWS)


def month_input(raw: DataFrame, files: DataFrame, month) -> DataFrame:
    """Raw rows of the regular files for one file month, with load_month set to it."""
    regular = (
        files.where((F.col("kind") == "regular") & (F.col("file_month") == F.lit(month).cast("date")))
        .select("source_file", F.col("file_month").alias("load_month"))
        .distinct()
    )
    return rows_of_files(raw, regular)


def stratified_sample(df: DataFrame, row_id_cols: list[str], stratum: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample within each stratum, reproducible from the seed.

    Each row's draw is a hash of the seed and the columns that identify the row (such as its
    file and position), so the draw does not depend on partitioning or task retries, and
    identical rows are drawn independently. Since every row is drawn on its own with the
    same probability, each stratum is sampled at `fraction` independent of its size.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(stratum), *[F.col(c) for c in row_id_cols]), F.lit(1 << 30)) / float(1 << 30))
    return df.where(draw < F.lit(fraction))


# Oracle SQL over the raw tables, used by the tests.
_INT = "CASE WHEN isnan({c}) THEN 0 WHEN {c} >= 2147483647 THEN 2147483647 WHEN {c} <= -2147483648 THEN -2147483648 ELSE CAST(trunc({c}) AS INTEGER) END"
_DATE = "CASE WHEN {c} > -715510 AND {c} < 2936550 AND NOT isnan({c}) THEN DATE '1960-01-01' + CAST(trunc({c}) AS INTEGER) END"


def _i(c: str) -> str:
    return _INT.format(c=c)


def _d(c: str) -> str:
    return _DATE.format(c=c)


IMMIGRATION_SELECT_SQL = f"""
SELECT {_i('cicid')} AS cicid, {_i('i94mon')} AS month, {_i('i94yr')} AS year,
       {_i('i94cit')} AS birth_country, {_i('i94res')} AS residence_country,
       i94addr AS state_code, i94port AS airport_code, {_i('i94visa')} AS visa_code,
       {_i('i94mode')} AS transport_code, {_d('arrdate')} AS arrival_date,
       {_d('depdate')} AS departure_date, gender, {_i('biryear')} AS birth_year, visatype,
       airline, fltno, CAST(trunc(admnum) AS BIGINT) AS admnum, matflag
"""

IMMIGRATION_SQL = f"{IMMIGRATION_SELECT_SQL} FROM arrival_records WHERE {_i('i94mode')} = 1"

DEDUPE_ARRIVAL_RECORDS_SQL = "SELECT DISTINCT * FROM arrival_records"

_FILES_SQL = """
SELECT source_file, min(file_month) AS file_month, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM arrival_files GROUP BY source_file
"""

INGEST_ARRIVAL_FILES_SQL = f"""
SELECT r.*, f.file_month AS load_month, CAST(f.first_delivered_at AS TIMESTAMP) AS delivered_at
FROM arrival_records r JOIN ({_FILES_SQL}) f USING (source_file)
"""

LATEST_ARRIVAL_VERSION_SQL = f"""
SELECT DISTINCT ON (r.cicid) r.*
FROM arrival_records r JOIN ({_FILES_SQL}) f USING (source_file)
ORDER BY r.cicid, f.last_delivered_at DESC, r.source_file DESC
"""
