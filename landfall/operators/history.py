"""How delivered records change: the versions of each record, and the values of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions.columns import cast_int, month_index
from landfall.operators.arrivals import logged_records
from landfall.schemas import RAW_ARRIVAL_COLUMNS

VERSIONED = sorted(set(RAW_ARRIVAL_COLUMNS) - {"source_file"})
#: Code columns whose values are compared between months.
CODE_COLUMNS = ["i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype"]


def arrival_version_history(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Each delivered version of each record, when it was valid and which columns it changed.

    One row per record number and logged file. A version is valid from its file's last delivery until
    the next version's. NULL equals NULL and NaN equals NaN. All windows share one shuffle and sort by
    record number, and no record has more than a few versions.
    """
    record = W.partitionBy("cicid").orderBy("last_delivered_at", "source_file")
    values = F.struct(*VERSIONED)
    rows = logged_records(raw, files).select(*VERSIONED, "source_file", "last_delivered_at")
    rows = rows.withColumns({"before": F.lag(values).over(record), "file_before": F.lag("source_file").over(record)})
    # Repeats within a file are copies, so the row before a version's first one stands for the version before.
    rows = rows.where(~F.col("file_before").eqNullSafe(F.col("source_file")))
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSIONED]
    return rows.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        F.row_number().over(record).alias("version"),
        "source_file",
        F.col("last_delivered_at").alias("valid_from"),
        F.lead("last_delivered_at").over(record).alias("valid_to"),
        F.when(F.col("file_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_columns"),
    )


def monthly_value_drift(raw: DataFrame, columns: list[str] = CODE_COLUMNS) -> DataFrame:
    """How far the values of each code column moved from one file month to the next.

    `distance` is half the sum of the absolute differences between the shares of all values: 0 for
    equal shares, 1 when no value is shared. `new_values` and `gone_values` count the values of only
    this month and of only the month before. A month is compared if the calendar month before has rows.
    All columns are counted in one pass, and tasks add up equal values before the shuffle.
    """
    value = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
    month = month_index(cast_int("i94yr"), cast_int("i94mon"))
    values = raw.select(month.alias("at"), F.inline(F.array(*map(value, columns)))).where("at is not null")
    counts = values.groupBy("at", "column_name", "value").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(W.partitionBy("at", "column_name"))
    shares = counts.select("at", "column_name", "value", share.alias("now"), F.lit(0.0).alias("before"))
    earlier = shares.select((F.col("at") + 1).alias("at"), "column_name", "value", F.lit(0.0).alias("now"), F.col("now").alias("before"))
    both = shares.unionByName(earlier).groupBy("at", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    drift = both.groupBy("at", "column_name").agg(
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("distance"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("gone_values"),
        F.sum("now").alias("now"),
        F.sum("before").alias("before"),
    )
    compared = drift.where("now > 0 and before > 0")
    return compared.select(
        F.expr("at div 12").cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        "column_name", "distance", "new_values", "gone_values",
    )


# Reference SQL over the raw tables.
def _history_sql() -> str:
    changed = ", ".join(f"CASE WHEN lag({c}) OVER w IS DISTINCT FROM {c} THEN '{c}' END" for c in VERSIONED)
    return f"""
WITH f AS (SELECT source_file, max(delivered_at) AS delivered_at FROM arrival_files GROUP BY source_file),
r AS (SELECT DISTINCT ON (cicid, source_file) r.*, f.delivered_at FROM arrival_records r JOIN f USING (source_file))
SELECT CAST(cicid AS BIGINT) AS cicid, CAST(row_number() OVER w AS INTEGER) AS version, source_file,
       CAST(delivered_at AS TIMESTAMP) AS valid_from, CAST(lead(delivered_at) OVER w AS TIMESTAMP) AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_columns
FROM r WINDOW w AS (PARTITION BY cicid ORDER BY delivered_at, source_file)
"""


def _drift_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT CAST(i94yr * 12 + i94mon - 1 AS INTEGER) AS m, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM arrival_records"
        for c in CODE_COLUMNS
    )
    return f"""
WITH v AS ({values}),
s AS (SELECT m, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY m, column_name) AS share FROM v GROUP BY m, column_name, value),
b AS (SELECT m + 1 AS m, column_name, value, share FROM s),
j AS (
  SELECT coalesce(s.m, b.m) AS m, coalesce(s.column_name, b.column_name) AS column_name, s.share AS now, b.share AS before
  FROM s FULL JOIN b ON s.m = b.m AND s.column_name = b.column_name AND s.value IS NOT DISTINCT FROM b.value)
SELECT m // 12 AS year, m % 12 + 1 AS month, column_name, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS distance,
       count(*) FILTER (before IS NULL) AS new_values, count(*) FILTER (now IS NULL) AS gone_values
FROM j GROUP BY m, column_name HAVING count(now) > 0 AND count(before) > 0
"""


ARRIVAL_VERSION_HISTORY_SQL = _history_sql()
MONTHLY_VALUE_DRIFT_SQL = _drift_sql()
