"""Incremental maintenance of the immigration table: new deliveries and re-sent corrections.

All jobs are idempotent by construction. New files are written into their own folders of the table, so
replaying a file replaces it instead of appending it twice; the shared ledger says which files the
table holds, and it and the progress mark are written only after the rows. Re-sent corrections rewrite
only the months they change, staged first in the warehouse so no job overwrites a path it is reading.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from landfall.operators.arrivals import file_deliveries, immigration, latest_row_per_record, rows_of_files
from landfall.operators.joins import join_small
from landfall.plans.ledger import note_files, read_ledger
from landfall.plans.storage import read_stored, remove_own_folder, table_location, write_month, write_months
from landfall.schemas import IMMIGRATION_COLUMNS, RAW_ARRIVAL_COLUMNS

MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampType())])


def read_mark(spark: SparkSession, progress_path: str, default: _dt.datetime) -> _dt.datetime:
    """The stored progress mark (latest delivery time loaded), or `default` if none is stored."""
    try:
        row = spark.read.parquet(progress_path).agg(F.max("mark")).first()
    except AnalysisException:
        return default
    return row[0] if row and row[0] is not None else default


def write_mark(spark: SparkSession, progress_path: str, mark: _dt.datetime) -> None:
    spark.createDataFrame([(mark,)], MARK_SCHEMA).write.mode("overwrite").parquet(progress_path)


def _store_files(spark: SparkSession, raw: DataFrame, new_files: DataFrame, warehouse: str) -> bool:
    """Write the rows of whole files (source_file, load_month) into their own folders and note them in
    the ledger; false if there are none."""
    months = [r["load_month"] for r in new_files.select("load_month").distinct().collect()]
    if months:
        rows = immigration(rows_of_files(raw, new_files), keep=("source_file", "load_month"))
        write_months(rows, warehouse, "immigration")
        note_files(spark, warehouse, new_files, months)
    return bool(months)


def incremental_file_load(
    spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str, progress_path: str, default_mark: _dt.datetime
) -> DataFrame:
    """Append to the immigration table the rows of files first delivered after the stored mark.

    Files that this table already holds are left alone, and files after `default_mark` that another
    load has removed since come back. Returns the rows appended, each with source_file and load_month.
    A file logged twice is loaded once; a rerun with the new mark appends nothing; a run stopped
    before it noted its files writes them again in their own folders, so each still appears once.
    """
    mark = read_mark(spark, progress_path, default_mark)
    at, ledger = F.col("first_delivered_at"), read_ledger(spark, warehouse).select("source_file", "held")
    due = (at > F.lit(mark)) | (F.col("held").isNotNull() & (at > F.lit(default_mark)))
    logged = file_deliveries(files).join(ledger, "source_file", "left").where(due & ~F.coalesce("held", F.lit(False)))
    # The ledger changes below, so the files are fixed before: a few rows per million arrivals.
    listed = [(r[0], r[1], r[2]) for r in logged.select("source_file", "file_month", "first_delivered_at").collect()]
    new_files = spark.createDataFrame([r[:2] for r in listed], "source_file string, load_month date")
    if not _store_files(spark, raw, new_files, warehouse):
        return immigration(raw.withColumn("load_month", F.lit(None).cast("date")), keep=("source_file", "load_month")).limit(0)
    write_mark(spark, progress_path, max(time.astimezone() for time in [mark, *(r[2] for r in listed)]))
    return join_small(read_stored(spark, warehouse, "immigration"), new_files.select("source_file"), ["source_file"], "left_semi").select(
        *IMMIGRATION_COLUMNS, "source_file", "load_month"
    )


def load_missing_files(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str) -> DataFrame:
    """Append every logged file that the immigration table lacks by the ledger, however early it came.

    Returns the ledger of the logged files: source_file, load_month and the file's rows in the table.
    Running again changes nothing.
    """
    logged = file_deliveries(files).select("source_file", F.col("file_month").alias("load_month"))
    held = read_ledger(spark, warehouse).where("held")
    missing = logged.join(held, "source_file", "left_anti").collect()  # a few rows per million arrivals
    _store_files(spark, raw, spark.createDataFrame(missing, logged.schema), warehouse)
    return logged.join(read_ledger(spark, warehouse).select("source_file", "row_count"), "source_file")


def upsert_resent_arrivals(spark: SparkSession, raw: DataFrame, files: DataFrame, warehouse: str) -> DataFrame:
    """Merge every re-sent file into the stored immigration table.

    Applying the resends in delivery order equals applying, per record number, its last
    re-sent version: all stored rows of that cicid give way to one immigration row of it
    (none when it is not an air arrival), in the resend's file month. Only months whose rows
    change are rewritten, so reapplying writes nothing.
    """
    deliveries = file_deliveries(files).where(F.col("kind") == "resend")
    resent = join_small(raw, deliveries, ["source_file"], "inner")
    last = latest_row_per_record(resent, [F.col("last_delivered_at").desc(), F.col("source_file").desc()]).select(
        *RAW_ARRIVAL_COLUMNS, "file_month"
    )
    replacement = immigration(last, keep=("file_month", "source_file")).withColumnRenamed("file_month", "load_month")
    keys = last.select(F.col("cicid").try_cast("int").alias("cicid")).where(F.col("cicid").isNotNull()).distinct()

    stored = read_stored(spark, warehouse, "immigration")
    # A month changes if the rows that go and those that come differ in number or in the sum of their hashes.
    content = F.xxhash64(*IMMIGRATION_COLUMNS, "source_file").cast("decimal(20,0)")
    signed = lambda rows, sign: rows.select("load_month", F.lit(sign).alias("n"), (content * sign).alias("h"))
    balance = signed(stored.join(keys, "cicid", "left_semi"), -1).unionByName(signed(replacement, 1))
    changed = balance.groupBy("load_month").agg(F.sum("n").alias("n"), F.sum("h").alias("h")).where("n != 0 or h != 0")
    months = sorted(r["load_month"] for r in changed.collect())
    if months:
        kept = stored.where(F.col("load_month").isin(months)).join(keys, "cicid", "left_anti")
        merged = kept.unionByName(replacement.where(F.col("load_month").isin(months)))
        # Stage the rewritten months first: a job may not overwrite the files it reads.
        staging = table_location(warehouse, f"_staging_immigration_{uuid.uuid4().hex[:12]}")
        merged.write.partitionBy("load_month").parquet(staging)
        staged = spark.read.schema(merged.schema).parquet(staging)
        for month in months:  # one that corrections left without any row is emptied
            write_month(staged.where(F.col("load_month") == F.lit(month)), warehouse, "immigration", month)
        remove_own_folder(spark, staging)
    _note_merged(spark, warehouse, deliveries, months)
    return read_stored(spark, warehouse, "immigration").drop("source_file")


def _note_merged(spark: SparkSession, warehouse: str, resends: DataFrame, months: list[_dt.date]) -> None:
    """Note the resends as held, and the new row counts of the files in changed months."""
    held = read_ledger(spark, warehouse).where("held").select("source_file", "load_month")
    merged = resends.select("source_file", F.col("file_month").alias("load_month"))
    new = merged.join(held, "source_file", "left_anti").unionByName(held.where(F.col("load_month").isin(months)))
    notes = new.distinct().collect()  # a few rows per million arrivals
    if notes:
        files = spark.createDataFrame(notes, "source_file string, load_month date")
        note_files(spark, warehouse, files, sorted({r["load_month"] for r in notes}))


def _sqls() -> dict[str, str]:
    from landfall.operators.arrivals import IMMIGRATION_SQL
    from landfall.operators.fact import fact_sql

    files = "SELECT source_file, min(file_month) AS file_month, min(delivered_at) AS first_delivered_at FROM arrival_files GROUP BY source_file"
    imm_with_file = IMMIGRATION_SQL.replace("FROM arrival_records", ", source_file FROM arrival_records")
    logged = f"SELECT i.*, f.file_month AS load_month FROM ({imm_with_file}) i JOIN ({files}) f USING (source_file)"
    since_mark = (
        f"SELECT i.*, f.file_month AS load_month FROM ({imm_with_file}) i JOIN ({files}) f USING (source_file) "
        "WHERE f.first_delivered_at > TIMESTAMPTZ '2016-07-01 00:00:00+00'"
    )
    regular = ("SELECT source_file, min(file_month) AS file_month FROM arrival_files WHERE kind = 'regular' GROUP BY source_file")
    resend = ("SELECT source_file, min(file_month) AS file_month, max(delivered_at) AS last_delivered_at "
              "FROM arrival_files WHERE kind = 'resend' GROUP BY source_file")
    imm_select = IMMIGRATION_SQL.split(" FROM arrival_records")[0]
    mode = IMMIGRATION_SQL.split(" WHERE ")[-1]
    latest_resend = (
        f"SELECT DISTINCT ON (r.cicid) r.*, f.file_month FROM arrival_records r JOIN ({resend}) f USING (source_file) "
        "ORDER BY r.cicid, f.last_delivered_at DESC, r.source_file DESC"
    )
    upsert = f"""
        SELECT i.* EXCLUDE (source_file) FROM (
          {imm_select}, file_month AS load_month, source_file FROM ({latest_resend}) WHERE {mode}) i
        UNION ALL
        SELECT i.* EXCLUDE (source_file, cicid_raw) FROM (
          {imm_select}, f.file_month AS load_month, source_file, cicid AS cicid_raw
          FROM arrival_records JOIN ({regular}) f USING (source_file) WHERE {mode}) i
        WHERE CAST(trunc(cicid_raw) AS INTEGER) NOT IN (
          SELECT CAST(trunc(cicid) AS INTEGER) FROM arrival_records JOIN ({resend}) USING (source_file))
    """
    ledger = f"""
        SELECT f.source_file, f.file_month AS load_month, count(i.source_file) AS row_count
        FROM ({files}) f LEFT JOIN ({imm_with_file}) i USING (source_file) GROUP BY ALL
    """
    corrected_fact = fact_sql(False, upsert).replace("i.visa_code\nFROM", "i.visa_code, i.load_month\nFROM")
    return {"logged": logged, "since_mark": since_mark, "upsert": upsert, "ledger": ledger, "fact": corrected_fact}


_SQL = _sqls()
# Immigration rows of every logged file, with source_file and load_month.
LOGGED_IMMIGRATION_SQL = _SQL["logged"]
INCREMENTAL_FILE_LOAD_SQL = _SQL["since_mark"]
UPSERT_RESENT_ARRIVALS_SQL = _SQL["upsert"]
# Every logged file with its rows in a complete immigration table.
LOAD_MISSING_FILES_SQL = _SQL["ledger"]
# The fact rows of all months of the corrected immigration table.
REFRESHED_FACT_SQL = _SQL["fact"]
