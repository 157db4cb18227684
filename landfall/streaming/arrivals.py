"""Structured Streaming jobs over delivered arrival files.

Delivered files land in one folder, each as one file or in several parts. Every query keeps its
progress in a checkpoint folder, so a stop and restart neither loses nor repeats a file: the file
source remembers the files it committed, and the sinks are idempotent per batch. A batch may hold
many delivered files; where their order matters, it comes from the delivery log, not from the batch.
Files missing from the delivery log are dropped by a stream-static join with the log.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions.columns import cast_int, mmddyyyy_date
from landfall.operators.arrivals import AIR, file_deliveries, immigration, latest_row_per_record
from landfall.operators.joins import DEFAULT_BROADCAST_ROWS, row_count_at_most
from landfall.plans.ledger import note_files, read_ledger
from landfall.plans.storage import path_exists, read_stored, remove_own_folder, table_exists, table_location, write_months
from landfall.schemas import IMMIGRATION_COLUMNS, RAW_ARRIVAL_COLUMNS, RAW_ARRIVAL_SCHEMA

# A row is late when it is more than this many days behind the latest arrival date seen in
# earlier files.
LATENESS_DAYS = 30
DAY_MICROS = 86_400_000_000


def delivered_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw records of files as they land, under the declared schema, oldest file first.

    A batch reads up to `files_per_batch` landed files, or all that are there.
    """
    reader = spark.readStream.schema(RAW_ARRIVAL_SCHEMA).option("latestFirst", False)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _logged(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Stream rows of logged files, with the file month and first delivery; the log is a static side."""
    log = file_deliveries(files).select("source_file", F.col("file_month").alias("load_month"), "first_delivered_at")
    if row_count_at_most(log, DEFAULT_BROADCAST_ROWS):
        log = F.broadcast(log)
    return stream.join(log, ["source_file"], "inner")


def _run(rows: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None]) -> None:
    """Pass the landed files that are not yet processed to `store`, batch by batch."""
    query = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _state_before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> tuple[DataFrame, str]:
    """The state that the last batch before `batch_id` left in `folder`, and the place for this batch's own.

    Two places are used in turn, so a batch that runs again after a stop starts from the same state.
    """
    places = [os.path.join(folder, f"open-{i}") for i in (0, 1)]
    schema = f"{schema}, batch_id bigint"
    earlier = [(-1, 1, spark.createDataFrame([], schema))]
    for i, place in enumerate(places):
        if path_exists(spark, place):
            rows = spark.read.schema(schema).parquet(place)
            last = rows.agg(F.max("batch_id")).first()[0]
            if last is not None and last < batch_id:
                earlier.append((last, i, rows))
    _, i, state = max(earlier, key=lambda x: x[0])
    return state.where(F.col(state.columns[0]).isNotNull()).drop("batch_id"), places[1 - i]


def _write_state(state: DataFrame, place: str, batch_id: int) -> None:
    """Keep the state after a batch; its first column is never NULL but in a row that marks the batch."""
    mark = state.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast(state.schema[0].dataType).alias(state.columns[0]))
    marked = state.unionByName(mark, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    marked.write.mode("overwrite").parquet(place)


def _store_landed(batch: DataFrame, warehouse: str) -> None:
    """Store the landed parts of a batch in the folders of their delivered files.

    Rows of other parts of these files stay; rows of the same parts, from a batch that stopped, give
    way. A file that the ledger has as loaded whole is left alone.
    """
    spark = batch.sparkSession
    parts = batch.select("source_file", "load_month", "landed_part").distinct()
    whole = read_ledger(spark, warehouse).where("held and whole")
    parts = parts.join(whole, "source_file", "left_anti").collect()  # as many as files in a batch
    if not parts:
        return
    names, months, landed = ({r[i] for r in parts} for i in range(3))
    rows = immigration(batch.where(F.col("source_file").isin(names)), keep=("landed_part", "load_month", "source_file"))
    staging = None
    if table_exists(spark, warehouse, "immigration"):
        stored = read_stored(spark, warehouse, "immigration", with_parts=True)
        stored = stored.where(F.col("load_month").isin(months) & F.col("source_file").isin(names))
        earlier = stored.where(F.col("landed_part").isNotNull() & ~F.col("landed_part").isin(landed))
        if not earlier.isEmpty():
            # A job may not overwrite the files it reads.
            staging = table_location(warehouse, f"_staging_stream_{uuid.uuid4().hex[:12]}")
            rows = rows.unionByName(earlier)
            rows.write.parquet(staging)
            rows = spark.read.schema(rows.schema).parquet(staging)
    write_months(rows, warehouse, "immigration")
    if staging:
        remove_own_folder(spark, staging)
    files = spark.createDataFrame(list({r[:2] for r in parts}), "source_file string, load_month date")
    note_files(spark, warehouse, files, list(months), whole=False)


def stream_immigration_ingest(
    spark: SparkSession, landing: str, files: DataFrame, warehouse: str, checkpoint: str, files_per_batch: int = 32
) -> DataFrame:
    """Append each delivered file's rows to the immigration table; returns the table.

    A delivered file may land as one file or as several parts, at any time; each row is stored with
    the part it came in. A batch that runs again after a stop replaces what it wrote before. Other
    loads may write the table between two runs. Runs until the landed files are processed.
    """
    landed = delivered_stream(spark, landing, files_per_batch).withColumn("landed_part", F.col("_metadata.file_path"))
    _run(_logged(landed, files), checkpoint, lambda batch, _: _store_landed(batch, warehouse))
    return read_stored(spark, warehouse, "immigration").select(*IMMIGRATION_COLUMNS, "source_file", "load_month")


DAY_COUNT = "arrival_date date, airport_code string, arrivals bigint"


def stream_port_day_counts(
    spark: SparkSession, landing: str, files: DataFrame, updates_path: str, checkpoint: str,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Streaming arrivals per port and arrival day, dropping rows far behind the data seen.

    A row is late if its day is more than `lateness_days` before the latest one in files delivered
    earlier. All parts of a delivered file land before a run that reads it. Rows are first counted by
    file, port and day; the counts of days that can still change are kept as state beside the
    checkpoint's own files, the latest day with them. Each batch's updated counts are written to their
    own folder of an updates log (a replayed batch rewrites its folder), and the result takes each key's
    count from its latest batch.
    """
    rows = immigration(_logged(delivered_stream(spark, landing), files), keep=("source_file", "first_delivered_at"))
    state_folder = os.path.join(checkpoint, "day_counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        keys = ["first_delivered_at", "source_file", "airport_code", "arrival_date"]
        daily = batch.where(F.col("arrival_date").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("arrivals")).persist()
        state, place = _state_before(spark, state_folder, f"{DAY_COUNT}, latest date", batch_id)
        latest = state.agg(F.max("latest")).first()[0]
        # One row per delivered file.
        seen = []
        for r in daily.groupBy(*keys[:2]).agg(F.max("arrival_date").alias("latest")).orderBy(*keys[:2]).collect():
            seen.append((r["source_file"], latest))
            latest = max(filter(None, (latest, r["latest"])))
        before = F.broadcast(spark.createDataFrame(seen, "source_file string, seen date"))
        in_time = F.col("seen").isNull() | (F.col("arrival_date") >= F.date_sub("seen", lateness_days))
        new = daily.join(before, "source_file").where(in_time).select("arrival_date", "airport_code", "arrivals")
        added = new.withColumn("new", F.lit(True)).unionByName(state.drop("latest").where("arrivals > 0").withColumn("new", F.lit(False)))
        counts = added.groupBy("arrival_date", "airport_code").agg(F.sum("arrivals").alias("arrivals"), F.max("new").alias("new")).persist()
        updated = counts.where("new").select("airport_code", "arrival_date", "arrivals")
        updated.write.mode("overwrite").parquet(os.path.join(updates_path, f"batch_id={batch_id}"))
        if latest is not None:
            # The latest day itself, also if no port has a count for it.
            last = spark.createDataFrame([(latest, None, 0)], DAY_COUNT)
            can_change = F.col("arrival_date") >= F.date_sub(F.lit(latest), lateness_days)
            state = counts.drop("new").where(can_change).unionByName(last).withColumn("latest", F.lit(latest))
        _write_state(state, place, batch_id)
        counts.unpersist()
        daily.unpersist()

    _run(rows, checkpoint, count)
    return latest_counts(spark, updates_path)


def latest_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """The current result of the port-day counts: each key's count from its latest batch."""
    log = spark.read.parquet(updates_path)
    return log.groupBy("airport_code", "arrival_date").agg(F.max_by("arrivals", "batch_id").alias("arrivals"))


STAY = "cicid bigint, airport_code string, visatype string, admitted_until date"


def _open_stays(batch: DataFrame) -> DataFrame:
    """The records of files, with `open`: an air arrival with a date to leave by and no departure."""
    until = mmddyyyy_date("dtaddto")
    is_open = (cast_int("i94mode") == AIR) & F.col("depdate").isNull() & until.isNotNull()
    return batch.select(
        F.col("cicid").cast("bigint").alias("cicid"), F.col("i94port").alias("airport_code"), "visatype",
        until.alias("admitted_until"), F.coalesce(is_open, F.lit(False)).alias("open"), "source_file",
    )


def stream_expired_stays(spark: SparkSession, landing: str, files: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Report each open stay once, when a file arrives after its admitted-until date; returns all reports.

    A record takes the place of the earlier one of its number, in the order of delivery. All parts of a
    delivered file land before a run that reads it. What is open and not yet due is kept as a table below
    `folder`, so a stay is reported though no record of it comes again, and the table holds only stays that
    can still run out. Each batch writes its reports to a folder of its own, so a batch that runs again
    after a stop replaces what it wrote.
    """
    reports = os.path.join(folder, "reports")
    report_schema = f"{STAY}, reported_at timestamp, batch_id bigint"

    def report(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.select(F.unix_micros("first_delivered_at").alias("at"), "source_file").distinct()
        delivered = sorted(map(tuple, delivered.collect()))  # one row per delivered file
        order = spark.createDataFrame([(name, n) for n, (_, name) in enumerate(delivered)], "source_file string, n int")
        kept, place = _state_before(spark, folder, STAY, batch_id)
        new = _open_stays(batch).join(F.broadcast(order), "source_file").drop("source_file")
        versions = new.unionByName(kept.withColumns({"open": F.lit(True), "n": F.lit(-1)}))
        # A version counts until the next one of its record. It is due with the first file, its own or a
        # later one, that comes on a day after the date to leave by.
        days = F.lit([at // DAY_MICROS for at, _ in delivered]).cast("array<int>")
        passed = F.size(F.filter(days, lambda day: day <= F.unix_date("admitted_until")))
        record = W.partitionBy("cicid")
        versions = versions.withColumn("until_n", F.coalesce(F.lead("n").over(record.orderBy("n")), F.lit(len(delivered))))
        versions = versions.withColumn("due", F.when(F.col("open"), F.greatest("n", passed)))
        versions = versions.withColumn("first_due", F.min(F.when(F.col("due") < F.col("until_n"), F.col("due"))).over(record))
        is_due, is_last = F.col("due") == F.col("first_due"), F.col("until_n") == len(delivered)
        stays = versions.where((is_due & (F.col("due") < F.col("until_n"))) | (F.col("open") & is_last & F.col("first_due").isNull()))
        if path_exists(spark, reports):
            known = spark.read.schema(report_schema).parquet(reports).where(F.col("batch_id") < batch_id)
            stays = stays.join(known.select("cicid"), "cicid", "left_anti")
        stays = stays.persist()
        columns = [F.col(c) for c in kept.columns]
        times = F.lit([at for at, _ in delivered]).cast("array<bigint>")
        found = stays.where("first_due is not null").select(*columns, F.timestamp_micros(F.get(times, "due")).alias("reported_at"))
        found.write.mode("overwrite").parquet(os.path.join(reports, f"batch_id={batch_id}"))
        _write_state(stays.where("first_due is null").select(*columns), place, batch_id)
        stays.unpersist()

    _run(_logged(delivered_stream(spark, landing), files), checkpoint, report)
    return spark.read.schema(report_schema).parquet(reports).drop("batch_id")


def stream_dedupe_arrivals(
    spark: SparkSession, landing: str, files: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Keep the first delivered row of each record number; later copies are dropped.

    The table itself tells which record numbers were seen, so they survive restarts. Each batch writes
    its new records to a folder of its own, which a batch that runs again after a stop replaces.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        first = latest_row_per_record(batch, [F.col("first_delivered_at"), F.col("source_file")]).select(*RAW_ARRIVAL_COLUMNS)
        if batch_id and path_exists(spark, table_path):
            table = spark.read.schema("cicid double, batch_id bigint").parquet(table_path)
            seen = table.where(F.col("batch_id") < batch_id).select(F.col("cicid").alias("seen"))
            first = first.join(seen, F.col("cicid").eqNullSafe(F.col("seen")), "left_anti")
        first.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    _run(_logged(delivered_stream(spark, landing), files), checkpoint, store)
    return spark.read.schema(RAW_ARRIVAL_SCHEMA).parquet(table_path).select(*RAW_ARRIVAL_COLUMNS)


def _sqls() -> dict[str, str]:
    from landfall.operators.arrivals import IMMIGRATION_SQL

    files = ("SELECT source_file, min(file_month) AS file_month, min(delivered_at) AS first_delivered_at "
             "FROM arrival_files GROUP BY source_file")
    imm = IMMIGRATION_SQL.replace("FROM arrival_records", ", source_file FROM arrival_records")
    counts = f"""
        WITH i AS (SELECT i.*, f.first_delivered_at FROM ({imm}) i JOIN ({files}) f USING (source_file)
                   WHERE i.arrival_date IS NOT NULL),
        fm AS (SELECT source_file, first_delivered_at, max(arrival_date) AS mx FROM i GROUP BY ALL),
        h AS (SELECT source_file, max(mx) OVER (ORDER BY first_delivered_at
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM fm)
        SELECT airport_code, arrival_date, count(*) AS arrivals FROM i JOIN h USING (source_file)
        WHERE hi IS NULL OR arrival_date >= hi - {LATENESS_DAYS} GROUP BY ALL"""
    dedupe = (f"SELECT DISTINCT ON (r.cicid) r.* FROM arrival_records r JOIN ({files}) f USING (source_file) "
              "ORDER BY r.cicid, f.first_delivered_at")
    expired = f"""
        WITH f AS (SELECT *, row_number() OVER (ORDER BY first_delivered_at, source_file) AS n FROM ({files})),
        r AS (SELECT DISTINCT ON (cicid, source_file) r.*, n FROM arrival_records r JOIN f USING (source_file)),
        v AS (
          SELECT *, lead(n) OVER (PARTITION BY cicid ORDER BY n) AS next_n,
                 CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
          FROM r)
        SELECT DISTINCT ON (v.cicid) CAST(v.cicid AS BIGINT) AS cicid, i94port AS airport_code, visatype, until AS admitted_until,
               CAST(f.first_delivered_at AS TIMESTAMP) AS reported_at
        FROM v JOIN f ON f.n >= v.n AND (next_n IS NULL OR f.n < next_n) AND CAST(f.first_delivered_at AS DATE) > until
        WHERE depdate IS NULL AND CAST(trunc(i94mode) AS INTEGER) = 1 ORDER BY v.cicid, f.n"""
    return {"counts": counts, "dedupe": dedupe, "expired": expired}


_SQL = _sqls()
STREAM_PORT_DAY_COUNTS_SQL = _SQL["counts"]
STREAM_DEDUPE_ARRIVALS_SQL = _SQL["dedupe"]
STREAM_EXPIRED_STAYS_SQL = _SQL["expired"]
