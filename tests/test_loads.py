"""Load jobs: reruns replace a month, gates fail on empty months, a backfill equals month-by-
month loads, and incremental loads neither skip nor repeat a file."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.operators.arrivals import immigration as IMMIGRATION
from landfall.plans import incremental, loads
from landfall.plans.ledger import read_ledger
from landfall.plans.storage import DataQualityError, month_location, read_stored, write_month
from landfall.schemas import RAW_ARRIVAL_SCHEMA
from landfall.streaming import arrivals as streams

from conftest import RAW_TABLES, canon

APRIL = _dt.date(2016, 4, 1)


def _snapshot(spark, warehouse, table):
    return canon(read_stored(spark, warehouse, table).collect())


def test_rerun_month_changes_nothing(spark, sf0001, scratch_dir):
    jobs.backfill_year(spark, sf0001, warehouse=scratch_dir)
    before = {t: _snapshot(spark, scratch_dir, t) for t in ("immigration", "imm_city_demographics")}
    report = jobs.rerun_month(spark, sf0001, scratch_dir, APRIL).collect()
    assert all(r.passed for r in report)
    after = {t: _snapshot(spark, scratch_dir, t) for t in ("immigration", "imm_city_demographics")}
    assert before == after


def test_backfill_equals_month_by_month(spark, sf0001, scratch_dir):
    whole = os.path.join(scratch_dir, "whole")
    monthly = os.path.join(scratch_dir, "monthly")
    jobs.backfill_year(spark, sf0001, warehouse=whole)
    jobs.load_dimensions(spark, sf0001, monthly)
    for m in range(1, 13):
        jobs.load_month(spark, sf0001, _dt.date(2016, m, 1), warehouse=monthly)
    for t in ("immigration", "imm_city_demographics"):
        assert _snapshot(spark, whole, t) == _snapshot(spark, monthly, t)


def test_gate_fails_on_missing_or_emptied_month(spark, sf0001, scratch_dir):
    with pytest.raises(DataQualityError):
        loads.check_immigration_month(spark, scratch_dir, APRIL)
    jobs.load_month_immigration(spark, sf0001, APRIL, warehouse=scratch_dir)
    assert loads.check_immigration_month(spark, scratch_dir, APRIL).first().passed
    # A month with no regular file empties its partition, and the gate then fails.
    with pytest.raises(DataQualityError):
        jobs.load_month_immigration(spark, sf0001, _dt.date(2015, 4, 1), warehouse=scratch_dir)
    assert os.path.isdir(month_location(scratch_dir, "immigration", _dt.date(2015, 4, 1)))


def test_backfill_fails_before_writing_when_a_month_has_no_input(spark, sf0001, scratch_dir):
    raw, files = jobs.raw_arrivals(spark, sf0001), jobs.arrival_files(spark, sf0001)
    without_june = files.where(F.col("file_month") != F.lit(_dt.date(2016, 6, 1)))
    with pytest.raises(DataQualityError):
        loads.backfill(spark, raw, without_june, jobs.code_lines(spark, sf0001),
                       jobs.catalog.read_airport_codes(spark, sf0001), jobs.catalog.read_city_demographics(spark, sf0001),
                       scratch_dir, [_dt.date(2016, m, 1) for m in range(1, 13)])
    assert not loads.table_exists(spark, scratch_dir, "immigration")


def test_incremental_load_appends_each_file_once(spark, sf0001, scratch_dir):
    first = jobs.incremental_file_load(spark, sf0001, warehouse=scratch_dir)
    n = first.count()
    assert n > 0
    again = jobs.incremental_file_load(spark, sf0001, warehouse=scratch_dir)
    assert again.count() == 0
    # A restart that lost its mark replays files into their own partitions: still once each.
    incremental.incremental_file_load(spark, jobs.raw_arrivals(spark, sf0001), jobs.arrival_files(spark, sf0001),
                                      scratch_dir, os.path.join(scratch_dir, "_other_mark"), jobs.DEFAULT_MARK)
    assert read_stored(spark, scratch_dir, "immigration").count() == n


def test_all_loads_share_one_table(spark, sf0001, scratch_dir):
    jobs.incremental_file_load(spark, sf0001, warehouse=scratch_dir)
    september = _dt.date(2016, 9, 1)
    both_kinds = canon(storage_month(spark, scratch_dir, september))
    monthly = canon(jobs.load_month_immigration(spark, sf0001, september, scratch_dir).collect())
    assert canon(storage_month(spark, scratch_dir, september)) == monthly != both_kinds
    # The incremental load writes the month's files again beside each other, and a load of several
    # months puts the regular ones back alone.
    raw, files = jobs.raw_arrivals(spark, sf0001), jobs.arrival_files(spark, sf0001)
    incremental.incremental_file_load(spark, raw, files, scratch_dir, os.path.join(scratch_dir, "_other_mark"), jobs.DEFAULT_MARK)
    assert canon(storage_month(spark, scratch_dir, september)) == both_kinds
    jobs.write_dimensions(spark, sf0001, scratch_dir)
    loads.load_months(spark, raw, files, scratch_dir, [september])
    assert canon(storage_month(spark, scratch_dir, september)) == monthly


def test_load_code_lists_counts_lines(spark, sf0001, scratch_dir):
    got = {r.table_name: r.row_count for r in jobs.load_code_lists(spark, sf0001, scratch_dir).collect()}
    lines = jobs.code_lines(spark, sf0001).groupBy("list_name").count().collect()
    names = {"port": "airport", "country": "country", "state": "state", "transport": "transport_type", "visa": "visa_type"}
    assert got == {names[r.list_name]: r["count"] for r in lines}


def test_resumed_backfill_equals_uninterrupted(spark, sf0001, scratch_dir):
    months = [_dt.date(2016, m, 1) for m in range(1, 13)]
    raw, files = jobs.raw_arrivals(spark, sf0001), jobs.arrival_files(spark, sf0001)
    lines = jobs.code_lines(spark, sf0001)
    airports = jobs.catalog.read_airport_codes(spark, sf0001)
    demographics = jobs.catalog.read_city_demographics(spark, sf0001)
    whole = os.path.join(scratch_dir, "whole")
    resumed = os.path.join(scratch_dir, "resumed")
    loads.backfill(spark, raw, files, lines, airports, demographics, whole, months)

    # A run that completed five months, then stopped while writing the sixth: that month
    # holds part of its arrivals and no fact rows.
    loads.backfill(spark, raw, files, lines, airports, demographics, resumed, months[:5])
    partial = jobs.arrivals.immigration(jobs.arrivals.month_input(raw, files, months[5]), keep=("source_file",))
    write_month(partial.where(F.col("cicid") % 2 == 0), resumed, "immigration", months[5])
    before = canon(storage_month(spark, resumed, months[0]))
    done_dir = month_location(resumed, "imm_city_demographics", months[0])
    files_before = sorted(os.listdir(done_dir))

    report = loads.resume_backfill(spark, raw, files, lines, airports, demographics, resumed, months).collect()
    assert len(report) == 24 and all(r.passed for r in report)
    for t in ("immigration", "imm_city_demographics"):
        assert _snapshot(spark, whole, t) == _snapshot(spark, resumed, t)
    assert canon(storage_month(spark, resumed, months[0])) == before
    assert sorted(os.listdir(done_dir)) == files_before


def storage_month(spark, warehouse, month):
    from landfall.plans.storage import read_month

    return read_month(spark, warehouse, "immigration", month).collect()


def test_a_stopped_rerun_is_loaded_again_by_a_resume(spark, sf0001, scratch_dir, monkeypatch):
    jobs.backfill_year(spark, sf0001, warehouse=scratch_dir)
    before = {t: _snapshot(spark, scratch_dir, t) for t in ("immigration", "imm_city_demographics")}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(loads, "immigration", lambda rows, **kwargs: IMMIGRATION(rows, **kwargs).limit(3))
        m.setattr(loads, "_write_fact_month", stop)
        with pytest.raises(RuntimeError):
            jobs.rerun_month(spark, sf0001, scratch_dir, APRIL)
    assert loads.completed_months(spark, scratch_dir) == {_dt.date(2016, m, 1) for m in range(1, 13)} - {APRIL}
    jobs.resume_backfill(spark, sf0001, scratch_dir)
    assert before == {t: _snapshot(spark, scratch_dir, t) for t in ("immigration", "imm_city_demographics")}


def test_a_loaded_month_counts_as_complete(spark, sf0001, scratch_dir):
    jobs.load_month(spark, sf0001, APRIL, warehouse=scratch_dir)
    assert loads.completed_months(spark, scratch_dir) == {APRIL}


def test_a_correction_can_leave_a_month_without_rows(spark, scratch_dir):
    march = _dt.date(2016, 3, 1)
    # Made-up records: the only air arrival of March turns out to have come by sea.
    delivered = _dt.datetime(2016, 4, 2)
    log = [("regular.dat", march, delivered, "regular"), ("resent.dat", march, delivered + _dt.timedelta(60), "resend")]
    files = spark.createDataFrame(log, "source_file string, file_month date, delivered_at timestamp, kind string")
    blank = {f.name: None for f in RAW_ARRIVAL_SCHEMA.fields} | {"cicid": 7.0, "i94mon": 3.0, "i94yr": 2016.0}
    rows = [blank | {"i94mode": 1.0, "source_file": "regular.dat"}, blank | {"i94mode": 2.0, "source_file": "resent.dat"}]
    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_ARRIVAL_SCHEMA.fields) for r in rows], RAW_ARRIVAL_SCHEMA)
    loads.load_month_immigration(spark, raw, files, scratch_dir, march)
    assert incremental.upsert_resent_arrivals(spark, raw, files, scratch_dir).count() == 0
    assert incremental.upsert_resent_arrivals(spark, raw, files, scratch_dir).count() == 0


def test_changed_airports_show_in_the_next_month(spark, sf0001, scratch_dir):
    root, warehouse = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "warehouse")
    for table in RAW_TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.parquet(os.path.join(root, f"{table}.parquet"))
    jobs.load_month(spark, root, APRIL, warehouse=warehouse)
    airports = spark.read.parquet(os.path.join(sf0001, "airport_codes.parquet")).withColumn("name", F.lit("Renamed"))
    airports.write.mode("overwrite").parquet(os.path.join(root, "airport_codes.parquet"))
    jobs.load_month(spark, root, "2016-05-01", warehouse=warehouse)
    fact = read_stored(spark, warehouse, "imm_city_demographics")
    names = {r.load_month.month: r.names for r in fact.groupBy("load_month").agg(F.collect_set("airport_name").alias("names")).collect()}
    assert names[5] == ["Renamed"] and "Renamed" not in names[4]


def _ledger(spark, warehouse):
    return {r.source_file: r.row_count for r in read_ledger(spark, warehouse).where("held").collect()}


def _stored_files(spark, warehouse):
    counts = read_stored(spark, warehouse, "immigration").groupBy("source_file").count().collect()
    return {r.source_file: r["count"] for r in counts}


def test_files_that_a_month_load_removed_come_back(spark, sf0001, scratch_dir):
    jobs.incremental_file_load(spark, sf0001, warehouse=scratch_dir)
    before = _snapshot(spark, scratch_dir, "immigration")
    jobs.load_month_immigration(spark, sf0001, _dt.date(2016, 9, 1), scratch_dir)
    assert _snapshot(spark, scratch_dir, "immigration") != before
    resent = jobs.incremental_file_load(spark, sf0001, warehouse=scratch_dir)
    assert {r.load_month for r in resent.collect()} == {_dt.date(2016, 9, 1)}
    assert _snapshot(spark, scratch_dir, "immigration") == before
    # What is left are the files from before the mark, and then nothing.
    jobs.load_missing_files(spark, sf0001, scratch_dir)
    whole = _snapshot(spark, scratch_dir, "immigration")
    assert _ledger(spark, scratch_dir) == _stored_files(spark, scratch_dir)
    assert set(_ledger(spark, scratch_dir)) == {r.source_file for r in jobs.arrival_files(spark, sf0001).collect()}
    jobs.load_missing_files(spark, sf0001, scratch_dir)
    assert _snapshot(spark, scratch_dir, "immigration") == whole


def test_the_fact_follows_corrected_arrivals(spark, sf0001, scratch_dir):
    jobs.backfill_year(spark, sf0001, warehouse=scratch_dir)
    assert loads.outdated_fact_months(spark, scratch_dir) == []
    jobs.upsert_resent_arrivals(spark, sf0001, scratch_dir)
    changed = loads.outdated_fact_months(spark, scratch_dir)
    assert 0 < len(changed) < 12
    listing = lambda: {m: sorted(os.listdir(month_location(scratch_dir, "imm_city_demographics", _dt.date(2016, m, 1)))) for m in range(1, 13)}
    files = listing()
    refreshed = canon(jobs.refresh_fact_after_resends(spark, scratch_dir).collect())
    assert {m for m in range(1, 13) if listing()[m] != files[m]} == {m.month for m in changed}
    rebuilt = [r for m in range(1, 13) for r in loads.build_fact_month(spark, scratch_dir, _dt.date(2016, m, 1)).collect()]
    assert refreshed == canon(rebuilt)
    # Neither the correction nor the refresh writes anything when run again.
    files = listing()
    jobs.upsert_resent_arrivals(spark, sf0001, scratch_dir)
    assert loads.outdated_fact_months(spark, scratch_dir) == []
    assert canon(jobs.refresh_fact_after_resends(spark, scratch_dir).collect()) == refreshed and listing() == files


def _land(rows, folder, name):
    rows.coalesce(1).write.parquet(os.path.join(folder, "_written", name))
    written = next(f for f in os.listdir(os.path.join(folder, "_written", name)) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.rename(os.path.join(folder, "_written", name, written), os.path.join(folder, "landing", name))


def test_files_that_land_in_parts(spark, sf0001, scratch_dir):
    raw, files = jobs.raw_arrivals(spark, sf0001), jobs.arrival_files(spark, sf0001)
    name = files.where("kind = 'regular'").orderBy("delivered_at").first().source_file
    one = raw.where(F.col("source_file") == name)
    landing, warehouse = (os.path.join(scratch_dir, x) for x in ("landing", "warehouse"))

    def ingest(checkpoint):
        streams.stream_immigration_ingest(spark, landing, files, warehouse, os.path.join(scratch_dir, checkpoint), files_per_batch=1)
        return _snapshot(spark, warehouse, "immigration")

    want = canon(IMMIGRATION(one.join(files.select("source_file", "file_month"), "source_file"), keep=("file_month", "source_file")).distinct().collect())
    _land(one.where("cicid % 3 = 0"), scratch_dir, "part-0.parquet")
    _land(one.where("cicid % 3 = 1"), scratch_dir, "part-1.parquet")
    ingest("first")
    _land(one.where("cicid % 3 = 2"), scratch_dir, "part-2.parquet")
    whole = ingest("first")
    assert len(whole) == IMMIGRATION(one).count() and sorted(set(map(repr, whole))) == sorted(map(repr, want))
    # A stream that starts anew reads all parts again, and stores each once.
    assert ingest("second") == whole
    assert _ledger(spark, warehouse) == {name: len(whole)}
    # A file that another load has stored whole is left alone.
    month = files.where(F.col("source_file") == name).first().file_month
    jobs.load_month_immigration(spark, sf0001, month, warehouse)
    assert ingest("third") == whole
