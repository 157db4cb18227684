"""Streams over delivered files: order comes from the delivery log, however the files land."""

from __future__ import annotations

import datetime as _dt
import os

import pytest

from landfall.schemas import RAW_ARRIVAL_SCHEMA
from landfall.streaming import arrivals as streams

DAY = 20_500  # of the arrivals, counted from 1960


def _at(month: int) -> _dt.datetime:
    return _dt.datetime(2016, month, 1, 12, tzinfo=_dt.timezone.utc)


@pytest.fixture
def landed(spark, scratch_dir):
    """Made-up arrivals of two delivered files, the first of them in two parts."""
    def row(name, cicid, day, port="NYC", depdate=None):
        given = dict(source_file=name, cicid=float(cicid), arrdate=float(DAY + day), i94port=port, i94mode=1.0, visatype="B2", dtaddto="02102016", depdate=depdate)
        return tuple(given.get(c) for c in RAW_ARRIVAL_SCHEMA.names)

    landing = os.path.join(scratch_dir, "landing")
    parts = [[row("a", 1, 50), row("a", 1, 50)], [row("a", 2, 0)], [row("b", 1, 50, "LAX", DAY + 60.0), row("b", 3, 19), row("b", 4, 20)]]
    for rows in parts:
        spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    log = [("b", _dt.date(2016, 2, 1), _at(3), "regular"), ("a", _dt.date(2016, 1, 1), _at(2), "regular")]
    return landing, spark.createDataFrame(log, "source_file string, file_month date, delivered_at timestamp, kind string")


def _batches(checkpoint: str) -> int:
    return len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()])


def test_first_delivered_rows_stay(spark, landed, scratch_dir):
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "progress")
    found = streams.stream_dedupe_arrivals(spark, *landed, table, checkpoint)
    assert sorted((r.cicid, r.source_file) for r in found.collect()) == [(1, "a"), (2, "a"), (3, "b"), (4, "b")]
    assert _batches(checkpoint) == 1  # all that has landed


def test_rows_are_late_by_earlier_files_only(spark, landed, scratch_dir):
    found = streams.stream_port_day_counts(spark, *landed, os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "progress"))
    days = {(r.airport_code, (r.arrival_date - _dt.date(1960, 1, 1)).days - DAY): r.arrivals for r in found.collect()}
    assert days == {("NYC", 50): 2, ("NYC", 0): 1, ("LAX", 50): 1, ("NYC", 20): 1}


def test_open_stays_of_files_in_parts(spark, landed, scratch_dir):
    checkpoint = os.path.join(scratch_dir, "progress")
    found = streams.stream_expired_stays(spark, *landed, os.path.join(scratch_dir, "stays"), checkpoint)
    assert sorted((r.cicid, r.reported_at.month) for r in found.collect()) == [(2, 3), (3, 3), (4, 3)]
    assert _batches(checkpoint) == 1
