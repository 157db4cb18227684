"""Quality checks: the quarantine split partitions the raw rows, and decoding never
multiplies rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.operators import quality


def test_quarantine_split_partitions_raw_rows(spark, sf001):
    raw = jobs.raw_arrivals(spark, sf001)
    d = jobs.dims(spark, sf001)
    clean, quarantined = quality.quarantine_split(raw, d["airport"], d["state"], d["country"])
    q = quarantined.drop("reasons")
    assert clean.count() + q.count() == raw.count()
    assert raw.exceptAll(clean.unionByName(q)).count() == 0
    assert clean.intersect(q).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_quarantine_job_writes_both_tables(spark, sf001, scratch_dir):
    summary = jobs.quarantine_arrival_records(spark, sf001, warehouse=scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "arrival_records_clean"))
    held = spark.read.parquet(os.path.join(scratch_dir, "arrival_records_quarantine"))
    assert clean.count() + held.count() == jobs.raw_arrivals(spark, sf001).count()
    assert summary.count() == held.select("cicid", "source_file").distinct().count()


def test_decode_keeps_row_count_and_fails_on_repeated_codes(spark, sf001):
    imm = jobs.immigration(spark, sf001)
    assert quality.decode_arrivals(imm, jobs.dims(spark, sf001)).count() == imm.count()
    d = jobs.dims(spark, sf001)
    d["visa_type"] = d["visa_type"].unionByName(d["visa_type"].limit(1))
    with pytest.raises(ValueError):
        quality.decode_arrivals(imm, d)
