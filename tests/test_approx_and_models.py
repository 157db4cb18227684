"""Approximate summaries against exact answers, the sample against its promises, and models
against simple baselines on held-out rows."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from landfall import jobs
from landfall.functions.columns import stay_days
from landfall.plans import sketches
from landfall.schemas import RAW_ARRIVAL_SCHEMA


def test_distinct_admissions_within_five_percent(spark, sf001):
    imm = jobs.immigration(spark, sf001)
    exact = {(r.year, r.month): r.n for r in imm.groupBy("year", "month").agg(F.count_distinct("admnum").alias("n")).collect()}
    est = {(r.year, r.month): r.distinct_admissions for r in jobs.distinct_admissions_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_top_ports_cover_heavy_hitters(spark, sf001):
    imm = jobs.immigration(spark, sf001)
    counts = imm.where(F.col("airport_code").isNotNull()).groupBy("year", "month", "airport_code").count().collect()
    totals = {(r.year, r.month): r.n for r in imm.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.year, r.month, r.airport_code): r.est_arrivals for r in jobs.approx_top_ports(spark, sf001).collect()}
    for r in counts:
        key, n = (r.year, r.month, r.airport_code), r["count"]
        total = totals[(r.year, r.month)]
        if n >= 0.01 * total:
            assert key in got and abs(got[key] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert key not in got


def test_stay_quantiles_rank_within_one_percent(spark, sf001):
    imm = jobs.immigration(spark, sf001)
    stays = imm.select("visa_code", stay_days("arrival_date", "departure_date").alias("s")).where(F.col("s").isNotNull())
    by_visa = {}
    for r in stays.collect():
        by_visa.setdefault(r.visa_code, []).append(r.s)
    for r in jobs.approx_stay_quantiles(spark, sf001).collect():
        values = sorted(by_visa[r.visa_code])
        assert r.stays == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = q * len(values)
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(values) + 1


def test_sample_is_reproducible_subset(spark, sf001):
    a = jobs.stratified_sample_arrivals(spark, sf001)
    b = jobs.stratified_sample_arrivals(spark, sf001)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    imm = jobs.immigration(spark, sf001)
    assert a.columns == imm.columns
    assert a.exceptAll(imm).count() == 0
    n, m = imm.count(), a.count()
    assert 0.007 * n <= m <= 0.013 * n


def test_visa_classifier_beats_majority_class(spark, sf001):
    scored = jobs.predict_visa_category(spark, sf001)
    n = scored.count()
    accuracy = scored.where(F.col("visa_code") == F.col("predicted_visa_code")).count() / n
    majority = scored.groupBy("visa_code").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority


def test_kmeans_assigns_every_port(spark, sf001):
    out = jobs.kmeans_port_profiles(spark, sf001)
    ports = jobs.immigration(spark, sf001).where(F.col("airport_code").isNotNull()).select("airport_code").distinct().count()
    assert out.count() == ports
    assert out.select("cluster").distinct().count() > 1


def test_forecast_one_row_per_port_for_next_month(spark, sf001):
    out = jobs.forecast_port_arrivals(spark, sf001)
    assert out.select("year", "month").distinct().collect() == [(2017, 1)]
    assert out.where(F.col("forecast") < 0).count() == 0


def test_departure_probabilities_are_probabilities(spark, sf001):
    out = jobs.predict_missing_departure(spark, sf001)
    assert out.count() > 0
    assert out.where((F.col("departure_probability") < 0) | (F.col("departure_probability") > 1)).count() == 0


def test_stay_length_by_port_against_exact(spark, sf001):
    imm = jobs.immigration(spark, sf001)
    stays = imm.select("airport_code", stay_days("arrival_date", "departure_date").alias("s")).where(
        F.col("s").isNotNull() & F.col("airport_code").isNotNull()
    )
    by_port = {}
    for r in stays.collect():
        by_port.setdefault(r.airport_code, []).append(r.s)
    out = jobs.stay_length_by_port(spark, sf001).collect()
    assert {r.airport_code for r in out} == set(by_port)
    for r in out:
        values = sorted(by_port[r.airport_code])
        assert r.stays == len(values)
        assert abs(r.avg_days - sum(values) / len(values)) < 1e-9
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_admissions_of_a_range_come_from_stored_sketches(spark, sf001, scratch_dir):
    imm = jobs.immigration(spark, sf001)
    exact = lambda rows: {r.airport_code: r.n for r in rows.groupBy("airport_code").agg(F.countDistinct("admnum").alias("n")).collect()}
    estimate = lambda *months: {r.airport_code: r.distinct_admissions for r in sketches.distinct_admissions(spark, scratch_dir, *months).collect()}
    whole = {r.airport_code: r.distinct_admissions for r in jobs.distinct_admissions_range(spark, sf001, warehouse=scratch_dir).collect()}
    assert whole == pytest.approx(exact(imm), rel=0.05)
    assert estimate((2016, 3), (2016, 5)) == pytest.approx(exact(imm.where("month between 3 and 5")), rel=0.05)
    # Replacing April leaves the other months.
    sketches.store_admission_sketches(imm.where("month = 4").withColumn("admnum", F.lit(None).cast("bigint")), scratch_dir)
    assert set(estimate((2016, 4), (2016, 4)).values()) == {0.0}
    assert estimate((2016, 5), (2016, 5)) == pytest.approx(exact(imm.where("month = 5")), rel=0.05)
