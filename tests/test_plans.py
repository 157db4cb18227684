"""Physical plans: transforms stay JVM-side, the fact joins broadcast, and a month read prunes
to its partition."""

from __future__ import annotations

import datetime as _dt

import pytest

from landfall import jobs
from landfall.plans import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "dim_airport", "dim_country", "dim_state", "dim_transport_type", "dim_visa_type",
    "immigration", "airport_detail", "cities_demographics", "imm_city_demographics",
])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_broadcasts_both_dimensions(spark, sf001):
    plan = _plan(jobs.imm_city_demographics(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_arrival_scan_is_pruned(spark, sf001):
    plan = _plan(jobs.imm_city_demographics(spark, sf001))
    assert "PushedFilters: [IsNotNull(i94addr), IsNotNull(i94port)]" in plan
    assert "insnum" not in plan and "visapost" not in plan


def test_month_read_prunes_partitions(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, _dt.date(2016, m, 1)) for m in range(1, 13)], "x int, load_month date"
    )
    storage.write_months(df, scratch_dir, "t")
    month = storage.read_month(spark, scratch_dir, "t", "2016-04-01")
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(load_month" in plan and "2016-04-01" in plan
    assert month.count() == 1


def test_latest_version_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_arrival_version(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 1
    assert "SortAggregate" not in plan


def test_reports_aggregate_before_shuffling(spark, sf001):
    plan = _plan(jobs.arrivals_by_port_month(spark, sf001))
    assert "partial_count" in plan


@pytest.mark.parametrize("name, step", [("dedupe_arrival_records", "HashAggregate"), ("latest_arrival_version", "WindowGroupLimit")])
def test_records_are_dealt_out_before_they_are_held(spark, sf001, name, step):
    plan = _plan(getattr(jobs, name)(spark, sf001)).split("== Initial Plan ==")[-1]
    below = plan[min(plan.find(f"Exchange hashpartitioning({key}") % len(plan) for key in ("cicid", "_key")):].split("BroadcastExchange")[0]
    assert step in plan and step not in below
