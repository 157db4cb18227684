"""Reports on small hand-written tables, with the rows they are to give."""

from __future__ import annotations

import os
import shutil

from landfall import jobs
from landfall.operators import places, reports


def test_a_repeated_code_does_not_repeat_report_rows(spark):
    imm = spark.createDataFrame([(2016, 4, 582)] * 3, "year int, month int, birth_country int")
    country = spark.createDataFrame([("582", "MEXICO"), ("582", "MEXICO AIR")], "country_code string, country_name string")
    assert [tuple(r) for r in reports.arrivals_by_country_month(imm, country).collect()] == [(2016, 4, 582, "MEXICO", 3)]


def test_port_month_over_month(spark):
    rows = [("AAA", 2016, 1)] * 2 + [("AAA", 2016, 3)] + [("BBB", 2016, 2)] * 3 + [(None, 2015, 12)]
    imm = spark.createDataFrame(rows, "airport_code string, year int, month int")
    got = sorted(tuple(r) for r in reports.port_month_over_month(imm).collect())
    assert got == [("AAA", 2016, 1, 2, 0, 2), ("AAA", 2016, 3, 1, 0, 1), ("BBB", 2016, 2, 3, 0, 3)]


def test_coordinate_problems_are_sorted(spark):
    airports = spark.createDataFrame([("K1", "north", "US")], "ident string, coordinates string, iso_region string")
    assert places.airport_coordinate_issues(airports).first().problems == ["bad_number", "no_region_state", "one_part"]


def test_a_sample_does_not_depend_on_where_files_lie(spark, sf0001, scratch_dir):
    copy = os.path.join(scratch_dir, "elsewhere")
    os.makedirs(copy)
    shutil.copy(os.path.join(sf0001, "arrival_records.parquet"), copy)
    first, second = (sorted(r.cicid for r in jobs.stratified_sample_arrivals(spark, d, fraction=0.1).collect()) for d in (sf0001, copy))
    assert first == second and first


def test_city_ranking_reads_arrivals_once(spark, sf0001):
    for job in (jobs.top_arrival_cities, jobs.foreign_born_share_correlation, jobs.port_month_over_month):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("i94port") and plan.count("Relation [cicid") == 1
