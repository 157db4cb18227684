"""Stays, record versions, value drift, nearest cities and city drivers on rows made up for the test."""

from __future__ import annotations

import datetime as _dt
import math
import random

import numpy as np
import pytest

from landfall.operators import drivers, history, nearest, stays
from landfall.schemas import ARRIVAL_FILES_SCHEMA, RAW_ARRIVAL_SCHEMA

from test_tables import raw_row


def _day(text: str | None) -> _dt.date | None:
    return text and _dt.date.fromisoformat(text)


def _imm(spark, rows):
    return spark.createDataFrame([(v, s, _day(a), _day(d)) for v, s, a, d in rows], "visa_code int, state_code string, arrival_date date, departure_date date")


def test_visitors_present(spark):
    imm = _imm(spark, [
        (1, "NY", "2015-12-30", "2016-01-02"),  # began before the period
        (1, "NY", "2016-01-01", "2016-01-03"),
        (1, "NY", "2016-01-05", "2016-02-01"),  # ends after it
        (1, "NY", "2016-01-02", "2016-01-02"),  # left on the day of arrival
        (1, "NY", "2016-01-03", None),
        (1, None, "2016-01-06", "2016-01-07"),
        (1, "CA", "2016-01-07", "2016-01-08"),
    ])
    got = {(r.state_code, r.day.day): r.visitors for r in stays.visitors_present_by_state_day(imm, "2016-01-01", "2016-01-06").collect()}
    assert got == {("NY", 1): 2, ("NY", 2): 1, ("NY", 5): 1, ("NY", 6): 1, (None, 6): 1}


def test_survival_with_open_stays(spark):
    imm = _imm(spark, [
        (2, "", "2016-12-01", "2016-12-03"),  # 2 days
        (2, "", "2016-12-01", "2016-12-03"),  # 2 days
        (2, "", "2016-12-29", None),  # open after 3 days
        (2, "", "2016-12-20", "2017-01-05"),  # open after 12 days: it ends after the cutoff
        (2, "", "2016-12-01", "2016-12-06"),  # 5 days
        (2, "", "2016-12-01", "2016-11-30"),  # left before arriving
        (2, "", "2017-01-02", None),  # arrived after the cutoff
        (3, "", "2016-12-01", "2016-12-01"),
    ])
    rows = stays.stay_survival_curve(imm, "2017-01-01").collect()
    got = {(r.visa_code, r.days): (r.at_risk, r.departed, round(r.remaining_share, 9)) for r in rows}
    assert got == {(2, 2): (5, 2, 0.6), (2, 5): (2, 1, 0.3), (3, 0): (1, 1, 0.0)}


def test_versions_of_a_record(spark):
    at = lambda day: _dt.datetime(2016, 5, day)
    files = spark.createDataFrame(
        [("a", _dt.date(2016, 4, 1), at(1), "regular"), ("b", _dt.date(2016, 4, 1), at(2), "resend"),
         ("b", _dt.date(2016, 4, 1), at(9), "resend"), ("c", _dt.date(2016, 4, 1), at(5), "resend")], ARRIVAL_FILES_SCHEMA)
    row = lambda file, **values: raw_row(cicid=7.0, source_file=file, **values)
    raw = spark.createDataFrame(
        [row("a"), row("a"), row("b", depdate=float("nan"), gender="F"), row("c", depdate=float("nan")), row("unlogged")], RAW_ARRIVAL_SCHEMA)
    got = [tuple(r)[1:] for r in history.arrival_version_history(raw, files).orderBy("version").collect()]
    assert got == [(1, "a", at(1), at(5), []), (2, "c", at(5), at(9), ["depdate"]), (3, "b", at(9), None, ["gender"])]


def test_drift_between_months(spark):
    rows = [raw_row(i94yr=y, i94mon=m, gender=g) for y, m, g in
            [(2015.0, 12.0, "F"), (2015.0, 12.0, "M"), (2016.0, 1.0, "F"), (2016.0, 1.0, None), (2016.0, 1.0, None), (2016.0, 1.0, "F"), (2016.0, 3.0, "F")]]
    drift = history.monthly_value_drift(spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA))
    got = {(r.year, r.month, r.column_name): (r.distance, r.new_values, r.gone_values) for r in drift.collect()}
    assert len(got) == 9 and got[2016, 1, "gender"] == (0.5, 1, 1) and got[2016, 1, "i94port"] == (0.0, 0, 0)


def test_nearest_anchor_equals_measuring_all(spark):
    rng = random.Random(5)
    place = lambda: (rng.choice([-90.0, 90.0, rng.uniform(-90, 90), rng.uniform(30, 31)]), rng.choice([180.0, -180.0, rng.uniform(-180, 180), rng.uniform(-81, -80)]))
    places = [(f"p{i:03}", *place()) for i in range(300)]
    for anchors in ([(f"a{i:03}", *place()) for i in range(80)], [("a", 10.0, 10.0)], []):
        schema = "id string, lat double, lon double"
        found = nearest.nearest_anchor(spark.createDataFrame(places, schema), spark.createDataFrame(anchors, schema))
        got = {r.id: r.distance_km for r in found.collect()}

        def angle(a, b):
            (_, x, y), (_, u, v) = a, b
            x, y, u, v = map(math.radians, (x, y, u, v))
            return 2 * math.asin(min(1, math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2)))

        want = {p[0]: 6371 * min(angle(p, a) for a in anchors) for p in places if anchors}
        assert got == pytest.approx(want, abs=1e-6)


def test_airports_get_the_nearest_listed_city(spark):
    detail = spark.createDataFrame(
        # Listed as longitude first, so the column named latitude holds the longitude.
        [("K1", "Elm", "TX", -100.0, 30.0), ("K2", "Elm", "OH", -83.0, 40.0), ("K3", "Oak", "OH", -84.0, 40.0), ("K4", "Fir", "OH", -84.0, None), ("K5", "Fir", "OH", -84.0, 95.0)],
        "airport_id string, city string, state_code string, latitude double, longitude double")
    cities = spark.createDataFrame([("Elm", "TX"), ("Elm", "OH"), ("Elm", "OH")], "city string, state_code string")
    got = {r.airport_id: (r.anchor_id, r.city, r.state_code, round(r.distance_km)) for r in nearest.nearest_demographics_city(detail, cities).collect()}
    assert got == {"K1": ("K1", "Elm", "TX", 0), "K2": ("K2", "Elm", "OH", 0), "K3": ("K2", "Elm", "OH", 85)}
    none = nearest.nearest_demographics_city(detail, cities.limit(0)).collect()
    assert sorted(tuple(r) for r in none) == [(k, None, None, None, None) for k in ("K1", "K2", "K3")]


def _fact(spark, cities):
    rows = [(name, "TX", *figures) for name, arrivals, *figures in cities for _ in range(arrivals)]
    return spark.createDataFrame(rows, "city string, state_code string, city_total_population int, city_median_age double, city_foreign_born_count int, city_veteran_count int")


def test_drivers_equal_a_direct_fit(spark):
    rng = random.Random(6)
    cities = [(f"c{i}", rng.randrange(1, 40), rng.randrange(1000, 10**6), rng.uniform(25, 50), rng.randrange(900), rng.randrange(500)) for i in range(30)]
    got = drivers.city_arrival_drivers(_fact(spark, [*cities, ("no age", 3, 1000, None, 1, 1), ("empty", 3, 0, 30.0, 1, 1)])).collect()
    x = np.array([[1, math.log(p), age, f / p, v / p] for _, _, p, age, f, v in cities])
    y = np.log([n for _, n, *_ in cities])
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    rest = y - x @ b
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (rest @ rest) / 25)
    assert [r.coefficient for r in got] == pytest.approx(b.tolist(), rel=1e-6) and [r.std_error for r in got] == pytest.approx(errors.tolist(), rel=1e-6)
    assert {r.cities for r in got} == {30} and got[0].r_squared == pytest.approx(1 - rest @ rest / ((y - y.mean()) ** 2).sum())
    dependent = [(name, n, p, 30.0, f, v) for name, n, p, _, f, v in cities]
    for some in (cities[:5], dependent):
        assert all(r.coefficient is None and r.std_error is None and r.r_squared is None for r in drivers.city_arrival_drivers(_fact(spark, some)).collect())
    level = drivers.city_arrival_drivers(_fact(spark, [(name, 4, *rest) for name, _, *rest in cities])).collect()
    assert level[0].r_squared is None and level[0].coefficient == pytest.approx(math.log(4))
