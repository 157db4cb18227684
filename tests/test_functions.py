"""Column functions and label parsing on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import columns as C
from landfall.operators import labels


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_cast_int_truncates_and_saturates(spark):
    df = _one_col(spark, [1.9, -1.9, None, 5.5e10, -5.5e10, float("nan")], T.DoubleType())
    got = [r[0] for r in df.select(C.cast_int("x")).collect()]
    assert got == [1, -1, None, 2147483647, -2147483648, 0]


def test_sas_date_truncates_and_bounds(spark):
    vals = [0.0, 20545.0, 20545.9, 20513.0, -0.9, -1.9, None, float("nan"), float("inf"), 2936550.0, -715510.0,
            2936549.0, -715509.0]
    got = [r[0] for r in _one_col(spark, vals, T.DoubleType()).select(C.sas_date("x")).collect()]
    assert got == [
        _dt.date(1960, 1, 1), _dt.date(2016, 4, 1), _dt.date(2016, 4, 1), _dt.date(2016, 2, 29),
        _dt.date(1960, 1, 1), _dt.date(1959, 12, 31), None, None, None, None, None,
        _dt.date(9999, 12, 31), _dt.date(1, 1, 1),
    ]


def test_coordinates_and_region(spark):
    df = spark.createDataFrame(
        [("-70.25, 40.5", "US-OR"), ("1.5", "US"), ("x, 2", "US-U-A"), (" 3 ,4,5", "CA-")],
        "coordinates string, iso_region string",
    )
    got = df.select(C.coordinate("coordinates", 0), C.coordinate("coordinates", 1), C.region_state("iso_region")).collect()
    assert [tuple(r) for r in got] == [(-70.25, 40.5, "OR"), (1.5, None, None), (None, 2.0, "U"), (3.0, 4.0, "")]


def test_month_token_and_mmddyyyy(spark):
    df = spark.createDataFrame([(_dt.date(2016, 4, 1), "02292016"), (_dt.date(2001, 12, 9), "02302016")], "d date, t string")
    got = df.select(C.month_token("d"), C.mmddyyyy_date("t")).collect()
    assert [tuple(r) for r in got] == [("apr16", _dt.date(2016, 2, 29)), ("dec01", None)]
    bad = _one_col(spark, ["D/S", None, "1234567", "13012016"], T.StringType()).select(C.mmddyyyy_date("x")).collect()
    assert [r[0] for r in bad] == [None, None, None, None]


def _lines(spark, list_name, values):
    return spark.createDataFrame(
        [(list_name, i + 1, v) for i, v in enumerate(values)], "list_name string, line_no int, value string"
    )


def test_port_labels(spark):
    # Made-up port lines in the shapes of the port code list.
    values = [
        "'AAA'\t=\t'ELM BAY, AK    '",
        "'BBB' = 'OAK FIELD, NORTH PIER, TX'",
        "'CCC' = 'NAT''L PARK, MN'",
        "'DDD' = 'FIR TOWN DC  '",
        "'EEE' = 'ASH HILL, CO #ARPT'",
        "'FFF' = 'YEW LAKE, CANADA'",
        "'007' = 'Unassigned'",
        "'GG ' = 'Unassigned'",
        "'HHH' = 'PINE CITY,'",
    ]
    got = [tuple(r) for r in labels.dim_airport(_lines(spark, "port", values)).collect()]
    assert got == [
        ("AAA", "ELM BAY", "AK"),
        ("BBB", "OAK FIELD,NORTH PIER", "TX"),
        ("CCC", "NATL PARK", "MN"),
        ("DDD", "FIR TOWN DC", None),
        ("EEE", "ASH HILL", "CO #ARPT"),
        ("FFF", "YEW LAKE", "CANADA"),
        ("007", "Unassigned", None),
        ("GG", "Unassigned", None),
        ("HHH", "PINE CITY", ""),
    ]


def test_state_labels_keep_inner_spacing(spark):
    got = [tuple(r) for r in labels.dim_state(_lines(spark, "state", ["'AL'='ALABAMA'", "'99' = 'All Other'"])).collect()]
    assert got == [("AL", "ALABAMA"), ("99 ", " All Other")]


def test_country_and_visa_labels(spark):
    got = [tuple(r) for r in labels.dim_country(_lines(spark, "country", ["101 =  'ALBANIA'", "999 =  'INVALID: X, Y'"])).collect()]
    assert got == [("101", "ALBANIA"), ("999", "INVALID: X, Y")]
    got = [tuple(r) for r in labels.dim_visa_type(_lines(spark, "visa", ["1 = Business", "2 = Pleasure"])).collect()]
    assert got == [("1", "Business"), ("2", "Pleasure")]


@pytest.mark.parametrize("bad", ["'XX' 'no equals'", "'XX' = 'A' = 'B'"])
def test_malformed_line_fails(spark, bad):
    lines = _lines(spark, "port", ["'AAA' = 'ELM BAY, AK'", bad])
    with pytest.raises(Exception):
        labels.dim_airport(lines).collect()
    with pytest.raises(ValueError):
        labels.assert_well_formed(lines)


def test_blank_line_fails(spark):
    with pytest.raises(ValueError):
        labels.assert_well_formed(_lines(spark, "visa", ["1 = Business", ""]))


def test_whole_number_text(spark):
    got = [r[0] for r in _one_col(spark, [101.0, None, 9.0], T.DoubleType()).select(C.whole_number_text("x")).collect()]
    assert got == ["101", None, "9"]


def test_normalize_name(spark):
    got = [r[0] for r in _one_col(spark, ["  New\tYork  City ", "PORTLAND"], T.StringType()).select(C.normalize_name("x")).collect()]
    assert got == ["new york city", "portland"]


def test_stay_days(spark):
    df = spark.createDataFrame(
        [(_dt.date(2016, 1, 1), _dt.date(2016, 1, 11)), (_dt.date(2016, 1, 5), _dt.date(2016, 1, 1)), (None, _dt.date(2016, 1, 1))],
        "a date, d date",
    )
    assert [r[0] for r in df.select(C.stay_days("a", "d")).collect()] == [10, None, None]
    assert F is not None
