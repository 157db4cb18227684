"""Typed arrivals, airports, demographics and the fact joins on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import Row

from landfall.operators import arrivals, fact, places
from landfall.schemas import RAW_ARRIVAL_COLUMNS, RAW_ARRIVAL_SCHEMA


def raw_row(**kw):
    base = {c: None for c in RAW_ARRIVAL_COLUMNS}
    base.update(cicid=1.0, i94yr=2016.0, i94mon=4.0, i94port="AAA", arrdate=20545.0, i94mode=1.0, i94visa=2.0,
                count=1.0, visatype="B2", source_file="f1")
    base.update(kw)
    return tuple(base[c] for c in RAW_ARRIVAL_COLUMNS)


def test_air_filter_casts_first(spark):
    rows = [raw_row(cicid=float(i), i94mode=m) for i, m in enumerate([1.0, 1.9, 2.0, 9.0, None])]
    df = spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA)
    got = sorted(r.cicid for r in arrivals.immigration(df).collect())
    assert got == [0, 1]


def test_repeated_rows_stay_and_admnum_is_bigint(spark):
    rows = [raw_row(admnum=55000000000.0), raw_row(admnum=55000000000.0)]
    out = arrivals.immigration(spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA)).collect()
    assert len(out) == 2 and out[0].admnum == 55000000000


def _airports(spark):
    cols = "ident string, type string, name string, elevation_ft int, continent string, iso_country string, iso_region string, municipality string, gps_code string, iata_code string, local_code string, coordinates string"
    rows = [
        ("K1", "large_airport", "One", 1, "NA", "US", "US-TX", "Elm", None, "AAA", None, "-70.25, 40.5"),
        ("K2", "closed", "Two", 1, "NA", "US", "US-TX", "Elm", None, "AAA", None, "1, 2"),
        ("K3", None, "Three", 1, "NA", "US", "US-TX", "Elm", None, "AAA", None, "1, 2"),
        ("K4", "small_airport", "Four", 1, "NA", "us", "US-TX", "Elm", None, "AAA", None, "1, 2"),
        ("K5", "small_airport", "Five", 1, "NA", "US", "US-TX", "Elm", None, None, None, "1, 2"),
        ("K6", "heliport", "Six", 1, "NA", "US", "US-TX", "Elm", None, "AAA", None, "1"),
        ("K7", "heliport", "Seven", 1, "NA", "CA", "CA-ON", "Elm", None, "AAA", None, "1, 2"),
    ]
    return spark.createDataFrame(rows, cols)


def test_open_us_airports(spark):
    got = sorted(r.airport_id for r in places.airport_detail(_airports(spark)).collect())
    assert got == ["K1", "K6"]


def _demographics(spark):
    cols = "city string, state string, median_age double, male_population int, female_population int, total_population int, number_of_veterans int, foreign_born int, average_household_size double, state_code string, race string, count int"
    rows = [(c, s, 30.0, 1, 1, 2, None, 1, 2.5, sc, r, 1) for c, s, sc in [("Elm", "Texas", "TX"), ("Elm", "Ohio", "OH")]
            for r in ["White", "Asian", "Asian"]]
    rows.append(("Elm", "Texas", 31.0, 1, 1, 2, None, 1, 2.5, "TX", "Other", 1))
    rows.append(("elm", "Texas", 30.0, 1, 1, 2, None, 1, 2.5, "TX", "White", 1))
    return spark.createDataFrame(rows, cols)


def test_distinct_city_rows(spark):
    got = places.cities_demographics(_demographics(spark)).collect()
    # Elm TX twice (one differing median age), Elm OH once, elm TX once.
    assert sorted((r.city, r.state_code, r.median_age) for r in got) == [
        ("Elm", "OH", 30.0), ("Elm", "TX", 30.0), ("Elm", "TX", 31.0), ("elm", "TX", 30.0)
    ]


def test_fact_multiplies_by_namesakes_and_duplicate_codes(spark):
    raw = spark.createDataFrame(
        [raw_row(cicid=1.0, i94addr="TX"), raw_row(cicid=2.0, i94addr="tx"), raw_row(cicid=3.0, i94addr=None),
         raw_row(cicid=4.0, i94addr="TX", i94port="ZZZ")],
        RAW_ARRIVAL_SCHEMA,
    )
    airports = _airports(spark).unionByName(
        spark.createDataFrame([("K8", "medium_airport", "Eight", 1, "NA", "US", "US-TX", "Elm", None, "AAA", None, "1, 2")],
                              _airports(spark).schema)
    )
    imm, detail, cities = arrivals.immigration(raw), places.airport_detail(airports), places.cities_demographics(_demographics(spark))
    loose = fact.imm_city_demographics(imm, detail, cities).collect()
    strict = fact.imm_city_demographics(imm, detail, cities, match_state=True).collect()
    # Arrival 1 only: three open airports (K1, K6, K8) carry AAA in TX; three Elm rows match by
    # name alone (two TX versions, one OH), two when the state must match as well.
    assert {r.cicid for r in loose} == {1}
    assert len(loose) == 3 * 3
    assert len(strict) == 3 * 2


def test_competition_rank_matches_sql_rank(spark):
    df = spark.createDataFrame([Row(k=str(i), v=v) for i, v in enumerate([5, 3, 5, 1, 3, 9, 5])])
    got = {r.k: r.rank for r in fact.competition_rank(df, "v").collect()}
    assert got == {"5": 1, "0": 2, "2": 2, "6": 2, "1": 5, "4": 5, "3": 7}


def test_legacy_admnum_and_coordinate_order(spark):
    raw = spark.createDataFrame([raw_row(admnum=55000000000.0)], RAW_ARRIVAL_SCHEMA)
    assert arrivals.immigration(raw, legacy_admnum=True).first().admnum == 2147483647
    first = places.airport_detail(_airports(spark), coordinate_order="lon_lat").where("airport_id = 'K1'").first()
    assert (first.latitude, first.longitude) == (40.5, -70.25)
