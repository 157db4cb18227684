"""Sources and sinks: code-list text files, CSV lists and month partitions, each round-tripped
against the rows the test wrote."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql.types import StructType

from landfall.operators import labels, places
from landfall.plans import storage
from landfall.sources import catalog


def test_code_list_text_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "visa.txt")
    with open(path, "w") as f:
        f.write("1 = Business\n2 = Pleasure\n3 = Student")
    lines = catalog.scan_text(spark, path, "visa")
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        ("visa", 1, "1 = Business"), ("visa", 2, "2 = Pleasure"), ("visa", 3, "3 = Student")
    ]
    assert [tuple(r) for r in labels.dim_visa_type(lines).orderBy("visa_code").collect()] == [
        ("1", "Business"), ("2", "Pleasure"), ("3", "Student")
    ]


def test_csv_lists(spark, scratch_dir):
    airports = os.path.join(scratch_dir, "airports.csv")
    with open(airports, "w") as f:
        f.write("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates\n")
        f.write('K1,large_airport,One,10,NA,US,US-TX,Elm,G1,AAA,L1,"-97.5, 32.5"\n')
        f.write('K2,closed,Two,10,NA,US,US-TX,Elm,G2,BBB,L2,"-97.5, 32.5"\n')
    got = places.airport_detail(catalog.scan_airport_csv(spark, airports)).collect()
    assert [(r.airport_id, r.latitude, r.longitude, r.state_code) for r in got] == [("K1", -97.5, 32.5, "TX")]

    demo = os.path.join(scratch_dir, "demo.csv")
    with open(demo, "w") as f:
        f.write("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
                "Foreign-born;Average Household Size;State Code;Race;Count\n")
        f.write("Elm;Texas;30.5;10;12;22;3;4;2.5;TX;White;15\n")
        f.write("Elm;Texas;30.5;10;12;22;3;4;2.5;TX;Asian;7\n")
    rows = places.cities_demographics(catalog.scan_demographics_csv(spark, demo)).collect()
    assert [tuple(r) for r in rows] == [("Elm", "Texas", 30.5, 10, 12, 22, 3, 4, 2.5, "TX")]


def test_csv_schema_binds_by_header_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "list.csv")
    with open(path, "w") as f:
        f.write("name,extra,size\nElm,x,3\n")
    assert [tuple(r) for r in catalog.scan_csv(spark, path, StructType().add("size", "integer").add("name", "string")).collect()] == [(3, "Elm")]
    with pytest.raises(ValueError, match="colour"):
        catalog.scan_csv(spark, path, StructType().add("size", "integer").add("colour", "string"))


def test_month_partitions_replace_only_their_month(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, _dt.date(2016, 1, 1)), (2, _dt.date(2016, 2, 1)), (3, _dt.date(2016, 2, 1))], "x int, load_month date"
    )
    storage.write_months(df, scratch_dir, "t")
    storage.write_month(spark.createDataFrame([(9, _dt.date(2016, 2, 1))], "x int, load_month date"), scratch_dir, "t", "2016-02-01")
    got = sorted(tuple(r) for r in storage.read_stored(spark, scratch_dir, "t").collect())
    assert got == [(1, _dt.date(2016, 1, 1)), (9, _dt.date(2016, 2, 1))]
    assert storage.read_month(spark, scratch_dir, "t", "2016-01-01").count() == 1


def test_declared_schema_check(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.parquet")
    spark.createDataFrame([("1",)], "cicid string").write.parquet(path)
    with pytest.raises(ValueError, match="cicid"):
        catalog.check_declared_schema(spark, path, catalog.RAW_ARRIVAL_SCHEMA)


@pytest.mark.parametrize("odd_file", ["a", "b"])
def test_every_file_is_checked_against_the_declared_schema(spark, sf0001, scratch_dir, odd_file):
    rows = catalog.read_arrival_records(spark, sf0001, validate=False).limit(5).coalesce(1)
    for change in (lambda df: df.drop("admnum"), lambda df: df.withColumn("admnum", df["admnum"].cast("string"))):
        root = os.path.join(scratch_dir, str(len(os.listdir(scratch_dir))))
        for name in ("a", "b"):
            part = change(rows) if name == odd_file else rows
            part.write.mode("append").parquet(os.path.join(root, "arrival_records.parquet", name))
        with pytest.raises(ValueError, match=f"/{odd_file}/.*admnum"):
            catalog.read_arrival_records(spark, root)
