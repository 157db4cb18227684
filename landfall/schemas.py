"""Schemas, column lists and rename maps of the raw inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a delivered arrival record, in delivery order. SAS numerics arrive as
# doubles; source_file names the monthly file the record came in.
RAW_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("entdepu", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("insnum", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)
RAW_ARRIVAL_COLUMNS = [f.name for f in RAW_ARRIVAL_SCHEMA.fields]

# Raw columns the arrivals load does not carry.
DROPPED_ARRIVAL_COLUMNS = [
    "visapost", "occup", "entdepa", "entdepd", "entdepu",
    "dtaddto", "dtadfile", "insnum", "count", "i94bir",
]

# Output columns of the immigration table, in their stored order.
IMMIGRATION_COLUMNS = [
    "cicid", "month", "year", "birth_country", "residence_country", "state_code",
    "airport_code", "visa_code", "transport_code", "arrival_date", "departure_date",
    "gender", "birth_year", "visatype", "airline", "fltno", "admnum", "matflag",
]

# The stored immigration table: those columns, the landed part that a stream read a row from, and the
# month and delivered file of its folders.
IMMIGRATION_TABLE_SCHEMA = (
    "cicid int, month int, year int, birth_country int, residence_country int, state_code string, "
    "airport_code string, visa_code int, transport_code int, arrival_date date, departure_date date, "
    "gender string, birth_year int, visatype string, airline string, fltno string, admnum bigint, "
    "matflag string, landed_part string, load_month date, source_file string"
)

# The log of delivered arrival files.
ARRIVAL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_month", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
    ]
)

# The airport list and the city demographics as delivered.
AIRPORT_LIST_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "elevation_ft" else T.StringType())
        for name in (
            "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
            "municipality", "gps_code", "iata_code", "local_code", "coordinates",
        )
    ]
)
DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)

AIRPORT_DETAIL_COLUMNS = [
    "airport_id", "type", "name", "elevation_ft", "country", "city", "airport_code",
    "latitude", "longitude", "state_code",
]

CITIES_DEMOGRAPHICS_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "veteran_count", "foreign_born", "average_household_size",
    "state_code",
]

# City-level metrics of the demographics list, as named in the raw rows.
CITY_METRIC_COLUMNS = [
    "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code",
]

FACT_COLUMNS = [
    "cicid", "month", "year", "birth_country", "arrival_date", "departure_date",
    "birth_year", "gender", "city", "city_median_age", "city_male_population",
    "city_female_population", "city_total_population", "city_veteran_count",
    "city_foreign_born_count", "airport_name", "state_code", "airport_code", "visa_code",
]

# The five code lists: list name in code_list_lines, stored table, code and label columns.
CODE_LISTS = {
    "port": ("airport", "airport_code", "airport_name"),
    "country": ("country", "country_code", "country_name"),
    "state": ("state", "state_code", "state_name"),
    "transport": ("transport_type", "transport_code", "transport_name"),
    "visa": ("visa_type", "visa_code", "visa_name"),
}

REPORT_COLUMNS = ["table_name", "load_month", "row_count", "passed"]
