"""Runnable jobs: each reads the raw tables of one input folder and returns a DataFrame.

Every function takes a SparkSession and the folder holding the raw Parquet tables
(`arrival_records`, `arrival_files`, `airport_codes`, `city_demographics`,
`code_list_lines`). Jobs that write tables take a warehouse folder, by default a fresh
folder under the session's warehouse (see `landfall.session`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions import columns as C
from landfall.operators import approx, arrivals, drivers, fact, history, labels, models, nearest, places, quality, reports, stays
from landfall.plans import incremental, loads, sketches
from landfall.plans.storage import months_of, table_location
from landfall.session import run_dir
from landfall.schemas import RAW_ARRIVAL_COLUMNS
from landfall.sources import catalog

DEFAULT_MONTH = _dt.date(2016, 4, 1)
DEFAULT_MARK = _dt.datetime(2016, 7, 1, tzinfo=_dt.timezone.utc)
SAMPLE_SEED = 2016


# Inputs -----------------------------------------------------------------------------------

def raw_arrivals(spark: SparkSession, root: str, validate: bool = False) -> DataFrame:
    """Raw arrival records under the declared schema; `validate` first checks the files'
    own schema against it, as ingest and load jobs do."""
    return catalog.read_arrival_records(spark, root, validate=validate)


def arrival_files(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read_arrival_files(spark, root)


def code_lines(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read_code_list_lines(spark, root)


def dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    lines = code_lines(spark, root)
    return {name: build(lines) for name, build in labels.DIMENSIONS.items()}


# Code lists -------------------------------------------------------------------------------

def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    return labels.dim_airport(code_lines(spark, root))


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return labels.dim_country(code_lines(spark, root))


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return labels.dim_state(code_lines(spark, root))


def dim_transport_type(spark: SparkSession, root: str) -> DataFrame:
    return labels.dim_transport_type(code_lines(spark, root))


def dim_visa_type(spark: SparkSession, root: str) -> DataFrame:
    return labels.dim_visa_type(code_lines(spark, root))


def label_shared_names(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_shared_names(code_lines(spark, root))


# Core tables ------------------------------------------------------------------------------

def immigration(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.immigration(raw_arrivals(spark, root))


def airport_detail(spark: SparkSession, root: str) -> DataFrame:
    return places.airport_detail(catalog.read_airport_codes(spark, root))


def cities_demographics(spark: SparkSession, root: str) -> DataFrame:
    return places.cities_demographics(catalog.read_city_demographics(spark, root))


def imm_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return fact.imm_city_demographics(immigration(spark, root), airport_detail(spark, root), cities_demographics(spark, root))


def imm_city_demographics_same_state(spark: SparkSession, root: str) -> DataFrame:
    return fact.imm_city_demographics(
        immigration(spark, root), airport_detail(spark, root), cities_demographics(spark, root), match_state=True
    )


def top_arrival_cities(spark: SparkSession, root: str) -> DataFrame:
    return fact.top_arrival_cities(imm_city_demographics_same_state(spark, root))


def foreign_born_share_correlation(spark: SparkSession, root: str) -> DataFrame:
    return fact.foreign_born_share_correlation(top_arrival_cities(spark, root))


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.decode_arrivals(immigration(spark, root), dims(spark, root))


# Reports ----------------------------------------------------------------------------------

def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_port_month(immigration(spark, root))


def arrivals_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_country_month(immigration(spark, root), dim_country(spark, root))


def arrivals_by_visa_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_visa_month(immigration(spark, root), dim_visa_type(spark, root))


def arrivals_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_state_month(immigration(spark, root), dim_state(spark, root))


def departure_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.departure_match_rate(immigration(spark, root))


def age_gender_pyramid(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_gender_pyramid(immigration(spark, root))


def arrivals_cube_visa_gender(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_cube_visa_gender(immigration(spark, root))


def arrivals_pivot_port_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_pivot_port_month(immigration(spark, root))


def residence_differs_from_birth(spark: SparkSession, root: str) -> DataFrame:
    return reports.residence_differs_from_birth(immigration(spark, root))


def top_ports_per_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_ports_per_month(immigration(spark, root))


def port_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.port_month_over_month(immigration(spark, root))


def rolling_daily_arrivals_port(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_daily_arrivals_port(immigration(spark, root))


def daily_arrival_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_arrival_anomalies(immigration(spark, root))


def airline_share_by_port(spark: SparkSession, root: str) -> DataFrame:
    return reports.airline_share_by_port(immigration(spark, root))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return reports.stay_length_by_visa(immigration(spark, root))


def arrivals_by_airline_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrivals_by_airline_month(immigration(spark, root))


def overstay_rate_by_country(spark: SparkSession, root: str, cutoff: str = "2017-01-01") -> DataFrame:
    return reports.overstay_rate_by_country(latest_arrival_version(spark, root), cutoff)


def stay_length_by_port(spark: SparkSession, root: str) -> DataFrame:
    return reports.stay_length_by_port(immigration(spark, root))


def latest_air_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The last delivered version of each record, converted and limited to air arrivals."""
    return arrivals.immigration(latest_arrival_version(spark, root))


def visitors_present_by_state_day(spark: SparkSession, root: str, first_day: str = "2016-01-01", last_day: str = "2016-12-31") -> DataFrame:
    return stays.visitors_present_by_state_day(latest_air_arrivals(spark, root), first_day, last_day)


def stay_survival_curve(spark: SparkSession, root: str, cutoff: str = "2017-01-01") -> DataFrame:
    return stays.stay_survival_curve(latest_air_arrivals(spark, root), cutoff)


def city_arrival_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.city_arrival_drivers(imm_city_demographics_same_state(spark, root))


def city_origin_affinity(spark: SparkSession, root: str) -> DataFrame:
    return drivers.city_origin_affinity(imm_city_demographics_same_state(spark, root))


def arrivals_by_residence_region(spark: SparkSession, root: str) -> DataFrame:
    return drivers.arrivals_by_residence_region(immigration(spark, root))


def distinct_admissions_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_admissions_approx(immigration(spark, root))


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_ports(immigration(spark, root))


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_stay_quantiles(immigration(spark, root))


def stratified_sample_arrivals(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A 1% Bernoulli sample within each port. A row is identified by its content and its number
    among identical rows, so the same records give the same sample wherever they are stored."""
    imm = immigration(spark, root)
    content = imm.withColumn("_content", F.xxhash64(*imm.columns))
    numbered = content.withColumn("_copy", F.row_number().over(W.partitionBy("_content").orderBy("_content")))
    return arrivals.stratified_sample(numbered, ["_content", "_copy"], "airport_code", fraction, seed).drop("_content", "_copy")


# Places and demographics ------------------------------------------------------------------

def airport_counts_by_state_type(spark: SparkSession, root: str) -> DataFrame:
    return places.airport_counts_by_state_type(catalog.read_airport_codes(spark, root))


def airport_coordinate_issues(spark: SparkSession, root: str) -> DataFrame:
    return places.airport_coordinate_issues(catalog.read_airport_codes(spark, root))


def duplicate_iata_codes(spark: SparkSession, root: str) -> DataFrame:
    return places.duplicate_iata_codes(airport_detail(spark, root))


def ambiguous_city_matches(spark: SparkSession, root: str) -> DataFrame:
    return places.ambiguous_city_matches(airport_detail(spark, root), cities_demographics(spark, root))


def demographics_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return places.demographics_conflicts(catalog.read_city_demographics(spark, root))


def city_race_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return places.city_race_breakdown(catalog.read_city_demographics(spark, root))


def state_demographics_summary(spark: SparkSession, root: str) -> DataFrame:
    return places.state_demographics_summary(cities_demographics(spark, root))


def port_airport_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return places.port_airport_crosswalk(dim_airport(spark, root), airport_detail(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return places.city_name_variants(airport_detail(spark, root), cities_demographics(spark, root))


def nearest_demographics_city(spark: SparkSession, root: str) -> DataFrame:
    return nearest.nearest_demographics_city(airport_detail(spark, root), cities_demographics(spark, root))


# Raw-record quality -----------------------------------------------------------------------

def ingest_arrival_files(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.ingest_arrival_files(raw_arrivals(spark, root, validate=True), arrival_files(spark, root))


def dedupe_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.dedupe_arrival_records(raw_arrivals(spark, root))


def latest_arrival_version(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.latest_arrival_version(raw_arrivals(spark, root), arrival_files(spark, root))


def arrival_version_history(spark: SparkSession, root: str) -> DataFrame:
    return history.arrival_version_history(raw_arrivals(spark, root), arrival_files(spark, root))


def monthly_value_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_value_drift(raw_arrivals(spark, root))


def overstay_candidates(spark: SparkSession, root: str, cutoff: str = "2017-01-01") -> DataFrame:
    return quality.overstay_candidates(latest_arrival_version(spark, root), cutoff)


def _rule_inputs(spark: SparkSession, root: str):
    d = dims(spark, root)
    return raw_arrivals(spark, root), d["airport"], d["state"], d["country"]


def validate_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_arrival_records(*_rule_inputs(spark, root))


def quarantine_arrival_records(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reasons) to two tables; return the
    quarantined records with their reasons."""
    warehouse = warehouse or run_dir(spark, "quarantine")
    clean, quarantined = quality.quarantine_split(*_rule_inputs(spark, root))
    clean.write.mode("overwrite").parquet(table_location(warehouse, "arrival_records_clean"))
    quarantined.write.mode("overwrite").parquet(table_location(warehouse, "arrival_records_quarantine"))
    stored = spark.read.parquet(table_location(warehouse, "arrival_records_quarantine"))
    return quality.quarantine_summary(stored)


def unknown_code_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_code_report(raw_arrivals(spark, root), dims(spark, root))


def unmatched_arrivals_reasons(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_arrivals_reasons(immigration(spark, root), airport_detail(spark, root))


def file_month_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_month_reconciliation(raw_arrivals(spark, root), arrival_files(spark, root))


def late_arrival_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_rows(raw_arrivals(spark, root), arrival_files(spark, root))


def profile_arrival_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_arrival_nulls(raw_arrivals(spark, root), arrival_files(spark, root))


# Models -----------------------------------------------------------------------------------

def kmeans_port_profiles(spark: SparkSession, root: str) -> DataFrame:
    return models.kmeans_port_profiles(immigration(spark, root))


def predict_visa_category(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_visa_category(immigration(spark, root))


def forecast_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return models.forecast_port_arrivals(immigration(spark, root))


def predict_missing_departure(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_missing_departure(raw_arrivals(spark, root), arrival_files(spark, root))


# Loads ------------------------------------------------------------------------------------

def load_code_lists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return loads.load_code_lists(spark, code_lines(spark, root), warehouse or run_dir(spark, "code_lists"))


def load_airport_detail(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return loads.load_airport_detail(spark, catalog.read_airport_codes(spark, root), warehouse or run_dir(spark, "airport_detail"))


def load_cities_demographics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return loads.load_cities_demographics(
        spark, catalog.read_city_demographics(spark, root), warehouse or run_dir(spark, "cities_demographics")
    )


def load_dimensions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return loads.load_dimensions(
        spark, code_lines(spark, root), catalog.read_airport_codes(spark, root),
        catalog.read_city_demographics(spark, root), warehouse or run_dir(spark, "dimensions"),
    )


def load_delivered_dimensions(
    spark: SparkSession, code_lists: dict[str, str], airports: str, demographics: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the seven dimension tables from the text and CSV files that they are delivered as."""
    lists = catalog.read_delivered_lists(spark, code_lists, airports, demographics)
    return loads.load_dimensions(spark, *lists, warehouse or run_dir(spark, "dimensions"))


def write_dimensions(spark: SparkSession, root: str, warehouse: str) -> None:
    loads.write_dimensions(
        spark, code_lines(spark, root), catalog.read_airport_codes(spark, root),
        catalog.read_city_demographics(spark, root), warehouse,
    )


def load_month_immigration(spark: SparkSession, root: str, month=DEFAULT_MONTH, warehouse: str | None = None) -> DataFrame:
    return loads.load_month_immigration(
        spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), warehouse or run_dir(spark, "month"), month
    )


def load_month_fact(spark: SparkSession, root: str, month=DEFAULT_MONTH, warehouse: str | None = None) -> DataFrame:
    """Build the month's arrivals and dimensions when the warehouse lacks them, then the fact."""
    warehouse = warehouse or run_dir(spark, "month")
    if not loads.table_exists(spark, warehouse, "airport_detail"):
        write_dimensions(spark, root, warehouse)
    if not loads.table_exists(spark, warehouse, loads.IMMIGRATION):
        load_month_immigration(spark, root, month, warehouse)
    return loads.load_month_fact(spark, warehouse, month)


def load_month(
    spark: SparkSession, root: str, month=DEFAULT_MONTH, warehouse: str | None = None, refresh_dimensions: bool = True
) -> DataFrame:
    """The monthly entry point; dimensions are rebuilt first, so changed lists show in the month."""
    warehouse = warehouse or run_dir(spark, "month")
    if refresh_dimensions:
        write_dimensions(spark, root, warehouse)
    return loads.load_month(spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), warehouse, month)


def backfill_year(spark: SparkSession, root: str, year: int = 2016, warehouse: str | None = None) -> DataFrame:
    return loads.backfill(
        spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), code_lines(spark, root),
        catalog.read_airport_codes(spark, root), catalog.read_city_demographics(spark, root),
        warehouse or run_dir(spark, "backfill"), months_of(year),
    )


def resume_backfill(spark: SparkSession, root: str, warehouse: str, year: int = 2016) -> DataFrame:
    return loads.resume_backfill(
        spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), code_lines(spark, root),
        catalog.read_airport_codes(spark, root), catalog.read_city_demographics(spark, root),
        warehouse, months_of(year),
    )


def rerun_month(spark: SparkSession, root: str, warehouse: str, month=DEFAULT_MONTH) -> DataFrame:
    return loads.rerun_month(spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), warehouse, month)


def check_immigration_month(spark: SparkSession, warehouse: str, month=DEFAULT_MONTH) -> DataFrame:
    return loads.check_immigration_month(spark, warehouse, month)


def check_fact_month(spark: SparkSession, warehouse: str, month=DEFAULT_MONTH) -> DataFrame:
    return loads.check_fact_month(spark, warehouse, month)


def incremental_file_load(spark: SparkSession, root: str, mark: _dt.datetime = DEFAULT_MARK, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or run_dir(spark, "incremental")
    return incremental.incremental_file_load(
        spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root),
        warehouse, table_location(warehouse, "_load_mark"), mark,
    )


def upsert_resent_arrivals(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    return incremental.upsert_resent_arrivals(spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), warehouse)


def refresh_and_load_month(spark: SparkSession, root: str, month=DEFAULT_MONTH, warehouse: str | None = None) -> DataFrame:
    """Rebuild all dimensions, then load and gate a month of both tables: rows written for each table."""
    warehouse = warehouse or run_dir(spark, "month")
    dimensions = load_dimensions(spark, root, warehouse).withColumn("load_month", F.lit(None).cast("date"))
    return dimensions.unionByName(load_month(spark, root, month, warehouse, refresh_dimensions=False).drop("passed")).select(
        "table_name", "load_month", "row_count"
    )


def distinct_admissions_range(
    spark: SparkSession, root: str, first: tuple[int, int] = (2016, 1), last: tuple[int, int] = (2016, 12), warehouse: str | None = None
) -> DataFrame:
    """Store a sketch of each port and month, then answer a range of months from the sketches alone."""
    warehouse = warehouse or run_dir(spark, "sketches")
    sketches.store_admission_sketches(immigration(spark, root), warehouse)
    return sketches.distinct_admissions(spark, warehouse, first, last)


def load_missing_files(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    return incremental.load_missing_files(spark, raw_arrivals(spark, root, validate=True), arrival_files(spark, root), warehouse)


def refresh_fact_after_resends(spark: SparkSession, warehouse: str) -> DataFrame:
    return loads.refresh_fact(spark, warehouse)


# Operator-level jobs ----------------------------------------------------------------------
# Each applies one building block of the loads to a whole raw table, so the block can be run
# and checked on its own.

INT_COLUMNS = {
    "cicid": "cicid", "i94mon": "month", "i94yr": "year", "i94cit": "birth_country", "i94res": "residence_country",
    "i94visa": "visa_code", "i94mode": "transport_code", "biryear": "birth_year",
}


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The raw arrival records, read under the declared schema after checking the files'."""
    return raw_arrivals(spark, root, validate=True)


def filter_air_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw records whose transport mode, truncated to a whole number, is 1 (air)."""
    return raw_arrivals(spark, root).where(C.cast_int("i94mode") == arrivals.AIR)


def filter_open_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airfields of the US that are open (a NULL type counts as closed) and carry an IATA code."""
    return places.open_us_airports(catalog.read_airport_codes(spark, root))


def cast_int(spark: SparkSession, root: str) -> DataFrame:
    """The whole-number columns of every raw record as ints (truncated, saturated, NaN as 0)."""
    return raw_arrivals(spark, root).select(*[C.cast_int(src).alias(dst) for src, dst in INT_COLUMNS.items()])


def sas_date(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure day counts of every raw record as dates."""
    return raw_arrivals(spark, root).select(
        "cicid", "source_file", C.sas_date("arrdate").alias("arrival_date"), C.sas_date("depdate").alias("departure_date")
    )


def cast_double(spark: SparkSession, root: str) -> DataFrame:
    """The text before the first comma of every airfield's coordinates, and that text as a
    double (padding tolerated, unreadable text NULL)."""
    first = C.split_part_or_null("coordinates", ",", 0)
    return catalog.read_airport_codes(spark, root).select("ident", first.alias("text"), C.to_double(first).alias("value"))


def split_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The two parts of every airfield's coordinate text as doubles (NULL when unreadable)."""
    return catalog.read_airport_codes(spark, root).select(
        "ident", "coordinates", C.coordinate("coordinates", 0).alias("latitude"), C.coordinate("coordinates", 1).alias("longitude")
    )


def region_state(spark: SparkSession, root: str) -> DataFrame:
    """The state part of every airfield's ISO region (NULL when there is none)."""
    return catalog.read_airport_codes(spark, root).select("ident", "iso_region", C.region_state("iso_region").alias("state_code"))


def clean_label(spark: SparkSession, root: str) -> DataFrame:
    """Every code-list line without quotes and outer white space."""
    return code_lines(spark, root).select("list_name", "line_no", C.strip_ws(C.remove_quotes("value")).alias("cleaned"))


def split_code_label(spark: SparkSession, root: str) -> DataFrame:
    """Every code-list line split at its '=' into a stripped code and label."""
    return labels.code_label_pairs_with_lines(code_lines(spark, root))


def split_place_state(spark: SparkSession, root: str) -> DataFrame:
    """Port labels split into place name and state (the part after the last comma)."""
    return labels.dim_airport(code_lines(spark, root))


def month_token(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's month as a token such as 'apr16'."""
    return arrival_files(spark, root).select("source_file", "file_month", C.month_token("file_month").alias("token"))


def join_airport(spark: SparkSession, root: str) -> DataFrame:
    """Air arrivals with the city and name of every airport of the same state and code."""
    needed = ["cicid", "month", "year", "birth_country", "arrival_date", "departure_date", "birth_year", "gender",
              "state_code", "airport_code", "visa_code"]
    joined = fact.join_airport(immigration(spark, root).select(*needed), airport_detail(spark, root))
    return joined.select(*needed, "city", "airport_name")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table: one global aggregation per table."""
    out = None
    for name in ("arrival_records", "arrival_files", "airport_codes", "city_demographics", "code_list_lines"):
        df = catalog.read_table(spark, root, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = df if out is None else out.unionByName(df)
    return out


SCAN_PARQUET_SQL = "SELECT * FROM arrival_records"
FILTER_AIR_ARRIVALS_SQL = f"SELECT * FROM arrival_records WHERE {arrivals._i('i94mode')} = 1"
FILTER_OPEN_AIRPORTS_SQL = (
    "SELECT * FROM airport_codes WHERE iso_country = 'US' AND type IS NOT NULL AND type <> 'closed' AND iata_code IS NOT NULL"
)
CAST_INT_SQL = "SELECT " + ", ".join(f"{arrivals._i(src)} AS {dst}" for src, dst in INT_COLUMNS.items()) + " FROM arrival_records"
SAS_DATE_SQL = (
    f"SELECT cicid, source_file, {arrivals._d('arrdate')} AS arrival_date, {arrivals._d('depdate')} AS departure_date "
    "FROM arrival_records"
)
SPLIT_COORDINATES_SQL = (
    "SELECT ident, coordinates, TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS latitude, "
    "TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS longitude FROM airport_codes"
)
REGION_STATE_SQL = "SELECT ident, iso_region, string_split(iso_region, '-')[2] AS state_code FROM airport_codes"
CLEAN_LABEL_SQL = (
    "SELECT list_name, line_no, trim(replace(value, chr(39), ''), ' ' || chr(9) || chr(10) || chr(13)) AS cleaned "
    "FROM code_list_lines"
)
MONTH_TOKEN_SQL = "SELECT source_file, file_month, lower(strftime(file_month, '%b%y')) AS token FROM arrival_files"
JOIN_AIRPORT_SQL = f"""
SELECT i.cicid, i.month, i.year, i.birth_country, i.arrival_date, i.departure_date, i.birth_year, i.gender,
       i.state_code, i.airport_code, i.visa_code, a.city, a.name AS airport_name
FROM ({arrivals.IMMIGRATION_SQL}) i
JOIN ({places.AIRPORT_DETAIL_SQL}) a ON i.state_code = a.state_code AND i.airport_code = a.airport_code
"""
COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("arrival_records", "arrival_files", "airport_codes", "city_demographics", "code_list_lines")
)


# Raw arrival columns to their names in the immigration table.
ARRIVAL_RENAMES = {
    "i94mon": "month", "i94yr": "year", "i94cit": "birth_country", "i94res": "residence_country",
    "i94addr": "state_code", "i94port": "airport_code", "i94visa": "visa_code", "i94mode": "transport_code",
    "arrdate": "arrival_date", "depdate": "departure_date", "biryear": "birth_year",
}
AIRPORT_DROPPED = ["continent", "gps_code", "local_code", "coordinates", "iso_region"]


def project_exclude(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records without the ten columns the load does not carry (absent ones ignored)."""
    from landfall.schemas import DROPPED_ARRIVAL_COLUMNS

    return raw_arrivals(spark, root).drop(*DROPPED_ARRIVAL_COLUMNS)


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records under the immigration table's column names, values unchanged."""
    return raw_arrivals(spark, root).withColumnsRenamed(ARRIVAL_RENAMES)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The airport list without the columns that airport_detail replaces or does not carry."""
    return catalog.read_airport_codes(spark, root).drop(*AIRPORT_DROPPED)


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """The airport list with latitude, longitude and state derived in place."""
    return catalog.read_airport_codes(spark, root).withColumns({
        "latitude": C.coordinate("coordinates", 0),
        "longitude": C.coordinate("coordinates", 1),
        "state_code": C.region_state("iso_region"),
    })


def _project_exclude_sql() -> str:
    from landfall.schemas import DROPPED_ARRIVAL_COLUMNS

    return "SELECT * EXCLUDE (" + ", ".join(f'"{c}"' for c in DROPPED_ARRIVAL_COLUMNS) + ") FROM arrival_records"


PROJECT_EXCLUDE_SQL = _project_exclude_sql()
RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}" AS {ARRIVAL_RENAMES[c]}' if c in ARRIVAL_RENAMES else f'"{c}"' for c in RAW_ARRIVAL_COLUMNS
) + " FROM arrival_records"
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (" + ", ".join(AIRPORT_DROPPED) + ") FROM airport_codes"
DERIVE_COLUMNS_SQL = (
    "SELECT *, TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS latitude, "
    "TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS longitude, "
    "string_split(iso_region, '-')[2] AS state_code FROM airport_codes"
)
CAST_DOUBLE_SQL = (
    "SELECT ident, string_split(coordinates, ',')[1] AS text, "
    "TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS value FROM airport_codes"
)
