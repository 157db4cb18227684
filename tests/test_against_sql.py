"""Every job with a SQL statement of its result matches DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from landfall import jobs
from landfall.operators import arrivals, drivers, fact, history, labels, nearest, places, quality, reports, stays
from landfall.plans import incremental, loads

from conftest import assert_same_rows, duck

CASES = {
    "dim_airport": labels.DIM_AIRPORT_SQL,
    "dim_country": labels.DIM_COUNTRY_SQL,
    "dim_state": labels.DIM_STATE_SQL,
    "dim_transport_type": labels.DIM_TRANSPORT_TYPE_SQL,
    "dim_visa_type": labels.DIM_VISA_TYPE_SQL,
    "label_shared_names": labels.LABEL_SHARED_NAMES_SQL,
    "immigration": arrivals.IMMIGRATION_SQL,
    "airport_detail": places.AIRPORT_DETAIL_SQL,
    "cities_demographics": places.CITIES_DEMOGRAPHICS_SQL,
    "imm_city_demographics": fact.IMM_CITY_DEMOGRAPHICS_SQL,
    "imm_city_demographics_same_state": fact.IMM_CITY_DEMOGRAPHICS_SAME_STATE_SQL,
    "top_arrival_cities": fact.TOP_ARRIVAL_CITIES_SQL,
    "foreign_born_share_correlation": fact.FOREIGN_BORN_SHARE_CORRELATION_SQL,
    "decode_arrivals": quality.DECODE_ARRIVALS_SQL,
    "arrivals_by_port_month": reports.ARRIVALS_BY_PORT_MONTH_SQL,
    "arrivals_by_country_month": reports.ARRIVALS_BY_COUNTRY_MONTH_SQL,
    "arrivals_by_visa_month": reports.ARRIVALS_BY_VISA_MONTH_SQL,
    "arrivals_by_state_month": reports.ARRIVALS_BY_STATE_MONTH_SQL,
    "departure_match_rate": reports.DEPARTURE_MATCH_RATE_SQL,
    "age_gender_pyramid": reports.AGE_GENDER_PYRAMID_SQL,
    "arrivals_cube_visa_gender": reports.ARRIVALS_CUBE_VISA_GENDER_SQL,
    "arrivals_pivot_port_month": reports.ARRIVALS_PIVOT_PORT_MONTH_SQL,
    "residence_differs_from_birth": reports.RESIDENCE_DIFFERS_FROM_BIRTH_SQL,
    "top_ports_per_month": reports.TOP_PORTS_PER_MONTH_SQL,
    "port_month_over_month": reports.PORT_MONTH_OVER_MONTH_SQL,
    "rolling_daily_arrivals_port": reports.ROLLING_DAILY_ARRIVALS_PORT_SQL,
    "daily_arrival_anomalies": reports.DAILY_ARRIVAL_ANOMALIES_SQL,
    "airline_share_by_port": reports.AIRLINE_SHARE_BY_PORT_SQL,
    "stay_length_by_visa": reports.STAY_LENGTH_BY_VISA_SQL,
    "airport_counts_by_state_type": places.AIRPORT_COUNTS_BY_STATE_TYPE_SQL,
    "airport_coordinate_issues": places.AIRPORT_COORDINATE_ISSUES_SQL,
    "duplicate_iata_codes": places.DUPLICATE_IATA_CODES_SQL,
    "ambiguous_city_matches": places.AMBIGUOUS_CITY_MATCHES_SQL,
    "demographics_conflicts": places.DEMOGRAPHICS_CONFLICTS_SQL,
    "city_race_breakdown": places.CITY_RACE_BREAKDOWN_SQL,
    "state_demographics_summary": places.STATE_DEMOGRAPHICS_SUMMARY_SQL,
    "port_airport_crosswalk": places.PORT_AIRPORT_CROSSWALK_SQL,
    "city_name_variants": places.CITY_NAME_VARIANTS_SQL,
    "ingest_arrival_files": arrivals.INGEST_ARRIVAL_FILES_SQL,
    "dedupe_arrival_records": arrivals.DEDUPE_ARRIVAL_RECORDS_SQL,
    "latest_arrival_version": arrivals.LATEST_ARRIVAL_VERSION_SQL,
    "overstay_candidates": quality.OVERSTAY_CANDIDATES_SQL,
    "validate_arrival_records": quality.VALIDATE_ARRIVAL_RECORDS_SQL,
    "quarantine_arrival_records": quality.QUARANTINE_ARRIVAL_RECORDS_SQL,
    "unknown_code_report": quality.UNKNOWN_CODE_REPORT_SQL,
    "unmatched_arrivals_reasons": quality.UNMATCHED_ARRIVALS_REASONS_SQL,
    "file_month_reconciliation": quality.FILE_MONTH_RECONCILIATION_SQL,
    "late_arrival_rows": quality.LATE_ARRIVAL_ROWS_SQL,
    "profile_arrival_nulls": quality.PROFILE_ARRIVAL_NULLS_SQL,
    "load_code_lists": loads.LOAD_CODE_LISTS_SQL,
    "load_dimensions": loads.LOAD_DIMENSIONS_SQL,
    "load_month_immigration": loads.LOAD_MONTH_IMMIGRATION_SQL,
    "load_month_fact": loads.LOAD_MONTH_FACT_SQL,
    "load_month": loads.LOAD_MONTH_SQL,
    "backfill_year": loads.BACKFILL_YEAR_SQL,
    "incremental_file_load": incremental.INCREMENTAL_FILE_LOAD_SQL,
    "scan_parquet": jobs.SCAN_PARQUET_SQL,
    "filter_air_arrivals": jobs.FILTER_AIR_ARRIVALS_SQL,
    "filter_open_airports": jobs.FILTER_OPEN_AIRPORTS_SQL,
    "cast_int": jobs.CAST_INT_SQL,
    "cast_double": jobs.CAST_DOUBLE_SQL,
    "sas_date": jobs.SAS_DATE_SQL,
    "split_coordinates": jobs.SPLIT_COORDINATES_SQL,
    "region_state": jobs.REGION_STATE_SQL,
    "clean_label": jobs.CLEAN_LABEL_SQL,
    "split_code_label": labels.SPLIT_CODE_LABEL_SQL,
    "split_place_state": labels.DIM_AIRPORT_SQL,
    "month_token": jobs.MONTH_TOKEN_SQL,
    "join_airport": jobs.JOIN_AIRPORT_SQL,
    "count_rows": jobs.COUNT_ROWS_SQL,
    "project_exclude": jobs.PROJECT_EXCLUDE_SQL,
    "drop_columns": jobs.DROP_COLUMNS_SQL,
    "rename_columns": jobs.RENAME_COLUMNS_SQL,
    "derive_columns": jobs.DERIVE_COLUMNS_SQL,
    "arrivals_by_airline_month": reports.ARRIVALS_BY_AIRLINE_MONTH_SQL,
    "overstay_rate_by_country": reports.OVERSTAY_RATE_BY_COUNTRY_SQL,
    "refresh_and_load_month": loads.REFRESH_AND_LOAD_MONTH_SQL,
    "visitors_present_by_state_day": stays.VISITORS_PRESENT_BY_STATE_DAY_SQL,
    "stay_survival_curve": stays.STAY_SURVIVAL_CURVE_SQL,
    "nearest_demographics_city": nearest.NEAREST_DEMOGRAPHICS_CITY_SQL,
    "arrival_version_history": history.ARRIVAL_VERSION_HISTORY_SQL,
    "monthly_value_drift": history.MONTHLY_VALUE_DRIFT_SQL,
    "city_origin_affinity": drivers.CITY_ORIGIN_AFFINITY_SQL,
    "arrivals_by_residence_region": drivers.ARRIVALS_BY_RESIDENCE_REGION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name])


@pytest.mark.parametrize("name", ["immigration", "imm_city_demographics", "top_arrival_cities", "validate_arrival_records"])
def test_job_matches_sql_smallest_scale(spark, sf0001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), duck(sf0001), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same checks on the small tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])
