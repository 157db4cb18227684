"""Spark jobs for traveller arrival data: typed arrivals, airports, city demographics, code
lists, the arrival fact table, monthly loads with gates, streams, reports and models."""
