"""Airport and city-demographics tables, and the checks that explain how they join.

These tables are small next to the arrivals; each transform is a scan with a projection, or
one aggregation, and the checks compare the two lists by city name and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import coordinate, normalize_name, region_state
from landfall.operators.joins import join_small
from landfall.schemas import CITIES_DEMOGRAPHICS_COLUMNS, CITY_METRIC_COLUMNS


def open_us_airports(airports: DataFrame, country: str = "US") -> DataFrame:
    """Airfields of `country` that are not closed (a NULL type counts as closed) and carry an
    IATA code."""
    return airports.where(
        (F.col("iso_country") == country)
        & F.col("type").isNotNull()
        & (F.col("type") != "closed")
        & F.col("iata_code").isNotNull()
    )


def airport_detail(airports: DataFrame, country: str = "US", coordinate_order: str = "as_listed") -> DataFrame:
    """Open airports with their state and coordinates split out.

    By default the first coordinate is named latitude and the second longitude, in the
    list's own order (which gives longitude first); `coordinate_order="lon_lat"` reads the
    pair as longitude, latitude. Columns other than the known ones pass through.
    """
    if coordinate_order not in ("as_listed", "lon_lat"):
        raise ValueError(f"coordinate_order must be 'as_listed' or 'lon_lat', not {coordinate_order!r}")
    lat_index, lon_index = (1, 0) if coordinate_order == "lon_lat" else (0, 1)
    known = {"ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
             "municipality", "gps_code", "iata_code", "local_code", "coordinates"}
    extra = [c for c in airports.columns if c not in known]
    return open_us_airports(airports, country).select(
        F.col("ident").alias("airport_id"),
        F.col("type"),
        F.col("name"),
        *([F.col("elevation_ft")] if "elevation_ft" in airports.columns else []),
        *[F.col(c) for c in extra],
        F.col("iso_country").alias("country"),
        F.col("municipality").alias("city"),
        F.col("iata_code").alias("airport_code"),
        coordinate("coordinates", lat_index).alias("latitude"),
        coordinate("coordinates", lon_index).alias("longitude"),
        region_state("iso_region").alias("state_code"),
    )


def cities_demographics(demographics: DataFrame) -> DataFrame:
    """One row per distinct city record: the per-race rows collapse once race and count go.

    A city whose race rows disagree on a metric keeps one row per version.
    """
    return (
        demographics.drop("race", "count")
        .withColumnRenamed("number_of_veterans", "veteran_count")
        .select(*CITIES_DEMOGRAPHICS_COLUMNS)
        .distinct()
    )


def airport_counts_by_state_type(airports: DataFrame, country: str = "US") -> DataFrame:
    """Airfields per state and type, closed ones included, and how many carry an IATA code."""
    return (
        airports.where(F.col("iso_country") == country)
        .groupBy(region_state("iso_region").alias("state_code"), F.col("type"))
        .agg(F.count(F.lit(1)).alias("airfields"), F.count("iata_code").alias("with_iata"))
    )


def airport_coordinate_issues(airports: DataFrame) -> DataFrame:
    """Airfields whose coordinates or region cannot be read, with the problems found."""
    parts = F.split(F.col("coordinates"), ",")
    problems = F.array(
        F.when(~F.col("coordinates").contains(","), F.lit("one_part")),
        F.when(F.exists(parts, lambda p: F.trim(p).try_cast("double").isNull()), F.lit("bad_number")),
        F.when(region_state("iso_region").isNull(), F.lit("no_region_state")),
    )
    return (
        airports.select("ident", "coordinates", "iso_region", F.array_sort(F.array_compact(problems)).alias("problems"))
        .where(F.size("problems") > 0)
    )


def duplicate_iata_codes(detail: DataFrame) -> DataFrame:
    """IATA codes held by two or more open airports, each of which multiplies fact rows."""
    return (
        detail.groupBy("airport_code")
        .agg(F.count(F.lit(1)).alias("airport_count"), F.array_sort(F.collect_list("airport_id")).alias("airport_ids"))
        .where(F.col("airport_count") >= 2)
    )


def ambiguous_city_matches(detail: DataFrame, cities: DataFrame) -> DataFrame:
    """Airport cities equal to the city of two or more demographics rows."""
    per_city = cities.groupBy("city").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.array_sort(F.collect_set("state_code")).alias("states"),
    ).where(F.col("match_count") >= 2)
    airport_cities = detail.select("city").where(F.col("city").isNotNull()).distinct()
    return per_city.join(airport_cities, "city", "left_semi").select("city", "match_count", "states")


def demographics_conflicts(demographics: DataFrame) -> DataFrame:
    """Cities whose race rows disagree on a city-level metric, NULL counting as a value.

    versions counts the distinct combinations of the metrics; columns names those that vary.
    """
    aggs = [F.count_distinct(F.struct(*[F.col(c) for c in CITY_METRIC_COLUMNS])).alias("versions")]
    for c in CITY_METRIC_COLUMNS:
        aggs.append(
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"_n_{c}")
        )
    grouped = demographics.groupBy("city", "state").agg(*aggs)
    varying = F.array_compact(F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in CITY_METRIC_COLUMNS]))
    return grouped.where(F.col("versions") > 1).select("city", "state", "versions", F.array_sort(varying).alias("columns"))


def city_race_breakdown(demographics: DataFrame) -> DataFrame:
    """Persons per race group of each city, one column per group, summed over distinct rows
    (an exact repeat of a row counts once); NULL when the city has no row of that group."""
    races = {
        "White": "white",
        "Hispanic or Latino": "hispanic_or_latino",
        "Black or African-American": "black_or_african_american",
        "Asian": "asian",
        "American Indian and Alaska Native": "american_indian_alaska_native",
    }
    rows = demographics.distinct()
    aggs = [F.max("total_population").alias("total_population")]
    aggs += [F.sum(F.when(F.col("race") == race, F.col("count"))).cast("int").alias(name) for race, name in races.items()]
    return rows.groupBy("city", "state").agg(*aggs)


def state_demographics_summary(cities: DataFrame) -> DataFrame:
    """Population totals per state; a city with conflicting versions counts once."""
    per_city = cities.groupBy("city", "state_code").agg(
        F.max("total_population").alias("tp"), F.max("foreign_born").alias("fb")
    )
    both = F.col("tp").isNotNull() & F.col("fb").isNotNull()
    return per_city.groupBy("state_code").agg(
        F.count_distinct("city").alias("cities"),
        F.sum("tp").cast("bigint").alias("total_population"),
        F.sum("fb").cast("bigint").alias("foreign_born"),
        (F.sum(F.when(both, F.col("fb"))) / F.sum(F.when(both, F.col("tp")))).alias("foreign_share"),
    )


def port_airport_crosswalk(ports: DataFrame, detail: DataFrame) -> DataFrame:
    """Port-of-entry codes related to airports by place name and state.

    Port codes and IATA codes are different code systems, so the match is on the normalized
    place name and the state. The port list is fixed and small, so it is broadcast.
    """
    p = ports.where(F.col("state_code").isNotNull()).select(
        F.col("airport_code").alias("port_code"), F.col("state_code"), normalize_name("airport_name").alias("_name")
    )
    a = detail.select("airport_id", F.col("airport_code").alias("iata_code"), "state_code", normalize_name("city").alias("_name"))
    return join_small(a, p, ["state_code", "_name"], "inner").select(
        "port_code", "airport_id", "iata_code", (F.col("port_code") == F.col("iata_code")).alias("same_code")
    )


def city_name_variants(detail: DataFrame, cities: DataFrame) -> DataFrame:
    """Airport and demographics city names that match only once case and spacing are ignored."""
    a = detail.select("airport_id", F.col("city").alias("airport_city"), "state_code", normalize_name("city").alias("_name"))
    c = cities.select(F.col("city").alias("demographics_city"), "state_code", normalize_name("city").alias("_name"))
    return (
        a.join(c, ["state_code", "_name"], "inner")
        .where(F.col("airport_city") != F.col("demographics_city"))
        .select("airport_id", "airport_city", "demographics_city", "state_code")
    )


AIRPORT_DETAIL_SQL = """
SELECT ident AS airport_id, type, name, elevation_ft, iso_country AS country, municipality AS city,
       iata_code AS airport_code,
       TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE) AS latitude,
       TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE) AS longitude,
       string_split(iso_region, '-')[2] AS state_code
FROM airport_codes
WHERE iso_country = 'US' AND type IS NOT NULL AND type <> 'closed' AND iata_code IS NOT NULL
"""

CITIES_DEMOGRAPHICS_SQL = """
SELECT DISTINCT city, state, median_age, male_population, female_population, total_population,
       number_of_veterans AS veteran_count, foreign_born, average_household_size, state_code
FROM city_demographics
"""

AIRPORT_COUNTS_BY_STATE_TYPE_SQL = """
SELECT string_split(iso_region, '-')[2] AS state_code, type, count(*) AS airfields,
       count(iata_code) AS with_iata
FROM airport_codes WHERE iso_country = 'US' GROUP BY ALL
"""

AIRPORT_COORDINATE_ISSUES_SQL = """
WITH p AS (
  SELECT ident, coordinates, iso_region, list_sort(list_filter([
    CASE WHEN NOT contains(coordinates, ',') THEN 'one_part' END,
    CASE WHEN len(list_filter(string_split(coordinates, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE) IS NULL)) > 0
         THEN 'bad_number' END,
    CASE WHEN string_split(iso_region, '-')[2] IS NULL THEN 'no_region_state' END], lambda x: x IS NOT NULL)) AS problems
  FROM airport_codes)
SELECT * FROM p WHERE len(problems) > 0
"""

DUPLICATE_IATA_CODES_SQL = f"""
SELECT airport_code, count(*) AS airport_count, list_sort(list(airport_id)) AS airport_ids
FROM ({AIRPORT_DETAIL_SQL}) GROUP BY airport_code HAVING count(*) >= 2
"""

AMBIGUOUS_CITY_MATCHES_SQL = f"""
SELECT c.city, count(*) AS match_count,
       list_sort(list(DISTINCT c.state_code) FILTER (WHERE c.state_code IS NOT NULL)) AS states
FROM ({CITIES_DEMOGRAPHICS_SQL}) c
WHERE c.city IN (SELECT city FROM ({AIRPORT_DETAIL_SQL}) WHERE city IS NOT NULL)
GROUP BY c.city HAVING count(*) >= 2
"""

DEMOGRAPHICS_CONFLICTS_SQL = """
WITH g AS (
  SELECT city, state,
    count(DISTINCT (median_age, male_population, female_population, total_population,
                    number_of_veterans, foreign_born, average_household_size, state_code)) AS versions,
    count(DISTINCT median_age) + max(CASE WHEN median_age IS NULL THEN 1 ELSE 0 END) AS n1,
    count(DISTINCT male_population) + max(CASE WHEN male_population IS NULL THEN 1 ELSE 0 END) AS n2,
    count(DISTINCT female_population) + max(CASE WHEN female_population IS NULL THEN 1 ELSE 0 END) AS n3,
    count(DISTINCT total_population) + max(CASE WHEN total_population IS NULL THEN 1 ELSE 0 END) AS n4,
    count(DISTINCT number_of_veterans) + max(CASE WHEN number_of_veterans IS NULL THEN 1 ELSE 0 END) AS n5,
    count(DISTINCT foreign_born) + max(CASE WHEN foreign_born IS NULL THEN 1 ELSE 0 END) AS n6,
    count(DISTINCT average_household_size) + max(CASE WHEN average_household_size IS NULL THEN 1 ELSE 0 END) AS n7,
    count(DISTINCT state_code) + max(CASE WHEN state_code IS NULL THEN 1 ELSE 0 END) AS n8
  FROM city_demographics GROUP BY city, state)
SELECT city, state, versions, list_sort(list_filter([
  CASE WHEN n1 > 1 THEN 'median_age' END, CASE WHEN n2 > 1 THEN 'male_population' END,
  CASE WHEN n3 > 1 THEN 'female_population' END, CASE WHEN n4 > 1 THEN 'total_population' END,
  CASE WHEN n5 > 1 THEN 'number_of_veterans' END, CASE WHEN n6 > 1 THEN 'foreign_born' END,
  CASE WHEN n7 > 1 THEN 'average_household_size' END, CASE WHEN n8 > 1 THEN 'state_code' END],
  lambda x: x IS NOT NULL)) AS columns
FROM g WHERE versions > 1
"""

CITY_RACE_BREAKDOWN_SQL = """
WITH d AS (SELECT DISTINCT * FROM city_demographics)
SELECT city, state, max(total_population) AS total_population,
  CAST(sum(CASE WHEN race = 'White' THEN count END) AS INTEGER) AS white,
  CAST(sum(CASE WHEN race = 'Hispanic or Latino' THEN count END) AS INTEGER) AS hispanic_or_latino,
  CAST(sum(CASE WHEN race = 'Black or African-American' THEN count END) AS INTEGER) AS black_or_african_american,
  CAST(sum(CASE WHEN race = 'Asian' THEN count END) AS INTEGER) AS asian,
  CAST(sum(CASE WHEN race = 'American Indian and Alaska Native' THEN count END) AS INTEGER)
    AS american_indian_alaska_native
FROM d GROUP BY city, state
"""

STATE_DEMOGRAPHICS_SUMMARY_SQL = f"""
WITH c AS (SELECT city, state_code, max(total_population) AS tp, max(foreign_born) AS fb
           FROM ({CITIES_DEMOGRAPHICS_SQL}) GROUP BY city, state_code)
SELECT state_code, count(DISTINCT city) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
       CAST(sum(fb) AS BIGINT) AS foreign_born,
       sum(fb) FILTER (WHERE tp IS NOT NULL AND fb IS NOT NULL)
         / sum(tp) FILTER (WHERE tp IS NOT NULL AND fb IS NOT NULL) AS foreign_share
FROM c GROUP BY state_code
"""

_NORM = "lower(regexp_replace(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g'))"


def _norm(c: str) -> str:
    return _NORM.format(c=c)


def port_crosswalk_sql(dim_airport_sql: str) -> str:
    return f"""
SELECT p.airport_code AS port_code, a.airport_id, a.airport_code AS iata_code,
       p.airport_code = a.airport_code AS same_code
FROM ({dim_airport_sql}) p JOIN ({AIRPORT_DETAIL_SQL}) a
  ON p.state_code = a.state_code AND {_norm('p.airport_name')} = {_norm('a.city')}
"""


CITY_NAME_VARIANTS_SQL = f"""
SELECT a.airport_id, a.city AS airport_city, c.city AS demographics_city, a.state_code
FROM ({AIRPORT_DETAIL_SQL}) a JOIN ({CITIES_DEMOGRAPHICS_SQL}) c
  ON a.state_code = c.state_code AND {_norm('a.city')} = {_norm('c.city')}
WHERE a.city <> c.city
"""


def _crosswalk_sql() -> str:
    from landfall.operators.labels import DIM_AIRPORT_SQL

    return port_crosswalk_sql(DIM_AIRPORT_SQL)


PORT_AIRPORT_CROSSWALK_SQL = _crosswalk_sql()
