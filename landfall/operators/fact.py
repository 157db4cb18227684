"""The fact table relating air arrivals to their landing airport and city demographics.

Two equi-joins: arrivals to airports on (state_code, airport_code), then to the city list on
the airport's city (and optionally the arrival's state). Both dimension sides are joined
with `join_small`: broadcast behind a row-count check, else a salted shuffle join, because
one port of entry carries about a tenth of all arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.operators.arrivals import IMMIGRATION_SQL
from landfall.operators.joins import all_small, join_small
from landfall.operators.places import AIRPORT_DETAIL_SQL, CITIES_DEMOGRAPHICS_SQL
from landfall.schemas import FACT_COLUMNS


def join_airport(arrivals: DataFrame, detail: DataFrame, known_small: bool | None = None) -> DataFrame:
    """Arrivals with the city and name of every airport of the same state and code.

    The match is exact and case-sensitive; arrivals with no such airport drop out, so the
    result is a subset of the arrivals, and an IATA code held twice doubles its rows.
    """
    airports = detail.select("state_code", "airport_code", "city", F.col("name").alias("airport_name"))
    return join_small(arrivals, airports, ["state_code", "airport_code"], "inner", known_small=known_small)


def join_city(
    with_airport: DataFrame, cities: DataFrame, match_state: bool = False, known_small: bool | None = None
) -> DataFrame:
    """Add the demographics of every city of the same name (and state, if `match_state`)."""
    metrics = cities.select(
        F.col("city"),
        F.col("state_code").alias("_city_state"),
        F.col("median_age").alias("city_median_age"),
        F.col("male_population").alias("city_male_population"),
        F.col("female_population").alias("city_female_population"),
        F.col("total_population").alias("city_total_population"),
        F.col("veteran_count").alias("city_veteran_count"),
        F.col("foreign_born").alias("city_foreign_born_count"),
    )
    if match_state:
        metrics = metrics.withColumnRenamed("_city_state", "state_code")
        return join_small(with_airport, metrics, ["city", "state_code"], "inner", known_small=known_small)
    return join_small(with_airport, metrics, ["city"], "inner", known_small=known_small).drop("_city_state")


def imm_city_demographics(
    arrivals: DataFrame, detail: DataFrame, cities: DataFrame, match_state: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The 19-column fact: one row per arrival, matching airport and matching city.

    With the default, a city name found in two states matches both, so an arrival can count
    twice; `match_state=True` also requires the city to lie in the arrival's state.
    """
    needed = ["cicid", "month", "year", "birth_country", "arrival_date", "departure_date",
              "birth_year", "gender", "state_code", "airport_code", "visa_code", *keep]
    detail_small, cities_small = all_small([detail, cities])
    joined = join_city(join_airport(arrivals.select(*needed), detail, detail_small), cities, match_state, cities_small)
    return joined.select(*FACT_COLUMNS, *keep)


def competition_rank(df: DataFrame, value: str, partition: tuple[str, ...] = ()) -> DataFrame:
    """Add `rank`: 1 plus the number of rows of the partition with a larger `value`.

    The window orders the rows of a partition in one task, so `df` is to be an aggregate whose
    size the data does not drive, such as one row per city or port.
    """
    return df.withColumn("rank", F.rank().over(W.partitionBy(*partition).orderBy(F.col(value).desc())))


def top_arrival_cities(fact: DataFrame) -> DataFrame:
    """Cities ranked by air arrivals, with population, foreign-born residents and arrivals per
    thousand residents. All cities are kept; ties share a rank."""
    per_city = fact.groupBy("city", "state_code").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.max("city_total_population").alias("total_population"),
        F.max("city_foreign_born_count").alias("foreign_born"),
    )
    per_city = per_city.withColumn(
        "arrivals_per_1000",
        F.when(F.col("total_population") > 0, F.col("arrivals") * 1000.0 / F.col("total_population")),
    )
    return competition_rank(per_city, "arrivals").select(
        "city", "state_code", "arrivals", "total_population", "foreign_born", "arrivals_per_1000", "rank"
    )


def foreign_born_share_correlation(ranked_cities: DataFrame) -> DataFrame:
    """Pearson correlation, across cities, of foreign-born share and arrivals per resident."""
    rows = ranked_cities.where((F.col("total_population") > 0) & F.col("foreign_born").isNotNull()).select(
        (F.col("foreign_born") / F.col("total_population")).alias("x"), F.col("arrivals_per_1000").alias("y")
    )
    agg = rows.agg(
        F.count(F.lit(1)).alias("cities"),
        F.corr("x", "y").alias("c"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    return agg.select(
        "cities",
        F.when((F.col("cities") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c")).alias("correlation"),
    )


def fact_sql(same_state: bool, imm_sql: str = IMMIGRATION_SQL) -> str:
    state = " AND i.state_code = c.state_code" if same_state else ""
    return f"""
SELECT i.cicid, i.month, i.year, i.birth_country, i.arrival_date, i.departure_date, i.birth_year,
       i.gender, a.city, c.median_age AS city_median_age, c.male_population AS city_male_population,
       c.female_population AS city_female_population, c.total_population AS city_total_population,
       c.veteran_count AS city_veteran_count, c.foreign_born AS city_foreign_born_count,
       a.name AS airport_name, i.state_code, i.airport_code, i.visa_code
FROM ({imm_sql}) i
JOIN ({AIRPORT_DETAIL_SQL}) a ON i.state_code = a.state_code AND i.airport_code = a.airport_code
JOIN ({CITIES_DEMOGRAPHICS_SQL}) c ON a.city = c.city{state}
"""


IMM_CITY_DEMOGRAPHICS_SQL = fact_sql(False)
IMM_CITY_DEMOGRAPHICS_SAME_STATE_SQL = fact_sql(True)

TOP_ARRIVAL_CITIES_SQL = f"""
WITH g AS (
  SELECT city, state_code, count(*) AS arrivals, max(city_total_population) AS total_population,
         max(city_foreign_born_count) AS foreign_born
  FROM ({IMM_CITY_DEMOGRAPHICS_SAME_STATE_SQL}) GROUP BY city, state_code)
SELECT city, state_code, arrivals, total_population, foreign_born,
       CASE WHEN total_population > 0 THEN arrivals * 1000.0 / total_population END AS arrivals_per_1000,
       CAST(rank() OVER (ORDER BY arrivals DESC) AS INTEGER) AS rank
FROM g
"""

FOREIGN_BORN_SHARE_CORRELATION_SQL = f"""
WITH r AS (SELECT foreign_born / total_population AS x, arrivals_per_1000 AS y
           FROM ({TOP_ARRIVAL_CITIES_SQL}) WHERE total_population > 0 AND foreign_born IS NOT NULL)
SELECT count(*) AS cities,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM r
"""
