"""What draws travellers to cities: a regression on city figures, and the countries that favour a city."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.arrivals import IMMIGRATION_SQL
from landfall.operators.fact import IMM_CITY_DEMOGRAPHICS_SAME_STATE_SQL

TERMS = ["log_population", "median_age", "foreign_born_share", "veteran_share"]
#: The predictors count as dependent when one is explained by the others but for this share.
DEPENDENT = 1e-10
REGRESSION_SCHEMA = "term string, coefficient double, std_error double, cities bigint, r_squared double"


def _least_squares(n: int, means: np.ndarray, spread: np.ndarray) -> tuple[list, list, float | None]:
    """Coefficients (intercept first), their standard errors and R squared, or Nones.

    `means` and `spread` are the means and covariances of the predictors and, last, the outcome.
    """
    k = len(means) - 1
    scale = np.sqrt(np.diag(spread)[:k])
    if n <= k + 1 or not scale.all() or np.linalg.eigvalsh(spread[:k, :k] / np.outer(scale, scale))[0] < DEPENDENT:
        return [None] * (k + 1), [None] * (k + 1), None
    inverse = np.linalg.inv(spread[:k, :k] / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ spread[:k, k]
    residual = max(spread[k, k] - slopes @ spread[:k, k], 0.0)
    variance = residual / (n - k - 1)
    errors = np.sqrt(variance * np.append(1 + means[:k] @ inverse @ means[:k], np.diag(inverse)))
    fit = float(1 - residual / spread[k, k]) if spread[k, k] > 0 else None
    return [float(means[k] - slopes @ means[:k]), *slopes.tolist()], errors.tolist(), fit


def city_arrival_drivers(fact: DataFrame) -> DataFrame:
    """How a city's population, age, foreign-born and veteran shares relate to its air arrivals.

    Ordinary least squares of the logarithm of arrivals over the cities that have all figures. Spark
    reduces the cities to one row of means and covariances, from which the fit is exact. With too few
    cities, or predictors that depend on each other, the coefficients are NULL.
    """
    cities = fact.groupBy("city", "state_code").agg(
        F.count("*").alias("arrivals"),
        F.max("city_total_population").alias("population"),
        F.max("city_median_age").alias("median_age"),
        F.max("city_foreign_born_count").alias("foreign_born"),
        F.max("city_veteran_count").alias("veterans"),
    )
    figures = cities.dropna(subset=["median_age", "foreign_born", "veterans"]).where("population > 0").select(
        F.log("population").alias("log_population"),
        "median_age",
        (F.col("foreign_born") / F.col("population")).alias("foreign_born_share"),
        (F.col("veterans") / F.col("population")).alias("veteran_share"),
        F.log("arrivals").alias("outcome"),
    )
    names = [*TERMS, "outcome"]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    row = figures.agg(F.count("*"), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    n, spread = row[0], np.zeros((len(names), len(names)))
    means = np.array([x or 0.0 for x in row[1 : 1 + len(names)]])
    for (i, j), value in zip(pairs, row[1 + len(names) :]):
        spread[i, j] = spread[j, i] = value or 0.0
    coefficients, errors, fit = _least_squares(n, means, spread)
    rows = [(term, c, e, n, fit) for term, c, e in zip(["intercept", *TERMS], coefficients, errors)]
    return fact.sparkSession.createDataFrame(rows, REGRESSION_SCHEMA)


def city_origin_affinity(fact: DataFrame) -> DataFrame:
    """Which countries' travellers land in which cities more often than chance would have it.

    Per city and country of birth: the arrivals, those expected if the two were unrelated, their ratio,
    and the adjusted standardised residual (NULL where a city or country holds all arrivals). Totals come
    from the pairs' counts, and no row of the fact is read twice.
    """
    pairs = fact.where("birth_country is not null").groupBy("city", "state_code", "birth_country").agg(F.count("*").alias("arrivals"))
    by_city = pairs.groupBy("city", "state_code").agg(F.sum("arrivals").alias("c"))
    by_country = pairs.groupBy("birth_country").agg(F.sum("arrivals").alias("b"))
    total = pairs.agg(F.sum("arrivals").alias("n"))
    same_city = pairs["city"].eqNullSafe(by_city["city"]) & pairs["state_code"].eqNullSafe(by_city["state_code"])
    counts = pairs.join(by_city, same_city).drop(by_city["city"], by_city["state_code"]).join(by_country, "birth_country")
    counts = counts.withColumn("n", F.lit(total.first()[0]).cast("bigint"))
    expected, arrivals = F.col("c") * F.col("b") / F.col("n"), F.col("arrivals")
    free = (1 - F.col("c") / F.col("n")) * (1 - F.col("b") / F.col("n"))
    residual = F.when((F.col("c") < F.col("n")) & (F.col("b") < F.col("n")), (arrivals - expected) / F.sqrt(expected * free))
    return counts.select(
        "city", "state_code", "birth_country", "arrivals", expected.alias("expected"), (arrivals / expected).alias("ratio"), residual.alias("residual")
    )


def arrivals_by_residence_region(imm: DataFrame) -> DataFrame:
    """Air arrivals per file month and region of residence: the first digit of a three-digit country code.

    Other codes have no region: NULL, a group of its own.
    """
    region = F.when(F.col("residence_country").between(100, 999), F.expr("residence_country div 100")).cast("int")
    return imm.groupBy("year", "month", region.alias("region")).agg(F.count("*").alias("arrivals"))


# Reference SQL over the raw tables.
CITY_ORIGIN_AFFINITY_SQL = f"""
WITH p AS (
  SELECT city, state_code, birth_country, count(*) AS arrivals FROM ({IMM_CITY_DEMOGRAPHICS_SAME_STATE_SQL})
  WHERE birth_country IS NOT NULL GROUP BY ALL),
t AS (
  SELECT *, sum(arrivals) OVER (PARTITION BY city, state_code) AS c, sum(arrivals) OVER (PARTITION BY birth_country) AS b,
         sum(arrivals) OVER () AS n FROM p)
SELECT city, state_code, birth_country, arrivals, c * b / n AS expected, arrivals / (c * b / n) AS ratio,
       CASE WHEN c < n AND b < n THEN (arrivals - c * b / n) / sqrt(c * b / n * (1 - c / n) * (1 - b / n)) END AS residual
FROM t
"""

ARRIVALS_BY_RESIDENCE_REGION_SQL = f"""
SELECT year, month, CASE WHEN residence_country BETWEEN 100 AND 999 THEN residence_country // 100 END AS region, count(*) AS arrivals
FROM ({IMMIGRATION_SQL}) GROUP BY ALL
"""
