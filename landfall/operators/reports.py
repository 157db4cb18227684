"""Reports over the immigration table: counts per month, port, country, state, visa and more.

Each report is one hash aggregation (partial aggregation per task, then a shuffle of the
partial counts only), so the hot port of entry costs one row per task rather than a tenth of
the table in one task. Windows run only over already-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.functions.columns import month_index, stay_days
from landfall.operators.fact import competition_rank
from landfall.operators.joins import join_small



def _rows() -> F.Column:
    return F.count(F.lit(1))


def arrivals_by_port_month(imm: DataFrame) -> DataFrame:
    return imm.groupBy("year", "month", "airport_code").agg(_rows().alias("arrivals"))


def _code_names(dim: DataFrame, code_col: str, name_col: str, out_name: str) -> DataFrame:
    """One label per code, read as an integer; unreadable codes drop out. Of several labels for
    a code, the first in order is taken, so that labels never multiply report rows."""
    names = dim.select(F.col(code_col).try_cast("int").alias("_code"), F.col(name_col).alias(out_name))
    return names.where(F.col("_code").isNotNull()).groupBy("_code").agg(F.min(out_name).alias(out_name))


def _label(counts: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Left-join labels onto aggregated counts (so at most one row per group is joined)."""
    return join_small(counts, names.withColumnRenamed("_code", key), [key], "left")


def arrivals_by_country_month(imm: DataFrame, country: DataFrame) -> DataFrame:
    counts = imm.groupBy("year", "month", "birth_country").agg(_rows().alias("arrivals"))
    names = _code_names(country, "country_code", "country_name", "country_name")
    return _label(counts, names, "birth_country").select("year", "month", "birth_country", "country_name", "arrivals")


def arrivals_by_visa_month(imm: DataFrame, visa: DataFrame) -> DataFrame:
    counts = imm.groupBy("year", "month", "visa_code", "visatype").agg(_rows().alias("arrivals"))
    names = _code_names(visa, "visa_code", "visa_name", "visa_name")
    return _label(counts, names, "visa_code").select("year", "month", "visa_code", "visatype", "visa_name", "arrivals")


def arrivals_by_state_month(imm: DataFrame, state: DataFrame) -> DataFrame:
    counts = imm.groupBy("year", "month", "state_code").agg(_rows().alias("arrivals"))
    names = state.groupBy("state_code").agg(F.min("state_name").alias("state_name"))
    return join_small(counts, names, ["state_code"], "left").select(
        "year", "month", "state_code", "state_name", "arrivals"
    )


def departure_match_rate(imm: DataFrame) -> DataFrame:
    return (
        imm.groupBy("airport_code", "year", "month")
        .agg(_rows().alias("arrivals"), F.count(F.when(F.col("matflag") == "M", 1)).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("arrivals"))
    )


def age_gender_pyramid(imm: DataFrame) -> DataFrame:
    age = F.col("year") - F.col("birth_year")
    band = F.when(age.between(0, 120), F.floor(age / 10) * 10).cast("int")
    return imm.groupBy("year", "month", band.alias("age_band"), "gender").agg(_rows().alias("arrivals"))


def arrivals_cube_visa_gender(imm: DataFrame, year: int = 2016) -> DataFrame:
    """Counts over every subset of (visa_code, gender, month); `level` marks rolled-up columns
    with bits 4, 2 and 1, so a subtotal's NULL is told from a NULL value."""
    return (
        imm.where(F.col("year") == year)
        .cube("visa_code", "gender", "month")
        .agg(F.grouping_id("visa_code", "gender", "month").cast("int").alias("level"), _rows().alias("arrivals"))
        .select("visa_code", "gender", "month", "level", "arrivals")
    )


def arrivals_pivot_port_month(imm: DataFrame, year: int = 2016) -> DataFrame:
    """One row per port with a column per month; listing the months keeps the pivot to one pass."""
    months = list(range(1, 13))
    piv = (
        imm.where((F.col("year") == year) & F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .pivot("month", months)
        .agg(_rows())
    )
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months]
    out = piv.select("airport_code", *cols)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in months), F.lit(0)).cast("bigint"))


def residence_differs_from_birth(imm: DataFrame) -> DataFrame:
    differs = F.col("residence_country").isNotNull() & (
        F.col("birth_country").isNull() | (F.col("residence_country") != F.col("birth_country"))
    )
    return (
        imm.groupBy("birth_country")
        .agg(_rows().alias("arrivals"), F.count(F.when(differs, 1)).alias("differing"))
        .withColumn("differing_share", F.col("differing") / F.col("arrivals"))
    )


def top_ports_per_month(imm: DataFrame, top: int = 10) -> DataFrame:
    """The busiest ports of each month, ties included, ranked without sorting all ports."""
    counts = imm.where(F.col("airport_code").isNotNull()).groupBy("year", "month", "airport_code").agg(
        _rows().alias("arrivals")
    )
    ranked = competition_rank(counts, "arrivals", ("year", "month"))
    return ranked.where(F.col("rank") <= top).select("year", "month", "airport_code", "arrivals", "rank")


def port_month_over_month(imm: DataFrame) -> DataFrame:
    """Each port's monthly arrivals with those of the calendar month before.

    Arrivals are aggregated once; the windows see only the counts, one per port and month.
    """
    counts = (
        imm.groupBy("airport_code", "year", "month")
        .agg(_rows().alias("arrivals"))
        .withColumn("_mi", month_index("year", "month"))
        .withColumn("_first", F.min("_mi").over(W.partitionBy(F.lit(0))))
        .where(F.col("airport_code").isNotNull())
    )
    month_before = W.partitionBy("airport_code").orderBy("_mi").rangeBetween(-1, -1)
    prev_arrivals = F.when(F.col("_mi") > F.col("_first"), F.coalesce(F.sum("arrivals").over(month_before), F.lit(0)).cast("bigint"))
    return counts.select(
        "airport_code", "year", "month", "arrivals", prev_arrivals.alias("prev_arrivals"),
        (F.col("arrivals") - prev_arrivals).alias("change"),
    )


def daily_port_counts(imm: DataFrame) -> DataFrame:
    return (
        imm.where(F.col("arrival_date").isNotNull() & F.col("airport_code").isNotNull())
        .groupBy("airport_code", "arrival_date")
        .agg(_rows().alias("arrivals"))
        .withColumn("_day", F.unix_date("arrival_date"))
    )


def rolling_daily_arrivals_port(imm: DataFrame, days: int = 7) -> DataFrame:
    """Daily arrivals per port and the total of the trailing `days` calendar days.

    The window runs over each port's daily counts (a few hundred rows a year), so even the
    busiest port is a small partition.
    """
    w = W.partitionBy("airport_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily_port_counts(imm).select(
        "airport_code", "arrival_date", "arrivals", F.sum("arrivals").over(w).alias("arrivals_7d")
    )


def daily_arrival_anomalies(imm: DataFrame, lookback: int = 28, min_arrivals: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Days whose arrivals exceed the mean plus `sigmas` standard deviations of the port's
    previous `lookback` days, days without arrivals counting zero.

    Only days with arrivals are stored; the missing days add nothing to the window sums, so
    mean and population variance come from the sums over the days present.
    """
    daily = daily_port_counts(imm)
    w = W.partitionBy("airport_code").orderBy("_day").rangeBetween(-lookback, -1)
    first = W.partitionBy("airport_code")
    stats = daily.select(
        "airport_code", "arrival_date", "arrivals", "_day",
        F.min("_day").over(first).alias("_first"),
        F.coalesce(F.sum("arrivals").over(w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("arrivals") * F.col("arrivals")).over(w), F.lit(0)).alias("_ss"),
    )
    mean = F.col("_s") / F.lit(float(lookback))
    std = F.sqrt(F.greatest(F.col("_ss") / F.lit(float(lookback)) - mean * mean, F.lit(0.0)))
    return (
        stats.where(F.col("_day") - F.col("_first") >= lookback)
        .select("airport_code", "arrival_date", "arrivals", mean.alias("baseline_mean"), std.alias("baseline_std"))
        .where((F.col("arrivals") >= min_arrivals) & (F.col("arrivals") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
    )


def airline_share_by_port(imm: DataFrame) -> DataFrame:
    counts = imm.groupBy("airport_code", "year", "month", "airline").agg(_rows().alias("arrivals"))
    w = W.partitionBy("airport_code", "year", "month")
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(w))


def stay_length_by_visa(imm: DataFrame) -> DataFrame:
    stay = stay_days("arrival_date", "departure_date")
    return imm.groupBy("visa_code").agg(
        _rows().alias("arrivals"),
        F.count(stay).alias("stays"),
        F.avg(stay).alias("avg_days"),
        F.min(stay).alias("min_days"),
        F.max(stay).alias("max_days"),
    )


IMM = "({imm})"


def report_sqls(imm_sql: str, dim_country_sql: str, dim_visa_sql: str, dim_state_sql: str) -> dict[str, str]:
    """Oracle SQL of each report, over the immigration rows given as SQL."""
    i = f"({imm_sql})"
    stay = "CASE WHEN arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date THEN CAST(departure_date - arrival_date AS INTEGER) END"
    daily = f"SELECT airport_code, arrival_date, count(*) AS arrivals FROM {i} WHERE arrival_date IS NOT NULL AND airport_code IS NOT NULL GROUP BY ALL"
    return {
        "arrivals_by_port_month": f"SELECT year, month, airport_code, count(*) AS arrivals FROM {i} GROUP BY ALL",
        "arrivals_by_country_month": f"""
            SELECT g.year, g.month, g.birth_country, c.country_name, g.arrivals
            FROM (SELECT year, month, birth_country, count(*) AS arrivals FROM {i} GROUP BY ALL) g
            LEFT JOIN (SELECT TRY_CAST(country_code AS INTEGER) AS code, country_name FROM ({dim_country_sql})
                       WHERE TRY_CAST(country_code AS INTEGER) IS NOT NULL) c ON g.birth_country = c.code""",
        "arrivals_by_visa_month": f"""
            SELECT g.year, g.month, g.visa_code, g.visatype, v.visa_name, g.arrivals
            FROM (SELECT year, month, visa_code, visatype, count(*) AS arrivals FROM {i} GROUP BY ALL) g
            LEFT JOIN (SELECT TRY_CAST(visa_code AS INTEGER) AS code, visa_name FROM ({dim_visa_sql})
                       WHERE TRY_CAST(visa_code AS INTEGER) IS NOT NULL) v ON g.visa_code = v.code""",
        "arrivals_by_state_month": f"""
            SELECT g.year, g.month, g.state_code, s.state_name, g.arrivals
            FROM (SELECT year, month, state_code, count(*) AS arrivals FROM {i} GROUP BY ALL) g
            LEFT JOIN ({dim_state_sql}) s ON g.state_code = s.state_code""",
        "departure_match_rate": f"""
            SELECT airport_code, year, month, count(*) AS arrivals,
                   count(*) FILTER (WHERE matflag = 'M') AS matched,
                   count(*) FILTER (WHERE matflag = 'M') / count(*) AS match_rate
            FROM {i} GROUP BY ALL""",
        "age_gender_pyramid": f"""
            SELECT year, month, CASE WHEN year - birth_year BETWEEN 0 AND 120
                                     THEN CAST(floor((year - birth_year) / 10) * 10 AS INTEGER) END AS age_band,
                   gender, count(*) AS arrivals
            FROM {i} GROUP BY ALL""",
        "arrivals_cube_visa_gender": f"""
            SELECT visa_code, gender, month, CAST(grouping(visa_code, gender, month) AS INTEGER) AS level,
                   count(*) AS arrivals
            FROM {i} WHERE year = 2016 GROUP BY CUBE (visa_code, gender, month)""",
        "arrivals_pivot_port_month": f"""
            SELECT airport_code, {", ".join(f"count(*) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))},
                   count(*) FILTER (WHERE month BETWEEN 1 AND 12) AS total
            FROM {i} WHERE year = 2016 AND airport_code IS NOT NULL GROUP BY airport_code""",
        "residence_differs_from_birth": f"""
            SELECT birth_country, count(*) AS arrivals,
                   count(*) FILTER (WHERE residence_country IS NOT NULL AND residence_country IS DISTINCT FROM birth_country) AS differing,
                   count(*) FILTER (WHERE residence_country IS NOT NULL AND residence_country IS DISTINCT FROM birth_country) / count(*) AS differing_share
            FROM {i} GROUP BY ALL""",
        "top_ports_per_month": f"""
            SELECT * FROM (
              SELECT year, month, airport_code, arrivals,
                     CAST(rank() OVER (PARTITION BY year, month ORDER BY arrivals DESC) AS INTEGER) AS rank
              FROM (SELECT year, month, airport_code, count(*) AS arrivals FROM {i}
                    WHERE airport_code IS NOT NULL GROUP BY year, month, airport_code)) WHERE rank <= 10""",
        "port_month_over_month": f"""
            WITH c AS (SELECT airport_code, year, month, year * 12 + month - 1 AS mi, count(*) AS arrivals
                       FROM {i} WHERE airport_code IS NOT NULL GROUP BY ALL),
                 m AS (SELECT min(year * 12 + month - 1) AS first FROM {i})
            SELECT c.airport_code, c.year, c.month, c.arrivals,
                   CASE WHEN c.mi - 1 >= m.first THEN coalesce(p.arrivals, 0) END AS prev_arrivals,
                   c.arrivals - CASE WHEN c.mi - 1 >= m.first THEN coalesce(p.arrivals, 0) END AS change
            FROM c CROSS JOIN m LEFT JOIN c p ON p.airport_code = c.airport_code AND p.mi = c.mi - 1""",
        "rolling_daily_arrivals_port": f"""
            WITH d AS ({daily})
            SELECT airport_code, arrival_date, arrivals,
                   sum(arrivals) OVER (PARTITION BY airport_code ORDER BY arrival_date
                                       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS arrivals_7d
            FROM d""",
        "daily_arrival_anomalies": f"""
            WITH d AS ({daily}),
            s AS (SELECT *, min(arrival_date) OVER (PARTITION BY airport_code) AS first,
                     coalesce(sum(arrivals) OVER w, 0) AS s1, coalesce(sum(arrivals * arrivals) OVER w, 0) AS s2
                  FROM d WINDOW w AS (PARTITION BY airport_code ORDER BY arrival_date
                                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
            SELECT airport_code, arrival_date, arrivals, s1 / 28.0 AS baseline_mean,
                   sqrt(greatest(s2 / 28.0 - (s1 / 28.0) * (s1 / 28.0), 0)) AS baseline_std
            FROM s WHERE arrival_date - first >= 28 AND arrivals >= 10
              AND arrivals > s1 / 28.0 + 3 * sqrt(greatest(s2 / 28.0 - (s1 / 28.0) * (s1 / 28.0), 0))""",
        "airline_share_by_port": f"""
            SELECT airport_code, year, month, airline, arrivals,
                   arrivals / sum(arrivals) OVER (PARTITION BY airport_code, year, month) AS share
            FROM (SELECT airport_code, year, month, airline, count(*) AS arrivals FROM {i}
                  GROUP BY airport_code, year, month, airline)""",
        "stay_length_by_visa": f"""
            SELECT visa_code, count(*) AS arrivals, count({stay}) AS stays, avg({stay}) AS avg_days,
                   min({stay}) AS min_days, max({stay}) AS max_days
            FROM {i} GROUP BY ALL""",
    }


def _report_sql_constants() -> dict[str, str]:
    from landfall.operators.arrivals import IMMIGRATION_SQL
    from landfall.operators.labels import DIM_COUNTRY_SQL, DIM_STATE_SQL, DIM_VISA_TYPE_SQL

    return report_sqls(IMMIGRATION_SQL, DIM_COUNTRY_SQL, DIM_VISA_TYPE_SQL, DIM_STATE_SQL)


_SQL = _report_sql_constants()
ARRIVALS_BY_PORT_MONTH_SQL = _SQL["arrivals_by_port_month"]
ARRIVALS_BY_COUNTRY_MONTH_SQL = _SQL["arrivals_by_country_month"]
ARRIVALS_BY_VISA_MONTH_SQL = _SQL["arrivals_by_visa_month"]
ARRIVALS_BY_STATE_MONTH_SQL = _SQL["arrivals_by_state_month"]
DEPARTURE_MATCH_RATE_SQL = _SQL["departure_match_rate"]
AGE_GENDER_PYRAMID_SQL = _SQL["age_gender_pyramid"]
ARRIVALS_CUBE_VISA_GENDER_SQL = _SQL["arrivals_cube_visa_gender"]
ARRIVALS_PIVOT_PORT_MONTH_SQL = _SQL["arrivals_pivot_port_month"]
RESIDENCE_DIFFERS_FROM_BIRTH_SQL = _SQL["residence_differs_from_birth"]
TOP_PORTS_PER_MONTH_SQL = _SQL["top_ports_per_month"]
PORT_MONTH_OVER_MONTH_SQL = _SQL["port_month_over_month"]
ROLLING_DAILY_ARRIVALS_PORT_SQL = _SQL["rolling_daily_arrivals_port"]
DAILY_ARRIVAL_ANOMALIES_SQL = _SQL["daily_arrival_anomalies"]
AIRLINE_SHARE_BY_PORT_SQL = _SQL["airline_share_by_port"]
STAY_LENGTH_BY_VISA_SQL = _SQL["stay_length_by_visa"]


def arrivals_by_airline_month(imm: DataFrame) -> DataFrame:
    """Air arrivals per carrier and file month, with the carrier's share of the month."""
    counts = imm.groupBy("year", "month", "airline").agg(_rows().alias("arrivals"))
    w = W.partitionBy("year", "month")
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(w))


def overstay_rate_by_country(latest: DataFrame, cutoff: str = "2017-01-01") -> DataFrame:
    """Per country of birth, the share of air arrivals (latest version of each record) whose
    admitted-until date passed before the cut-off without a recorded departure."""
    from landfall.functions.columns import cast_int, mmddyyyy_date

    air = latest.where(cast_int("i94mode") == 1)
    until = mmddyyyy_date("dtaddto")
    over = F.col("depdate").isNull() & until.isNotNull() & (until < F.lit(cutoff).cast("date"))
    return (
        air.groupBy(cast_int("i94cit").alias("birth_country"))
        .agg(_rows().alias("arrivals"), F.count(F.when(over, 1)).alias("overstays"))
        .withColumn("overstay_rate", F.col("overstays") / F.col("arrivals"))
    )


def stay_length_by_port(imm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per port of entry: stays, mean stay and approximate median and 90th percentile.

    Quantiles use a mergeable summary, so the busiest port needs no more memory than others.
    """
    stay = stay_days("arrival_date", "departure_date")
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return (
        imm.select("airport_code", stay.alias("stay"))
        .where(F.col("stay").isNotNull() & F.col("airport_code").isNotNull())
        .groupBy("airport_code")
        .agg(_rows().alias("stays"), F.avg("stay").alias("avg_days"), q.alias("q"))
        .select("airport_code", "stays", "avg_days", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p90"))
    )


def _added_sqls() -> dict[str, str]:
    from landfall.operators.arrivals import IMMIGRATION_SQL, LATEST_ARRIVAL_VERSION_SQL, _i

    until = "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN TRY_CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END"
    return {
        "airline": f"""
            SELECT year, month, airline, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY year, month) AS share
            FROM (SELECT year, month, airline, count(*) AS arrivals FROM ({IMMIGRATION_SQL}) GROUP BY year, month, airline)""",
        "overstay": f"""
            SELECT {_i('i94cit')} AS birth_country, count(*) AS arrivals,
                   count(*) FILTER (WHERE depdate IS NULL AND ({until}) IS NOT NULL AND ({until}) < DATE '2017-01-01') AS overstays,
                   count(*) FILTER (WHERE depdate IS NULL AND ({until}) IS NOT NULL AND ({until}) < DATE '2017-01-01') / count(*)
                     AS overstay_rate
            FROM ({LATEST_ARRIVAL_VERSION_SQL}) WHERE {_i('i94mode')} = 1 GROUP BY 1""",
    }


_ADDED = _added_sqls()
ARRIVALS_BY_AIRLINE_MONTH_SQL = _ADDED["airline"]
OVERSTAY_RATE_BY_COUNTRY_SQL = _ADDED["overstay"]
