"""How long visitors stay, and how many are in the country at a time.

Both reports reduce the stays to counts per day before anything is ordered, so their windows run over
at most one row per day of each group, however many stays there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from landfall.operators.arrivals import IMMIGRATION_SELECT_SQL, LATEST_ARRIVAL_VERSION_SQL


def visitors_present_by_state_day(imm: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Visitors in each destination state on each day of a period, for days with any.

    A visitor is present from the day of arrival up to the day before departure. Each stay adds one on
    its first day in the period and takes one off on the day after its last; running sums of these
    changes give the number between any two of them. Stays without both dates, or with a departure
    not after the arrival, count on no day. A NULL state is a group of its own.
    """
    start = F.greatest("arrival_date", F.lit(first_day).cast("date"))
    end = F.least("departure_date", F.date_add(F.lit(last_day).cast("date"), 1))
    whole = imm.where("arrival_date is not null and departure_date > arrival_date")
    stays = whole.select("state_code", start.alias("start"), end.alias("end")).where("start < end")
    change = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("by"))
    changes = stays.select("state_code", F.inline(F.array(change("start", 1), change("end", -1))))
    days = changes.groupBy("state_code", "day").agg(F.sum("by").alias("by"))
    state = W.partitionBy("state_code").orderBy("day")
    spans = days.select("state_code", "day", F.sum("by").over(state).alias("visitors"), F.lead("day").over(state).alias("next"))
    # Everyone has left the period on the last change of a state, so it needs no days.
    present = spans.where("visitors > 0")
    return present.select("state_code", F.explode(F.expr("sequence(day, date_sub(next, 1))")).alias("day"), "visitors")


def stay_survival_curve(imm: DataFrame, cutoff: str) -> DataFrame:
    """The share of visitors who stay longer than so many days, per visa category (Kaplan-Meier).

    A stay without a departure by the cutoff is open: it counts among those at risk for as long as it
    has been seen, and never as ended. Arrivals after the cutoff, and departures before the arrival,
    are left out. One row per category and length after which a stay ended.
    """
    cut = F.lit(cutoff).cast("date")
    seen = imm.where(F.col("arrival_date").isNotNull() & (F.col("arrival_date") <= cut))
    seen = seen.where("departure_date is null or departure_date >= arrival_date")
    ended = F.coalesce(F.col("departure_date") <= cut, F.lit(False))
    lasted = F.datediff(F.when(ended, F.col("departure_date")).otherwise(cut), "arrival_date")
    per_length = seen.groupBy("visa_code", lasted.alias("days")).agg(F.count("*").alias("stays"), F.count_if(ended).alias("departed"))
    longer = W.partitionBy("visa_code").orderBy(F.col("days").desc())
    shorter = W.partitionBy("visa_code").orderBy("days")
    rates = per_length.withColumn("at_risk", F.sum("stays").over(longer))
    shares = rates.withColumn("remaining_share", F.product(1 - F.col("departed") / F.col("at_risk")).over(shorter))
    return shares.where("departed > 0").select("visa_code", "days", "at_risk", "departed", "remaining_share")


# Reference SQL over the raw tables, for 2016 and a cutoff at its end.
_LATEST_AIR_SQL = f"SELECT * FROM ({IMMIGRATION_SELECT_SQL} FROM ({LATEST_ARRIVAL_VERSION_SQL})) WHERE transport_code = 1"

VISITORS_PRESENT_BY_STATE_DAY_SQL = f"""
SELECT state_code, day, count(*) AS visitors
FROM ({_LATEST_AIR_SQL}), (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
WHERE arrival_date <= day AND day < departure_date GROUP BY ALL
"""

STAY_SURVIVAL_CURVE_SQL = f"""
WITH stays AS (
  SELECT visa_code, coalesce(departure_date <= DATE '2017-01-01', false) AS ended,
         CASE WHEN departure_date <= DATE '2017-01-01' THEN departure_date ELSE DATE '2017-01-01' END - arrival_date AS days
  FROM ({_LATEST_AIR_SQL})
  WHERE arrival_date <= DATE '2017-01-01' AND (departure_date IS NULL OR departure_date >= arrival_date)),
lengths AS (SELECT visa_code, days, count(*) AS departed FROM stays WHERE ended GROUP BY ALL),
risks AS (
  SELECT l.*, (SELECT count(*) FROM stays s WHERE s.visa_code IS NOT DISTINCT FROM l.visa_code AND s.days >= l.days) AS at_risk
  FROM lengths l)
SELECT visa_code, CAST(days AS INTEGER) AS days, at_risk, departed,
       product(1 - departed / at_risk) OVER (PARTITION BY visa_code ORDER BY days) AS remaining_share
FROM risks
"""
