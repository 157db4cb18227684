"""Column expressions shared by the transforms.

Every function maps Columns to a Column built from Spark's own expressions, so whole-stage
code generation covers them and no row leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648

# SAS dates count days from this day.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Day offsets from the SAS epoch that still land in years 1 to 9999.
SAS_MIN_DAYS = (_dt.date(1, 1, 1) - SAS_EPOCH).days
SAS_MAX_DAYS = (_dt.date(9999, 12, 31) - SAS_EPOCH).days


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_int(c: Column | str) -> Column:
    """Double to int, truncating toward zero, saturating at the int range, NaN giving 0.

    This is the non-ANSI cast the arrival load was written against; NULL stays NULL.
    """
    x = _col(c)
    return (
        F.when(F.isnan(x), F.lit(0))
        .when(x >= INT_MAX, F.lit(INT_MAX))
        .when(x <= INT_MIN, F.lit(INT_MIN))
        .otherwise(x.try_cast("int"))
    )


def cast_bigint(c: Column | str) -> Column:
    """Double to bigint, truncating toward zero; NaN or out-of-range gives NULL."""
    return _col(c).try_cast("bigint")


def whole_number_text(c: Column | str) -> Column:
    """A numeric code as text without decimals, such as 101.0 -> '101'."""
    return cast_bigint(c).cast("string")


def sas_date(c: Column | str) -> Column:
    """Days since 1960-01-01 (a double) to a date, truncating toward zero.

    NULL, NaN, infinities and offsets whose date falls outside years 1 to 9999 give NULL.
    Spark orders NaN above every number, so the range test also rejects it.
    """
    x = _col(c)
    in_range = (x > F.lit(SAS_MIN_DAYS - 1)) & (x < F.lit(SAS_MAX_DAYS + 1))
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), x.try_cast("int")))


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, tabs included (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_name(c: Column | str) -> Column:
    """Place-name key for loose matching: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.regexp_replace(strip_ws(c), r"\s+", " "))


def remove_quotes(c: Column | str) -> Column:
    """Delete every single quote, escaped apostrophes included."""
    return F.translate(_col(c), "'", "")


def split_part_or_null(c: Column | str, sep_regex: str, index: int) -> Column:
    """Item `index` (0-based) of `c` split on `sep_regex`, NULL when there is no such item."""
    return F.get(F.split(_col(c), sep_regex), index)


def region_state(c: Column | str) -> Column:
    """State of an ISO region such as 'US-OR': the second '-'-separated part, or NULL."""
    return split_part_or_null(c, "-", 1)


def to_double(c: Column | str) -> Column:
    """Text to a double after trimming spaces; unreadable text gives NULL."""
    return F.trim(_col(c)).try_cast("double")


def coordinate(c: Column | str, index: int) -> Column:
    """Item `index` of a comma-separated coordinate pair as a double, NULL if unreadable."""
    return to_double(split_part_or_null(c, ",", index))


def month_token(c: Column | str) -> Column:
    """A date's month as a token such as 'apr16'."""
    return F.lower(F.date_format(_col(c), "MMMyy"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def stay_days(arrival: Column | str, departure: Column | str) -> Column:
    """Days between arrival and departure; NULL when either is missing or departure is earlier."""
    a, d = _col(arrival), _col(departure)
    return F.when(a.isNotNull() & d.isNotNull() & (d >= a), F.datediff(d, a))


def mmddyyyy_date(c: Column | str) -> Column:
    """An 'MMDDYYYY' text to a date; anything that is not a valid calendar date gives NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]{8}$"), F.try_to_date(x, "MMddyyyy"))
