"""The five code lists as tables: port, country, state, transport mode and visa category.

Each line reads `code = label`. Parsing is one projection over the lines, so it runs on the
executors; a line without exactly one '=' fails the job through `raise_error`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import remove_quotes, strip_ws
from landfall.schemas import CODE_LISTS


def _cleaned(value: Column) -> Column:
    return strip_ws(remove_quotes(value))


def _parts(value: Column) -> Column:
    """Both sides of the '=', or a job failure naming the malformed line."""
    parts = F.split(_cleaned(value), "=")
    return F.when(F.size(parts) == 2, parts).otherwise(
        F.raise_error(F.concat(F.lit("code-list line without exactly one '=': "), F.coalesce(value, F.lit("NULL"))))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not hold exactly one '='."""
    return lines.where(F.size(F.split(_cleaned(F.col("value")), "=")) != 2)


def assert_well_formed(lines: DataFrame) -> None:
    """Fail before anything is written when any line is malformed."""
    bad = malformed_lines(lines).select("list_name", "line_no", "value").limit(5).collect()
    if bad:
        shown = "; ".join(f"{r.list_name}:{r.line_no} {r.value!r}" for r in bad)
        raise ValueError(f"malformed code-list lines: {shown}")


def _list(lines: DataFrame, list_name: str) -> DataFrame:
    return lines.where(F.col("list_name") == list_name).select(_parts(F.col("value")).alias("_p"))


def code_label_table(lines: DataFrame, list_name: str, strip_parts: bool = True) -> DataFrame:
    """Code and label columns of one list; both sides stripped unless `strip_parts` is False."""
    _, code_col, label_col = CODE_LISTS[list_name]
    code, label = F.get(F.col("_p"), 0), F.get(F.col("_p"), 1)
    if strip_parts:
        code, label = strip_ws(code), strip_ws(label)
    return _list(lines, list_name).select(code.alias(code_col), label.alias(label_col))


def dim_airport(lines: DataFrame) -> DataFrame:
    """Ports of entry: code, place name and the state after the label's last comma.

    Label pieces are stripped and the place pieces rejoined with a bare ','; a label without
    a comma gives a NULL state, one ending in a comma an empty state.
    """
    pieces = F.transform(F.split(strip_ws(F.get(F.col("_p"), 1)), ","), strip_ws)
    n = F.size(pieces)
    return _list(lines, "port").select(
        strip_ws(F.get(F.col("_p"), 0)).alias("airport_code"),
        F.when(n >= 2, F.array_join(F.slice(pieces, 1, n - 1), ",")).otherwise(F.get(pieces, 0)).alias("airport_name"),
        F.when(n >= 2, F.element_at(pieces, -1)).alias("state_code"),
    )


def dim_country(lines: DataFrame) -> DataFrame:
    """Countries; invalid and collapsed entries are kept as they are."""
    return code_label_table(lines, "country")


def dim_state(lines: DataFrame) -> DataFrame:
    """States; white space next to the '=' is kept, as the list is parsed without stripping."""
    return code_label_table(lines, "state", strip_parts=False)


def dim_transport_type(lines: DataFrame) -> DataFrame:
    return code_label_table(lines, "transport")


def dim_visa_type(lines: DataFrame) -> DataFrame:
    return code_label_table(lines, "visa")


DIMENSIONS = {
    "airport": dim_airport,
    "country": dim_country,
    "state": dim_state,
    "transport_type": dim_transport_type,
    "visa_type": dim_visa_type,
}


def code_label_pairs_with_lines(lines: DataFrame) -> DataFrame:
    """Every line of every list split at its '=': list_name, line_no, stripped code and label.

    The state list keeps white space next to the '=', as its table does."""
    parts = _parts(F.col("value"))
    code, label = F.get(parts, 0), F.get(parts, 1)
    stripped = F.col("list_name") != "state"
    return lines.select(
        "list_name", "line_no",
        F.when(stripped, strip_ws(code)).otherwise(code).alias("code"),
        F.when(stripped, strip_ws(label)).otherwise(label).alias("label"),
    )


def code_label_pairs(lines: DataFrame) -> DataFrame:
    """All five lists as (list_name, code, label) rows."""
    out = None
    for list_name, (table, code_col, label_col) in CODE_LISTS.items():
        df = DIMENSIONS[table](lines).select(
            F.lit(list_name).alias("list_name"), F.col(code_col).alias("code"), F.col(label_col).alias("label")
        )
        out = df if out is None else out.unionByName(df)
    return out


def label_shared_names(lines: DataFrame) -> DataFrame:
    """Labels carried by two or more distinct codes within one list, with those codes sorted."""
    return (
        code_label_pairs(lines)
        .where(F.col("label").isNotNull() & F.col("code").isNotNull())
        .groupBy("list_name", "label")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
        .where(F.size("codes") >= 2)
    )


_CLEAN = "trim(replace(value, chr(39), ''), ' ' || chr(9) || chr(10) || chr(13))"


def _sql_parts(list_name: str) -> str:
    return (
        f"SELECT string_split({_CLEAN}, '=') AS p FROM code_list_lines WHERE list_name = '{list_name}'"
    )


_WS = "' ' || chr(9) || chr(10) || chr(13)"

DIM_AIRPORT_SQL = f"""
WITH p AS ({_sql_parts('port')}),
s AS (SELECT trim(p[1], {_WS}) AS airport_code,
             list_transform(string_split(trim(p[2], {_WS}), ','), lambda x: trim(x, {_WS})) AS pieces FROM p)
SELECT airport_code,
       CASE WHEN len(pieces) >= 2 THEN array_to_string(pieces[1:len(pieces) - 1], ',') ELSE pieces[1] END
         AS airport_name,
       CASE WHEN len(pieces) >= 2 THEN pieces[len(pieces)] END AS state_code
FROM s
"""

DIM_COUNTRY_SQL = f"""
WITH p AS ({_sql_parts('country')})
SELECT trim(p[1], {_WS}) AS country_code, trim(p[2], {_WS}) AS country_name FROM p
"""

DIM_STATE_SQL = f"""
WITH p AS ({_sql_parts('state')})
SELECT p[1] AS state_code, p[2] AS state_name FROM p
"""

DIM_TRANSPORT_TYPE_SQL = f"""
WITH p AS ({_sql_parts('transport')})
SELECT trim(p[1], {_WS}) AS transport_code, trim(p[2], {_WS}) AS transport_name FROM p
"""

DIM_VISA_TYPE_SQL = f"""
WITH p AS ({_sql_parts('visa')})
SELECT trim(p[1], {_WS}) AS visa_code, trim(p[2], {_WS}) AS visa_name FROM p
"""

LABEL_SHARED_NAMES_SQL = f"""
WITH pairs AS (
  SELECT 'port' AS list_name, airport_code AS code, airport_name AS label FROM ({DIM_AIRPORT_SQL})
  UNION ALL SELECT 'country', country_code, country_name FROM ({DIM_COUNTRY_SQL})
  UNION ALL SELECT 'state', state_code, state_name FROM ({DIM_STATE_SQL})
  UNION ALL SELECT 'transport', transport_code, transport_name FROM ({DIM_TRANSPORT_TYPE_SQL})
  UNION ALL SELECT 'visa', visa_code, visa_name FROM ({DIM_VISA_TYPE_SQL})
)
SELECT list_name, label, list_sort(list(DISTINCT code)) AS codes
FROM pairs WHERE label IS NOT NULL AND code IS NOT NULL
GROUP BY list_name, label HAVING count(DISTINCT code) >= 2
"""

SPLIT_CODE_LABEL_SQL = f"""
WITH p AS (SELECT list_name, line_no, string_split({_CLEAN}, '=') AS p FROM code_list_lines)
SELECT list_name, line_no,
       CASE WHEN list_name = 'state' THEN p[1] ELSE trim(p[1], {_WS}) END AS code,
       CASE WHEN list_name = 'state' THEN p[2] ELSE trim(p[2], {_WS}) END AS label
FROM p
"""
