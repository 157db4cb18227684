"""Data-quality checks of the raw arrival records against the code lists and the file log.

Code lists are a few hundred fixed lines, so each lookup is a broadcast join of a distinct
code set (behind the same size check as every other dimension join). Where a check only
needs counts, the records are aggregated first and the lookups run on the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import cast_int, mmddyyyy_date, sas_date, whole_number_text
from landfall.operators.arrivals import file_deliveries, logged_records
from landfall.operators.joins import DEFAULT_BROADCAST_ROWS, all_small, join_salted, join_small
from landfall.schemas import RAW_ARRIVAL_SCHEMA

VALID_MODES = (1.0, 2.0, 3.0, 9.0)
# Country labels that mark a code as not a real country.
NOT_A_COUNTRY = ("INVALID", "Collapsed", "No Country Code")
BIRTH_YEAR_RANGE = (1900, 2016)


def _flag_set(codes: DataFrame, key: str, flag: str) -> DataFrame:
    return codes.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def rule_flags(raw: DataFrame, ports: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw records with one boolean column per rule, True where the rule is broken."""
    port_set = _flag_set(ports.select(F.col("airport_code").alias("i94port")), "i94port", "_port_ok")
    state_set = _flag_set(states.select(F.col("state_code").alias("i94addr")), "i94addr", "_state_ok")
    real = ~F.coalesce(F.greatest(*[F.col("country_name").contains(t) for t in NOT_A_COUNTRY]), F.lit(False))
    country_set = _flag_set(
        countries.where(real).select(F.col("country_code").try_cast("int").alias("_cit")), "_cit", "_country_ok"
    )
    small = all_small([port_set, state_set, country_set])
    df = raw.withColumn("_cit", cast_int("i94cit"))
    df = join_small(df, port_set, ["i94port"], "left", known_small=small[0])
    df = join_small(df, state_set, ["i94addr"], "left", known_small=small[1])
    df = join_small(df, country_set, ["_cit"], "left", known_small=small[2])
    arr, dep = sas_date("arrdate"), sas_date("depdate")
    lo, hi = BIRTH_YEAR_RANGE
    return df.select(
        *raw.columns,
        (F.col("i94mode").isNull() | ~F.col("i94mode").isin(*VALID_MODES)).alias("bad_mode"),
        arr.isNull().alias("no_arrival_date"),
        ((F.col("depdate").isNotNull() & dep.isNull()) | (dep.isNotNull() & arr.isNotNull() & (dep < arr))).alias("bad_departure"),
        F.col("_port_ok").isNull().alias("unknown_port"),
        F.col("_state_ok").isNull().alias("unknown_state"),
        F.col("_country_ok").isNull().alias("bad_country"),
        (F.col("biryear").isNull() | (F.col("biryear") < lo) | (F.col("biryear") > hi)).alias("bad_birth_year"),
    )


RULES = ["bad_birth_year", "bad_country", "bad_departure", "bad_mode", "no_arrival_date", "unknown_port", "unknown_state"]


def _broken() -> F.Column:
    """Sorted names of the broken rules of a row."""
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))


def validate_arrival_records(raw: DataFrame, ports: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per record, file and broken rule; repeated rows give one row."""
    flags = rule_flags(raw, ports, states, countries)
    return (
        flags.select(F.col("cicid").try_cast("bigint").alias("cicid"), "source_file", F.explode(_broken()).alias("rule"))
        .distinct()
    )


def quarantine_split(raw: DataFrame, ports: DataFrame, states: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a `reasons` column); every row lands in exactly one."""
    flags = rule_flags(raw, ports, states, countries).withColumn("reasons", _broken())
    clean = flags.where(F.size("reasons") == 0).select(*raw.columns)
    quarantined = flags.where(F.size("reasons") > 0).select(*raw.columns, "reasons")
    return clean, quarantined


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """One row per record and file with its broken rules, sorted and without repeats."""
    return quarantined.groupBy(F.col("cicid").try_cast("bigint").alias("cicid"), "source_file").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons")
    )


def unknown_code_report(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Codes of the records absent from their code list, counted per list and code.

    One pass unpivots each record's six codes; counts are aggregated per (list, code) before
    the anti-join with the lists, so the join sees distinct codes only.
    """
    checks = F.array(
        F.struct(F.lit("port").alias("list_name"), F.col("i94port").alias("code")),
        F.struct(F.lit("state").alias("list_name"), F.col("i94addr").alias("code")),
        F.struct(F.lit("country").alias("list_name"), whole_number_text("i94cit").alias("code")),
        F.struct(F.lit("country").alias("list_name"), whole_number_text("i94res").alias("code")),
        F.struct(F.lit("transport").alias("list_name"), whole_number_text("i94mode").alias("code")),
        F.struct(F.lit("visa").alias("list_name"), whole_number_text("i94visa").alias("code")),
    )
    counts = (
        raw.select(F.explode(checks).alias("c"))
        .select("c.list_name", "c.code")
        .where(F.col("code").isNotNull())
        .groupBy("list_name", "code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    numeric = {"country", "transport", "visa"}
    known = None
    for list_name, (table, code_col, _) in {
        "port": ("airport", "airport_code", None), "state": ("state", "state_code", None),
        "country": ("country", "country_code", None), "transport": ("transport_type", "transport_code", None),
        "visa": ("visa_type", "visa_code", None),
    }.items():
        code = F.col(code_col)
        if list_name in numeric:
            code = code.try_cast("bigint").cast("string")
        df = dims[table].select(F.lit(list_name).alias("list_name"), code.alias("code")).where(F.col("code").isNotNull())
        known = df if known is None else known.unionByName(df)
    return join_small(counts, known.distinct(), ["list_name", "code"], "left_anti")


def unmatched_arrivals_reasons(imm: DataFrame, detail: DataFrame) -> DataFrame:
    """Why arrivals miss the airport join: the first of null_state, null_port, no_airport,
    state_mismatch that applies, else matched.

    Arrivals are first counted per (state, port), so the lookups join distinct pairs only.
    """
    pairs = imm.groupBy("state_code", "airport_code").agg(F.count(F.lit(1)).alias("n"))
    codes = detail.select("airport_code").distinct().withColumn("_code", F.lit(True))
    exact = detail.select("airport_code", "state_code").distinct().withColumn("_pair", F.lit(True))
    small = all_small([codes, exact])
    joined = join_small(
        join_small(pairs, codes, ["airport_code"], "left", known_small=small[0]),
        exact, ["airport_code", "state_code"], "left", known_small=small[1],
    )
    reason = (
        F.when(F.col("state_code").isNull(), "null_state")
        .when(F.col("airport_code").isNull(), "null_port")
        .when(F.col("_code").isNull(), "no_airport")
        .when(F.col("_pair").isNull(), "state_mismatch")
        .otherwise("matched")
    )
    return joined.groupBy(reason.alias("reason")).agg(F.sum("n").cast("bigint").alias("row_count"))


def file_month_reconciliation(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per logged file: records whose arrival falls in, before or after the file's month.

    Records are first reduced to counts per (file, arrival month), so the join with the file
    log sees a few rows per file.
    """
    arrival_month = F.trunc(sas_date("arrdate"), "month")
    per_month = raw.groupBy("source_file", arrival_month.alias("_am")).agg(F.count(F.lit(1)).alias("n"))
    logged = file_deliveries(files).select("source_file", "file_month")
    joined = logged.join(per_month, "source_file", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.groupBy("source_file", "file_month").agg(
        F.sum(n).cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("_am") == F.col("file_month"), n).otherwise(0)).cast("bigint").alias("in_month"),
        F.sum(F.when(F.col("_am") < F.col("file_month"), n).otherwise(0)).cast("bigint").alias("before_month"),
        F.sum(F.when(F.col("_am") > F.col("file_month"), n).otherwise(0)).cast("bigint").alias("after_month"),
        F.sum(F.when(F.col("_am").isNull() & F.col("n").isNotNull(), n).otherwise(0)).cast("bigint").alias("no_date"),
    )


def late_arrival_rows(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Records delivered in a file for a later month than their arrival, all transport modes."""
    rows = logged_records(raw.select("cicid", "source_file", "arrdate"), files)
    arrival = sas_date("arrdate")
    return (
        rows.where(arrival < F.col("file_month"))
        .select(
            F.col("cicid").try_cast("bigint").alias("cicid"), "source_file", "file_month",
            arrival.alias("arrival_date"), F.datediff(F.col("file_month"), arrival).alias("days_late"),
        )
        .distinct()
    )


def profile_arrival_nulls(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) of each raw column per file month.

    One aggregation per file computes every column's count in a single pass; the 28 counts
    are then unpivoted into rows.
    """
    fields = [f for f in RAW_ARRIVAL_SCHEMA.fields if f.name != "source_file"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        missing = F.col(f.name).isNull()
        if f.dataType.typeName() == "double":
            missing = missing | F.isnan(f.name)
        aggs.append(F.count(F.when(missing, 1)).alias(f"_m_{f.name}"))
    per_file = raw.groupBy("source_file").agg(*aggs)
    logged = file_deliveries(files).select("source_file", "file_month")
    per_month = per_file.join(logged, "source_file", "inner").groupBy("file_month").agg(
        *[F.sum(c).alias(c) for c in ["_rows", *[f"_m_{f.name}" for f in fields]]]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m_{f.name}").alias("missing_count")) for f in fields]))
    return per_month.select("file_month", F.col("_rows").cast("bigint").alias("row_count"), stacked.alias("s")).select(
        "file_month", "s.column_name", "row_count", F.col("s.missing_count").cast("bigint").alias("missing_count")
    )


def decode_arrivals(imm: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Arrivals with each code's label from the five code lists; unknown codes give NULL.

    The lists are checked for repeated codes first, so a left join can never multiply rows.
    """
    def numeric(table: str, code_col: str, name_col: str, key: str, out: str) -> DataFrame:
        return dims[table].select(F.col(code_col).try_cast("int").alias(key), F.col(name_col).alias(out)).where(F.col(key).isNotNull())

    lookups = [
        (dims["airport"].select("airport_code", F.col("airport_name").alias("port_name"), F.col("state_code").alias("port_state")), ["airport_code"]),
        (dims["state"].select("state_code", "state_name"), ["state_code"]),
        (numeric("country", "country_code", "country_name", "birth_country", "birth_country_name"), ["birth_country"]),
        (numeric("country", "country_code", "country_name", "residence_country", "residence_country_name"), ["residence_country"]),
        (numeric("transport_type", "transport_code", "transport_name", "transport_code", "transport_name"), ["transport_code"]),
        (numeric("visa_type", "visa_code", "visa_name", "visa_code", "visa_name"), ["visa_code"]),
    ]
    small = _check_unique_codes(lookups)
    out = imm
    for i, (table, keys) in enumerate(lookups):
        out = out.join(F.broadcast(table), keys, "left") if i in small else join_salted(out, table, keys, "left")
    return out.select(
        *imm.columns, "port_name", "port_state", "state_name", "birth_country_name", "residence_country_name",
        "transport_name", "visa_name",
    )


def _check_unique_codes(lookups: list[tuple[DataFrame, list[str]]]) -> set[int]:
    """One job over all label tables: fail if any repeats a code (a left join would then
    multiply rows); return the positions of those small enough to broadcast."""
    stats = None
    for i, (table, keys) in enumerate(lookups):
        key = keys[0]
        df = table.where(F.col(key).isNotNull()).agg(
            F.lit(i).alias("lookup"), F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("codes")
        )
        stats = df if stats is None else stats.unionByName(df)
    rows = stats.collect()
    for r in rows:
        table, keys = lookups[r["lookup"]]
        if r["rows"] != r["codes"]:
            raise ValueError(f"code list keyed by {keys[0]} holds a code twice; decoding would multiply rows")
    return {r["lookup"] for r in rows if r["rows"] <= DEFAULT_BROADCAST_ROWS}


def overstay_candidates(latest: DataFrame, cutoff: str = "2017-01-01") -> DataFrame:
    """Air arrivals with no departure whose admitted-until date passed before the cut-off."""
    until = mmddyyyy_date("dtaddto")
    c = F.lit(cutoff).cast("date")
    return latest.where(
        (cast_int("i94mode") == 1) & F.col("depdate").isNull() & until.isNotNull() & (until < c)
    ).select(
        F.col("cicid").try_cast("bigint").alias("cicid"),
        F.col("i94port").alias("airport_code"),
        "visatype",
        sas_date("arrdate").alias("arrival_date"),
        until.alias("admitted_until"),
        F.datediff(c, until).alias("days_over"),
    )


def quality_sqls(imm_sql: str, dims_sql: dict[str, str], detail_sql: str) -> dict[str, str]:
    """Oracle SQL of the checks, over the raw tables and the given dimension SQL."""
    date = "CASE WHEN {c} > -715510 AND {c} < 2936550 AND NOT isnan({c}) THEN DATE '1960-01-01' + CAST(trunc({c}) AS INTEGER) END"
    arr, dep = date.format(c="arrdate"), date.format(c="depdate")
    files = ("SELECT source_file, min(file_month) AS file_month, min(delivered_at) AS first_delivered_at, "
             "max(delivered_at) AS last_delivered_at FROM arrival_files GROUP BY source_file")
    real_country = (f"SELECT TRY_CAST(country_code AS INTEGER) AS code FROM ({dims_sql['country']}) WHERE "
                    "NOT (contains(country_name, 'INVALID') OR contains(country_name, 'Collapsed') "
                    "OR contains(country_name, 'No Country Code'))")
    cit = "CASE WHEN isnan(i94cit) THEN 0 ELSE CAST(trunc(i94cit) AS INTEGER) END"
    flags = f"""
        SELECT r.*,
          (i94mode IS NULL OR i94mode NOT IN (1, 2, 3, 9)) AS bad_mode,
          ({arr}) IS NULL AS no_arrival_date,
          ((depdate IS NOT NULL AND ({dep}) IS NULL) OR (({dep}) IS NOT NULL AND ({arr}) IS NOT NULL AND ({dep}) < ({arr}))) AS bad_departure,
          i94port IS NULL OR i94port NOT IN (SELECT airport_code FROM ({dims_sql['airport']}) WHERE airport_code IS NOT NULL) AS unknown_port,
          i94addr IS NULL OR i94addr NOT IN (SELECT state_code FROM ({dims_sql['state']}) WHERE state_code IS NOT NULL) AS unknown_state,
          i94cit IS NULL OR {cit} NOT IN (SELECT code FROM ({real_country}) WHERE code IS NOT NULL) AS bad_country,
          (biryear IS NULL OR biryear < 1900 OR biryear > 2016) AS bad_birth_year
        FROM arrival_records r"""
    rules = ["bad_birth_year", "bad_country", "bad_departure", "bad_mode", "no_arrival_date", "unknown_port", "unknown_state"]
    broken = "list_filter([" + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in rules) + "], lambda x: x IS NOT NULL)"
    num = "CAST(CAST(trunc({c}) AS BIGINT) AS VARCHAR)"
    known = " UNION ALL ".join([
        f"SELECT 'port' AS list_name, airport_code AS code FROM ({dims_sql['airport']})",
        f"SELECT 'state', state_code FROM ({dims_sql['state']})",
        f"SELECT 'country', CAST(TRY_CAST(country_code AS BIGINT) AS VARCHAR) FROM ({dims_sql['country']})",
        f"SELECT 'transport', CAST(TRY_CAST(transport_code AS BIGINT) AS VARCHAR) FROM ({dims_sql['transport_type']})",
        f"SELECT 'visa', CAST(TRY_CAST(visa_code AS BIGINT) AS VARCHAR) FROM ({dims_sql['visa_type']})",
    ])
    codes = " UNION ALL ".join([
        "SELECT 'port' AS list_name, i94port AS code FROM arrival_records",
        "SELECT 'state', i94addr FROM arrival_records",
        f"SELECT 'country', {num.format(c='i94cit')} FROM arrival_records",
        f"SELECT 'country', {num.format(c='i94res')} FROM arrival_records",
        f"SELECT 'transport', {num.format(c='i94mode')} FROM arrival_records",
        f"SELECT 'visa', {num.format(c='i94visa')} FROM arrival_records",
    ])
    cols = [
        ("cicid", True), ("i94yr", True), ("i94mon", True), ("i94cit", True), ("i94res", True), ("i94port", False),
        ("arrdate", True), ("i94mode", True), ("i94addr", False), ("depdate", True), ("i94bir", True), ("i94visa", True),
        ("count", True), ("dtadfile", False), ("visapost", False), ("occup", False), ("entdepa", False),
        ("entdepd", False), ("entdepu", False), ("matflag", False), ("biryear", True), ("dtaddto", False),
        ("gender", False), ("insnum", False), ("airline", False), ("admnum", True), ("fltno", False), ("visatype", False),
    ]
    profile = " UNION ALL ".join(
        f"SELECT f.file_month, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE r.\"{c}\" IS NULL{' OR isnan(r.' + chr(34) + c + chr(34) + ')' if d else ''}) AS missing_count "
        f"FROM arrival_records r JOIN ({files}) f USING (source_file) GROUP BY f.file_month"
        for c, d in cols
    )
    until = "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN TRY_CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END"
    latest = (f"SELECT DISTINCT ON (r.cicid) r.* FROM arrival_records r JOIN ({files}) f USING (source_file) "
              "ORDER BY r.cicid, f.last_delivered_at DESC, r.source_file DESC")
    return {
        "validate_arrival_records": f"""
            SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS cicid, source_file, unnest({broken}) AS rule FROM ({flags})""",
        "quarantine_arrival_records": f"""
            SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, source_file,
                   list_sort(list_distinct(flatten(list({broken})))) AS reasons
            FROM ({flags}) WHERE len({broken}) > 0 GROUP BY ALL""",
        "unknown_code_report": f"""
            SELECT list_name, code, count(*) AS row_count FROM ({codes}) c
            WHERE code IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM ({known}) k WHERE k.list_name = c.list_name AND k.code = c.code)
            GROUP BY ALL""",
        "unmatched_arrivals_reasons": f"""
            SELECT CASE WHEN i.state_code IS NULL THEN 'null_state' WHEN i.airport_code IS NULL THEN 'null_port'
                        WHEN i.airport_code NOT IN (SELECT airport_code FROM ({detail_sql})) THEN 'no_airport'
                        WHEN NOT EXISTS (SELECT 1 FROM ({detail_sql}) a WHERE a.airport_code = i.airport_code
                                         AND a.state_code = i.state_code) THEN 'state_mismatch'
                        ELSE 'matched' END AS reason, count(*) AS row_count
            FROM ({imm_sql}) i GROUP BY ALL""",
        "file_month_reconciliation": f"""
            SELECT f.source_file, f.file_month, count(r.source_file) AS row_count,
              count(r.source_file) FILTER (WHERE date_trunc('month', {arr}) = f.file_month) AS in_month,
              count(r.source_file) FILTER (WHERE date_trunc('month', {arr}) < f.file_month) AS before_month,
              count(r.source_file) FILTER (WHERE date_trunc('month', {arr}) > f.file_month) AS after_month,
              count(r.source_file) FILTER (WHERE ({arr}) IS NULL) AS no_date
            FROM ({files}) f LEFT JOIN arrival_records r USING (source_file) GROUP BY ALL""",
        "late_arrival_rows": f"""
            SELECT DISTINCT CAST(trunc(r.cicid) AS BIGINT) AS cicid, r.source_file, f.file_month,
                   {arr} AS arrival_date, CAST(f.file_month - ({arr}) AS INTEGER) AS days_late
            FROM arrival_records r JOIN ({files}) f USING (source_file) WHERE ({arr}) < f.file_month""",
        "profile_arrival_nulls": profile,
        "overstay_candidates": f"""
            SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, i94port AS airport_code, visatype,
                   {arr} AS arrival_date, {until} AS admitted_until,
                   CAST(DATE '2017-01-01' - ({until}) AS INTEGER) AS days_over
            FROM ({latest}) WHERE trunc(i94mode) = 1 AND depdate IS NULL AND ({until}) IS NOT NULL
              AND ({until}) < DATE '2017-01-01'""",
        "decode_arrivals": f"""
            SELECT i.*, p.airport_name AS port_name, p.state_code AS port_state, s.state_name,
                   bc.country_name AS birth_country_name, rc.country_name AS residence_country_name,
                   t.transport_name, v.visa_name
            FROM ({imm_sql}) i
            LEFT JOIN ({dims_sql['airport']}) p ON p.airport_code = i.airport_code
            LEFT JOIN ({dims_sql['state']}) s ON s.state_code = i.state_code
            LEFT JOIN (SELECT TRY_CAST(country_code AS INTEGER) AS code, country_name FROM ({dims_sql['country']})) bc ON bc.code = i.birth_country
            LEFT JOIN (SELECT TRY_CAST(country_code AS INTEGER) AS code, country_name FROM ({dims_sql['country']})) rc ON rc.code = i.residence_country
            LEFT JOIN (SELECT TRY_CAST(transport_code AS INTEGER) AS code, transport_name FROM ({dims_sql['transport_type']})) t ON t.code = i.transport_code
            LEFT JOIN (SELECT TRY_CAST(visa_code AS INTEGER) AS code, visa_name FROM ({dims_sql['visa_type']})) v ON v.code = i.visa_code""",
    }


def _quality_sql_constants() -> dict[str, str]:
    from landfall.operators import labels
    from landfall.operators.arrivals import IMMIGRATION_SQL
    from landfall.operators.places import AIRPORT_DETAIL_SQL

    dims_sql = {
        "airport": labels.DIM_AIRPORT_SQL, "country": labels.DIM_COUNTRY_SQL, "state": labels.DIM_STATE_SQL,
        "transport_type": labels.DIM_TRANSPORT_TYPE_SQL, "visa_type": labels.DIM_VISA_TYPE_SQL,
    }
    return quality_sqls(IMMIGRATION_SQL, dims_sql, AIRPORT_DETAIL_SQL)


_SQL = _quality_sql_constants()
VALIDATE_ARRIVAL_RECORDS_SQL = _SQL["validate_arrival_records"]
QUARANTINE_ARRIVAL_RECORDS_SQL = _SQL["quarantine_arrival_records"]
UNKNOWN_CODE_REPORT_SQL = _SQL["unknown_code_report"]
UNMATCHED_ARRIVALS_REASONS_SQL = _SQL["unmatched_arrivals_reasons"]
FILE_MONTH_RECONCILIATION_SQL = _SQL["file_month_reconciliation"]
LATE_ARRIVAL_ROWS_SQL = _SQL["late_arrival_rows"]
PROFILE_ARRIVAL_NULLS_SQL = _SQL["profile_arrival_nulls"]
OVERSTAY_CANDIDATES_SQL = _SQL["overstay_candidates"]
DECODE_ARRIVALS_SQL = _SQL["decode_arrivals"]
