"""Exact duplicates by radix partitioning: texts are split by their leading bytes, then the next ones.

Each level splits every group by the next run of bytes. A group of one document is done, and so is
a group whose texts have ended: its members agreed in every byte, so no digest decides equality.
The runs grow, so a text of any length needs few levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import Staging

#: The white space that does not count when texts are compared.
SPACES = " \t\n\x0b\f\r"
#: Bytes that the first level looks at; each further level looks at `GROWTH` times as many.
FIRST, GROWTH = 64, 16


def normalised(text: Column) -> Column:
    """The bytes of a text without white space; NULL counts as empty."""
    return F.encode(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), "UTF-8")


def duplicate_groups(docs: DataFrame, staging: Staging, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `keep_id`, `group_size`, `kept`, `text_sha256`, `text_key`.

    Texts are equal when they are identical without white space. Of equal texts, the row with the
    most code points stays, then the one with the smallest id (NULL last), then the first row, so
    exactly one row of a group stays, also when whole rows repeat. NULL and empty texts are one
    group. `text_key` is a hash of the original text that tells rows of a repeated id apart. An
    empty table gives an empty one. Other columns of `docs` are not read. `docs` is read twice and
    must give its rows in the same order each time, as a stored table does.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.char_length(original).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
        F.lit(0).cast("long").alias("group"),
        normalised(F.col(text)).alias("rest"),
    ).withColumn("text_sha256", F.sha2("rest", 256))
    level, width, done = 0, FIRST, []
    while True:
        digit = F.substring("rest", 1, width)
        order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id", "row")
        groups = rows.groupBy("group", digit.alias("digit")).agg(
            F.count(F.lit(1)).alias("group_size"), F.min("row").alias("next"), F.min(order).alias("best")
        )
        # Written, so that the join deals both sides anew and can split a group that holds most rows.
        groups = staging.write(groups, f"groups-{level}")
        dealt = rows.withColumn("digit", digit).join(groups, ["group", "digit"])
        # A text that ends just here goes on as an empty one, which parts it from longer texts.
        split = (F.col("group_size") > 1) & (F.octet_length("rest") >= width)
        dealt = dealt.select(
            "doc_id", "text_key", "n_chars", "row", F.col("next").alias("group"), "text_sha256",
            F.when(split, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"),
            split.alias("open"),
        )
        dealt = staging.write(dealt, f"level-{level}", partition_by=("open",))
        done.append(dealt.where("not open").select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"))
        rows = dealt.where("open").select("doc_id", "text_key", "n_chars", "row", "group", "rest", "text_sha256")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        level, width = level + 1, width * GROWTH
