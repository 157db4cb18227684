"""Keeping the rows of a table that a group decision chose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import free_name


def keep_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` whose (doc_id, text) is in `chosen` (doc_id, text_key), one for each.

    `text_key` is the 64-bit hash of the text, which tells rows of a repeated id apart. A NULL id
    or text equals another NULL. Columns and their order stay.
    """
    keys = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    text_hash = free_name(docs.columns, "_hash")
    keyed = docs.withColumn(text_hash, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(keys["_id"]) & (keyed[text_hash] == keys["_key"])
    return keyed.join(keys, same, "left_semi").dropDuplicates(["doc_id", text_hash]).select(*docs.columns)
