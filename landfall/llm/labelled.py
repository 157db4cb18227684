"""Bounded samples of labelled documents, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labelled documents for which `usable` holds.

    Which rows are taken depends on a hash of the id alone. `rows` bounds what is broadcast and
    what a fit holds in memory. Rows with a NULL label or id are left out.
    """
    some = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "label")
