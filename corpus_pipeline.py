"""From raw documents to packed training sequences: filter, clean, de-duplicate, pack.

Each stage reads what the stage before it kept, from Parquet, and returns the columns of documents;
the last returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import exact_dedup, line_rules, quality, simhash
from landfall.llm.queries import QUALITY_THRESHOLD, pack_documents
from landfall.llm.staging import Staging
from landfall.llm.survivors import keep_chosen
from landfall.llm.texts import free_name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality", F.lit(True))
    score = free_name(docs.columns, "_quality")
    scored = quality.quality_scores(docs, model, keep=docs.columns, score=score)
    return scored.where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that break the rules, and documents that fail or lose too much."""
    return line_rules.clean_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    groups = exact_dedup.duplicate_groups(docs, Staging(spark, "drop-copies"))
    return keep_chosen(docs, groups.where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group with nearby fingerprints."""
    groups = simhash.near_duplicate_groups(docs, Staging(spark, "drop-near-copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    return keep_chosen(docs, groups.groupBy("group").agg(first).select("first.doc_id", "first.text_key"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_clean),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage written and read again."""
    staging, docs = Staging(spark, "corpus-pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, sf_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
