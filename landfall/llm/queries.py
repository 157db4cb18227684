"""The corpus operators as jobs over a folder of tables: documents, labels and pages."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    byte_bpe, exact_dedup, filter_audit, html_text, line_rules, merkle, packing, quality, simhash, toxicity, url_filter, warc, word_bpe,
)
from landfall.llm.labelled import fold
from landfall.llm.staging import Staging

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.3
#: Verdicts on addresses by host and path; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: The id that ends each document in packed sequences.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), Staging(spark, "near-duplicates"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and read them back: one row per record."""
    staging = Staging(spark, "web-archive")
    folder = f"{staging.folder}/archives"
    manifest = warc.write_archives(_table(spark, root, "pages"), folder, staging)
    return warc.read_archives(folder, manifest).drop("url")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, with a quarter of the labels held out."""
    docs, held_out = _table(spark, root, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, _table(spark, root, "labels"), ~held_out, Staging(spark, "toxicity"))
    return _predictions(toxicity.toxicity_scores(docs, model), held_out, TOXICITY_THRESHOLD)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, with a third of the labels held out."""
    docs, held_out = _table(spark, root, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality.train(docs, _table(spark, root, "labels"), "quality", ~held_out)
    return _predictions(quality.quality_scores(docs, model), held_out, QUALITY_THRESHOLD)


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    held_out = F.coalesce(held_out, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text, white space aside."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"), Staging(spark, "exact-duplicates")).drop("text_key")


def line_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document's text, and whether the line rules keep it."""
    return line_rules.rule_report(_table(spark, root, "documents"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    return byte_bpe.token_digests(_table(spark, root, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents as pieces of token sequences of 4096."""
    staging = Staging(spark, "packing")
    encoder = partial(packing.word_encoder, _tokenizer("word_bpe_49k.json"), staging.folder)
    return packing.pack(docs, staging, encoder, END_ID)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into token sequences, one row per piece."""
    return pack_documents(spark, _table(spark, root, "documents"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to word-wise tokens and decoded again, as digests."""
    path = _tokenizer("word_bpe_49k.json")
    ids = word_bpe.encode_texts(_table(spark, root, "documents"), path)
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return word_bpe.decode_ids(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order of them."""
    staging, labels = Staging(spark, "filter-audit"), _table(spark, root, "labels")
    rows, failing = filter_audit.text_filters(_table(spark, root, "documents"), staging)
    marks = {"good": labels.where("quality = 1").select("doc_id"), "toxic": labels.where("toxic = 1").select("doc_id")}
    return filter_audit.audit_filters(rows, failing, marks, staging)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document in the Merkle tree of the table, with a seventh of them checked after a change."""
    docs, names = _table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = merkle.row_hash(*map(F.col, names))
    one_more = [F.col(c).cast("decimal(20,0)") + 1 if c == "n_chars" else F.col(c) for c in names]
    changed = F.when(fold(F.col("doc_id"), 7) == 0, merkle.row_hash(*one_more))
    rows = merkle.manifest(docs, leaf, "lang", "doc_id", Staging(spark, "manifest"), changed)
    proof = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
