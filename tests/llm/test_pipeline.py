"""The pipeline on a table with odd rows: what each stage keeps, and that the last one packs it all."""

from __future__ import annotations

import os

import corpus_pipeline
from landfall.llm.staging import Staging


def test_stages(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, "en", "s", 0), (1, "", "en", "s", 0), (1, None, None, None, None)], docs.schema)
    docs, staging = docs.unionByName(docs.limit(20)).unionByName(odd), Staging(spark, "test")
    for name, stage in corpus_pipeline.STAGES:
        kept = staging.write(stage(spark, docs, sf0001), name.replace(" ", "-"))
        if name != "packing":
            assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
            docs = kept
    assert docs.count() == docs.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
