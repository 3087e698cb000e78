"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.samples import SCHEMA, documents, made_up_text


def test_decontamination_drops_documents_without_shuffling_texts(spark, tmp_path):
    item = made_up_text(random.Random(2), 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = documents()
    docs = spark.createDataFrame([*rows, (500, item, "a", None, None)], SCHEMA)
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path))
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, spark.createDataFrame(rows, SCHEMA).collect()))
