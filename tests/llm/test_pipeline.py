"""The corpus stages one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, small_lake):
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_lake)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, small_lake).collect()} == ids
