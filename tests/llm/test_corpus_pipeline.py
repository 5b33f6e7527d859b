"""The whole corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from orderlens.session import materialize


def test_stages_keep_columns_and_only_drop_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd), "test")
        assert 0 < docs.count() <= before, name
        before = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns


def test_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0
