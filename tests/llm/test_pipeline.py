"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
import pytest


def test_stages_keep_the_columns_and_drop_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = corpus_pipeline.documents(spark, folder)
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0
    assert sizes[4] == pytest.approx(sizes[3], rel=0.3)
    assert corpus_pipeline.run(spark, folder).count() == sizes[4]
