"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import prose


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    # Made-up rows: a batch delivered twice, texts without an id, and an id that two texts share.
    texts = [(3, prose(1, 80)), (2, prose(1, 80)), (5, prose(2, 80)), (None, prose(3, 80)), (None, prose(4, 80)),
             (7, prose(5, 80)), (7, prose(6, 80)), (8, None)]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows[1:]))
    assert corpus_pipeline.keep_distinct(spark, docs.limit(0), "").count() == 0
