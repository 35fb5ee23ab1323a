"""Every stage of the corpus pipeline on made-up documents, and all of them in a row."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of the nine northern harbours froze first in the long winter of that year"
# A made-up credential.
SECRET = "password: hunter2hunter2"
LEAK = f"{prose(2, 40)} {ITEM} {prose(3, 40)}"
TEXTS = [(1, prose(1, 60)), (2, LEAK), (3, f"{prose(4, 50)} {SECRET} {prose(5, 50)}"), (4, None), (5, ""), (6, "too short"),
         (7, "again and again " * 50), (None, prose(6, 70)), (8, "#$% " * 60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(
        os.path.join(path, "benchmark.parquet"))
    return path


def docs(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts], SCHEMA)


def left(df):
    assert df.columns == corpus_pipeline.COLUMNS
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_good_texts_stay(spark, folder):
    good = [row for row in TEXTS if row[0] in (1, 2, 3, None)]
    assert left(corpus_pipeline.keep_good(spark, docs(spark, TEXTS + TEXTS), folder)) == sorted(good + good, key=repr)


def test_texts_with_test_items_go(spark, folder):
    clean = [row for row in TEXTS if row[1] != LEAK]
    assert left(corpus_pipeline.keep_unseen(spark, docs(spark, TEXTS + TEXTS), folder)) == sorted(clean + clean, key=repr)


def test_secrets_are_replaced_and_the_rest_is_unchanged(spark, folder):
    got = corpus_pipeline.hide_secrets(spark, docs(spark, TEXTS), folder)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())
    texts = dict(left(got))
    assert "hunter2" not in texts[3] and texts[3].startswith(prose(4, 50)) and texts[3].endswith(prose(5, 50))
    assert {i: text for i, text in texts.items() if i != 3} == {i: text for i, text in TEXTS if i != 3}


def test_all_stages_in_a_row(spark, folder, tmp_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for name, texts in {"full": TEXTS + TEXTS, "empty": []}.items():
        place = str(tmp_path / name)
        docs(spark, texts).write.parquet(os.path.join(place, "documents.parquet"))
        spark.read.parquet(os.path.join(folder, "benchmark.parquet")).write.parquet(os.path.join(place, "benchmark.parquet"))
        got = {r.doc_id: (list(r.ids), r.n_tokens) for r in corpus_pipeline.run(spark, place).collect()}
        assert got.keys() == ({1, 3, None} if texts else set())
        for doc in got.keys() - {3}:
            ids = library.encode(dict(TEXTS)[doc])
            assert got[doc] == (ids, len(ids))
