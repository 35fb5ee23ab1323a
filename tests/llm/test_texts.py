"""Operators that look at one text at a time, against direct versions and the tokenizer's library."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.llm.decontamination import find_test_items
from cartwright.llm.language import language_dictionaries, predict_language
from cartwright.llm.quality import judge_quality, rule_order
from cartwright.llm.secrets import BASE62, find_secrets, redact, secret_spans
from tests.llm.texts import documents, odd_rows, prose, with_repeats


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_benchmark_passages_are_found(spark, block_bytes):
    items = [("b", prose(1, 14)), ("a", "Stone, lamp!"), ("c", None), ("d", "..."), (None, "river river river"),
             ("e", prose(2, 12))]
    texts = {1: f"so {prose(1, 14).encode().upper().decode()}; end", 2: prose(3, 50) + "\nstone--LAMP", 3: prose(3, 30),
             4: "river river river river", 5: None, 6: "stone lamps", 7: " ".join(prose(2, 12).split()[:9]),
             8: f"{prose(1, 14)} {prose(2, 12)} stone lamp"}
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r.leaks for r in find_test_items(documents(spark, list(texts.items())), table,
                                                     block_bytes=block_bytes).collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for doc, text in texts.items():
        own, hit, named = words(text), set(), set()
        for item, passage in items:
            asked = words(passage)
            for i in range(max(len(asked) - 10, 0) + 1 if asked else 0):
                window = asked[i:i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named.add(item)
        assert (got[doc].n_words, got[doc].n_hit, got[doc]["items"]) == (
            len(own), len(hit), sorted(named - {None})), text
    assert got[1].n_hit == 14 and got[6].n_hit == 0


def test_token_ids_match_the_library():
    from sentencepiece import SentencePieceProcessor

    model = tokens.default_model()
    library, table = SentencePieceProcessor(model_file=model), tokens.PieceTable(model)
    picker = random.Random(4)
    parts = ["a", "th", "in", " ", "  ", "\n", "\t", "7", "é", "漢", "\U0001F600", "▁", "\u0301", "\x00", "--", "The", "²."]
    texts = ["", " ", "<s>", *(prose(i, 40) for i in range(50)),
             *("".join(picker.choices(parts, k=picker.randrange(40))) for _ in range(3000))]
    for text in texts:
        ids = library.encode(text)
        assert table.encode(text) == ids, text
        assert table.decode(ids) == library.decode(ids)


def test_token_columns_round_trip(spark):
    model = tokens.ship_model(spark)
    rows = odd_rows(spark).select("doc_id", "text", tokens.encode("text", model).alias("ids")).withColumn(
        "back", tokens.decode("ids", model)).collect()
    assert all(r.back == (r.text or "") for r in rows)
    assert all(r.ids == [] for r in rows if not r.text)


def test_secrets_match_plain_patterns():
    kinds = {
        "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    # Made-up credentials and fragments of them.
    parts = ["password", "Token", "secret", "API_KEY", "apikey", "=", ":", " ", '"', "hunter2hunter2", "abc",
             "AKIA", "AKIAABCDEFGH234567", "deadbeef" * 4, "0f", "é", "\u212a", "\n", "İ"]
    picker = random.Random(8)
    for _ in range(3000):
        text = "".join(picker.choices(parts, k=picker.randrange(14)))
        expected = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, holds)) in enumerate(kinds.items())
                    for m in re.finditer(pattern, text) if holds(m)]
        assert find_secrets(text) == [(k, a, b) for a, _, k, b in sorted(expected)], text


def test_tokens_with_checksums():
    body = "".join(random.Random(1).choices(BASE62, k=30))  # a made-up token
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = BASE62[digit] + check
    assert find_secrets(f"see ghp_{body}{check}.") == [("hosting", 4, 44)]
    assert find_secrets(f"npm_{body}{check}") == [("package", 0, 40)]
    wrong = ("0" if check[0] != "0" else "1") + check[1:]
    assert find_secrets(f"see ghp_{body}{wrong}.") == []


def test_secrets_are_redacted(spark):
    # Made-up credentials.
    rows = [(1, "a password=hunter2hunter2 b"), (2, None), (3, f"token: {'ab12' * 10}!"), (4, "")]
    got = documents(spark, rows).select("doc_id", redact("text").alias("t"), secret_spans("text").alias("s"))
    got = {r.doc_id: (r.t, len(r.s)) for r in got.collect()}
    assert got == {1: ("a [secret] b", 1), 2: (None, 0), 3: ("[secret]!", 2), 4: ("", 0)}


def test_rules_run_in_order_of_rejections_per_cost(spark):
    texts = spark.range(400).select((F.col("id") % 10).alias("n"), F.repeat(F.lit("some words "), 400).alias("text"))
    slow = F.length(F.regexp_replace("text", "[aeiou]+", "")) > 0
    rules = {"slow and rare": slow & (F.col("n") == 0), "slow": slow & (F.col("n") < 5), "never": F.col("n") < 0,
             "cheap": F.col("n") < 5}
    for _ in range(3):
        assert rule_order(texts, rules) == ["cheap", "slow", "slow and rare", "never"]


def test_quality_measures(spark):
    texts = [prose(1, 60), "same line here\n" * 9 + "end", "one two three four five six seven eight " * 3, None,
             "", " \n ", prose(2, 25) + " # * $$ |", f"{prose(3, 30)}\n\n \n{prose(3, 30)}", "NO!! " * 30, "a b " * 4]
    got = {r.doc_id: r for r in judge_quality(documents(spark, list(enumerate(texts)))).collect()}
    for doc, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert got[0].kept and not got[6].kept


def test_new_words_are_judged_alike_in_texts_of_any_length(spark):
    few = random.Random(6)
    texts = [prose(1, 900), prose(1, 30_000), *(" ".join(few.choices(prose(2, 60).split(), k=n)) for n in (900, 30_000))]
    got = judge_quality(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, True), (False, True), (False, False), (False, False)]


def test_languages_of_held_out_texts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    rows = spark.read.parquet(path)
    held_out = F.col("doc_id") % 3 == 0
    found = rows.where(held_out).select("lang", predict_language(
        "text", language_dictionaries(rows.where(~held_out))).alias("r")).select("lang", "r.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_without_letters_or_learned_texts(spark):
    rows = documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the lamp")])
    learned = language_dictionaries(rows.withColumn("lang", F.lit("en")))
    for dictionaries, last in ((learned, "en"), ({}, "und")):
        got = rows.select("doc_id", predict_language("text", dictionaries).alias("r")).orderBy("doc_id").collect()
        assert [r.r.lang_pred for r in got] == ["und", "und", "und", last]


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    items = spark.createDataFrame([("a", prose(7, 20))], "item_id string, text string")
    for rows, size in ((odd, 13), (odd.limit(0), 0)):
        assert judge_quality(rows).count() == size
        found = find_test_items(rows, items)
        assert len(found.collect()) == size
        assert find_test_items(rows, items.limit(0)).where("leaks.n_hit > 0").count() == 0
        assert len(rows.select(secret_spans("text"), redact("text"), predict_language(
            "text", {"en": b"lamp river"})).collect()) == size
    assert {r.doc_id for r in find_test_items(odd, items).where("leaks.n_hit > 0").collect()} == {7, 8, None}
    assert with_repeats()
