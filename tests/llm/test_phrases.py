"""Collocations against direct counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cartwright.llm import phrases
from cartwright.llm.phrases import collocations
from tests.llm.texts import odd_rows


def counted(rows, min_count, top):
    """All collocations by counting every phrase of every text."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        many = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        rows = []
        for phrase, a in many.items():
            if any(5 * b >= 4 * a for longer, b in many.items() if len(longer) > len(phrase) and any(
                    longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))):
                continue
            score, _, l, r = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]],
                                  own[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def texts(seed=1, count=60):
    """Made-up texts in which some words often follow each other."""
    picker = random.Random(seed)
    words = ["green", "Lamp", "of", "the", "sea", "x'y", "größe", "\x1c"]
    rows = []
    for i in range(count):
        text = ""
        for _ in range(picker.randrange(40)):
            text += picker.choice(["New York city", "new york", "a b c d e", *words, *words])
            text += picker.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n", "!"])
        rows.append((text, picker.choice(["en", "en", "de", None])))
    return [*rows, *rows[:5], (None, "en"), ("", None), ("one " * 300, "fr")]


@pytest.mark.parametrize("budget", [1 << 20, 40, 7])
def test_collocations(spark, budget):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = collocations(docs, min_count=8, top=15, budget=budget).collect()
    assert sorted(map(tuple, got)) == counted(rows, 8, 15)
    assert {r.lang for r in got} == {"en", "de", "fr", "und"}


def test_texts_are_cut_between_pieces_only(monkeypatch):
    langs, found = ["en", "de", "en"], []
    for size in (1, 5, 1000):
        monkeypatch.setattr(phrases, "PORTION", size)
        words = {}
        for lang, part in phrases.portions(langs, ["One two. three four", "x", "five six,seven\n\neight"]):
            words.setdefault(lang, []).extend(b" ".join(part).split(phrases.END))
        found.append({lang: [p.split() for p in parts if p.strip()] for lang, parts in words.items()})
    assert found[0] == found[1] == found[2] == {
        "en": [[b"one", b"two"], [b"three", b"four"], [b"five", b"six"], [b"seven"], [b"eight"]], "de": [[b"x"]]}


def test_frequent_prefixes_are_extended(spark):
    docs = spark.createDataFrame(texts(), "text string, lang string")
    words = phrases.count_words(docs, 0)
    assert len(phrases.frequent_prefixes(docs, words, 0, 40)) > words.where("n > 40").count() > 0
    assert len(phrases.frequent_prefixes(docs, words, 0, 10**6)) == 0


def test_codes_are_dealt_anew_if_two_words_share_one(spark, monkeypatch):
    plain = phrases.count_words

    def clashing(documents, seed):
        found = plain(documents, seed)
        return found.selectExpr("lang", "word", "code % 3 AS code", "n") if seed == 0 else found

    monkeypatch.setattr(phrases, "count_words", clashing)
    rows = texts(count=20)
    got = collocations(spark.createDataFrame(rows, "text string, lang string"), min_count=8, top=15).collect()
    assert sorted(map(tuple, got)) == counted(rows, 8, 15)


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    rows = [(r.text, r.lang) for r in odd.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations(odd, min_count=3, top=9).collect())) == counted(rows, 3, 9)
    assert collocations(odd.limit(0)).count() == 0
