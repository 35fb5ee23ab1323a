"""Alignment of two tokenizers against the libraries' tokens of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from cartwright.llm.alignment import Aligner, align, alignment_support
from tests.llm.texts import documents, odd_rows, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*FILES)


def grouped(aligner, text):
    """Groups of a text by comparing all offsets where tokens end."""
    if not text:
        return []
    ids = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelled = [[aligner.a_bytes[i] for i in ids[0]], [aligner.b_bytes[i] for i in ids[1]]]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in spelled]
    groups, begin = [], 0
    for end in ends[0]:
        if end in ends[1]:
            groups.append([[i for i, at in zip(ids[k], ends[k]) if begin < at <= end] for k in (0, 1)])
            begin = end
    return groups


def expected(aligner, rows):
    found = [(doc, grouped(aligner, text)) for doc, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for doc, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
                    sha256(written.encode()).hexdigest() if groups else ""))
    return out


def test_groups_cover_the_same_bytes():
    assert align([1, 2, 3], [4, 5], [2, 1, 2], [3, 2]) == [([1, 2], [4]), ([3], [5])]
    assert align([1], [4, 5], [3], [1, 2]) == [([1], [4, 5])]


def test_documents_are_aligned(spark, aligner):
    picker = random.Random(8)
    signs = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "é", "<|endoftext|>", "<s>", "▁", "\x00", "\xa0", "12", ".", "漢字", "🙂"]
    rows = [(i, "".join(picker.choice(signs) for _ in range(picker.randrange(12)))) for i in range(300)]
    rows += [(1000 + i, prose(i, 30)) for i in range(20)]
    got = alignment_support(documents(spark, rows), *FILES).collect()
    assert sorted(map(tuple, got)) == expected(aligner, rows)


def test_odd_rows_and_empty_tables(spark, aligner):
    odd = odd_rows(spark).where("doc_id IS NULL OR doc_id NOT IN (5, 10)")
    rows = [tuple(r) for r in odd.select("doc_id", "text").collect()]
    got = alignment_support(odd, *FILES).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(aligner, rows)))
    assert alignment_support(odd_rows(spark), *FILES).count() == 13
    assert alignment_support(odd.limit(0), *FILES).count() == 0


def test_forgotten_stretches_are_aligned_again(aligner, monkeypatch):
    texts = [prose(i % 7, 40) for i in range(40)]
    expected = aligner.align_texts(texts)
    monkeypatch.setattr("cartwright.llm.alignment.REMEMBERED", 60)
    fresh = Aligner(*FILES)
    assert [fresh.align_texts([text])[0] for text in texts] == expected
    assert len(fresh.known) < 200
