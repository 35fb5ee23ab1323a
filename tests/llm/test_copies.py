"""Exact copies of whole texts against direct grouping."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cartwright.llm.exact_copies import Trie, exact_copies
from tests.llm.texts import documents, odd_rows, with_repeats


def grouped(rows):
    """doc_id, keep_id, group_size, kept and digest of every row; a null id is the smallest."""
    plain = [re.sub(r"[ \t-\r]+", " ", text or "") for _, text in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    first = {}
    for i in order:
        first.setdefault(plain[i], i)
    return [(doc, rows[first[text]][0], plain.count(text), first[text] == i, hashlib.sha256(text.encode()).hexdigest())
            for i, ((doc, _), text) in enumerate(zip(rows, plain))]


@pytest.mark.parametrize("limit", [0, 3000, 1 << 20])
def test_copies_are_grouped(spark, limit):
    rows = with_repeats(80)
    rows += [(1000 + i, text.replace(" ", " \n\t ")) for i, (_, text) in enumerate(rows[:20])]
    rows += [(2000 + i, "the same text") for i in range(50)] + [(3000, "the same text "), (3001, "the same tex")]
    got = exact_copies(documents(spark, rows).repartition(7), limit).collect()
    assert sorted(map(tuple, got)) == sorted(grouped(rows))


def test_trie_keeps_every_text_and_its_smallest_identifier():
    picker, trie, want = random.Random(4), Trie(), {}
    for i in range(3000):
        text = bytes(picker.choice(b"ab") for _ in range(picker.randrange(12)))
        first = (picker.randrange(100), i)
        least, copies = want.get(text, (first, 0))
        want[text] = (min(least, first), copies + 1)
        trie.insert(text, first, 1)
    largest = list(trie.take_largest())
    assert len({t[0] for t, *_ in largest}) == 1
    rest = list(trie.take_all())
    assert {t: (first, copies) for t, first, copies in largest + rest} == want
    assert len(largest) + len(rest) == len(want) and trie.size() == 0


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    rows = [tuple(r) for r in odd.select("doc_id", "text").collect()]
    got = [tuple(r) for r in exact_copies(odd).collect()]
    # Which of the rows that share the smallest id is kept is open, that it is one of them is not.
    assert sorted(map(repr, got)) == sorted(map(repr, grouped(rows)))
    assert exact_copies(odd.limit(0)).count() == 0
