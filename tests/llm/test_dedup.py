"""Passage, string and near-duplicate removal against direct versions."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartwright.llm import suffix_array
from cartwright.llm.blocks import shard_cuts, unpack
from cartwright.llm.exact_dedup import (PART, QUEUED, anchor_counts, find_stretches, remove_repeated_strings,
                                        sorting_parts, stretches, string_packets)
from cartwright.llm.simhash import links, near_duplicate_groups, posting_positions, shared_bytes
from cartwright.llm.substring_dedup import level_lengths, remove_repeats
from tests.llm.texts import documents, odd_rows, prose, with_repeats


def covered(items: list, length: int, late: list[int]) -> list[bool]:
    marks = [False] * len(items)
    for start in late:
        marks[start:start + length] = [True] * length
    return marks


@pytest.mark.parametrize("length, block_bytes", [(13, 300), (13, 1 << 20), (50, 300), (50, 1 << 20), (20, 300)])
def test_repeated_words_are_removed(spark, monkeypatch, length, block_bytes):
    monkeypatch.setattr("cartwright.llm.blocks.store_blocks.__defaults__", (block_bytes,))
    rows, first = with_repeats(), {}
    split = {doc: text.split() for doc, text in rows}
    for doc, words in sorted(split.items()):
        for i in range(len(words) - length + 1):
            first.setdefault(tuple(words[i:i + length]), doc)
    got = {r.doc_id: r for r in remove_repeats(documents(spark, rows), length).collect()}
    assert sum(r.n_removed for r in got.values()) > 100
    for doc, words in split.items():
        late = [i for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < doc]
        kept = " ".join(w for w, gone in zip(words, covered(words, length, late)) if not gone)
        assert got[doc].kept_text == kept
        assert got[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert got[doc].n_words == len(words) and got[doc].n_removed == len(words) - len(kept.split())


def test_long_words_that_differ_everywhere_are_no_repeats(spark):
    # Polynomial hashes modulo a power of two can't tell this made-up word from the same with both letters swapped.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows = [(1, " ".join([word] * 13)), (2, " ".join([word.translate({97: "b", 98: "a"})] * 13))]
    assert [r.n_removed for r in remove_repeats(documents(spark, rows)).collect()] == [0, 0]


def test_level_lengths_double_up_to_the_asked_length():
    assert level_lengths(13, 7) == [7, 13]
    assert level_lengths(50, 7) == [7, 14, 28, 50]
    assert level_lengths(5, 7) == [5]


@pytest.mark.parametrize("block_bytes, limits", [(300, {}), (1 << 20, {}), (300, {"crowd": 2, "part_bytes": 500}),
                                                 (5000, {"crowd": 0}), (1 << 20, {"crowd": 3, "part_bytes": 1})])
def test_repeated_strings_are_removed(spark, block_bytes, limits):
    line = "a short line that stands in many different surroundings"
    rows = [*with_repeats(), (1000, "abcdefghij" * 30), (1001, "-" * 250),
            *((2000 + i, f"{prose(i % 25, 9)} {line} {prose(i, 9)}") for i in range(30))]
    got = {r.doc_id: r for r in remove_repeated_strings(documents(spark, rows), block_bytes=block_bytes, **limits).collect()}
    seen = set()
    for doc, text in sorted(rows):
        data, late = text.encode(), []
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                late.append(i)
            seen.add(data[i:i + 100])
        gone = covered(list(data), 100, late)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall("1+", "".join("1" if g else "0" for g in gone)))
        r = got[doc]
        assert (bytes(r.kept), r.n_removed, r.n_spans) == (kept, len(data) - len(kept), spans)


def test_strings_of_one_anchor_spread_over_shards():
    line = "a short line that stands in many different surroundings"
    texts = [f"{prose(i, 9)} {line} {prose(100 + i, 9)}".encode() for i in range(200)]
    ids = np.arange(len(texts))
    found = stretches(texts, find_stretches(texts, 100, 32), 100, 32)
    anchors, counts = anchor_counts(found)
    part = np.flatnonzero(found["anchor"] == anchors[counts.argmax()])
    sizes = [len(unpack(row[2], np.uint64)) for row in string_packets(found, ids, part, 100, 8)]
    assert len(part) > 50 and len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_anchors_spread_evenly_over_shards():
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 123, 5000, np.uint8)) for _ in range(20)]
    anchors, _ = anchor_counts(stretches(texts, find_stretches(texts, 100, 32), 100, 32))
    sizes = np.diff(np.r_[0, shard_cuts(anchors, 8), len(anchors)])
    assert len(anchors) > 2000 and max(sizes) < 1.3 * np.mean(sizes)


def test_sorting_parts_are_bounded_and_keep_anchors_whole():
    anchors, sizes = np.array([5, 1, 5, 2, 3, 1, 4] * 20), np.full(140, 10)
    parts = sorting_parts(np.arange(140), anchors, sizes, 300)
    assert sorted(np.concatenate(parts).tolist()) == list(range(140))
    assert sum(len(set(anchors[p].tolist())) for p in parts) == 5
    assert max(sizes[p].sum() for p in parts) <= 300 + 400


@pytest.mark.parametrize("in_memory, batch", [(1 << 20, 1 << 20), (4, 3)])
def test_suffixes_are_sorted_with_common_prefixes(monkeypatch, in_memory, batch):
    monkeypatch.setattr(suffix_array, "BATCH", batch)
    random = np.random.default_rng(5)
    for _ in range(60):
        text = np.r_[random.integers(1, random.integers(2, 6), random.integers(1, 70)), 0].astype(np.uint8)
        data = text.tobytes()
        order, common = suffix_array.sort_suffixes(text, 100, in_memory, names_in_memory=in_memory)
        assert order.tolist() == sorted(range(len(data) - 1), key=lambda i: data[i:], reverse=True)
        for a, b, shared in zip(order, order[1:], common[1:]):
            assert data[a:a + shared] == data[b:b + shared]
            assert data[a + shared:a + shared + 1] != data[b + shared:b + shared + 1]


def test_parts_of_usual_size_are_sorted_on_disk(monkeypatch):
    mapped, plain = [], np.memmap
    monkeypatch.setattr(np, "memmap", lambda *args, **named: mapped.append(named["shape"]) or plain(*args, **named))
    text = np.r_[np.random.default_rng(1).integers(1, 250, PART), 0].astype(np.uint8)
    order, common = suffix_array.sort_suffixes(text, 100, QUEUED)
    assert len(order) == PART == len(common) and max(mapped)[0] > PART // 4
    data = text.tobytes()
    assert all(data[a:a + 9] >= data[b:b + 9] for a, b in zip(order[::999], order[1::999]))


def test_near_duplicates_are_grouped(spark):
    rows, marks = with_repeats(80), {}
    for doc, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
        marks[doc] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {doc: doc for doc in marks}
    for a, b in list(combinations(sorted(marks), 2)) * 3:
        if (marks[a] ^ marks[b]).bit_count() <= 4:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {doc: (f"{mark:016x}", group[doc]) for doc, mark in marks.items()}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("shared", range(9))
def test_some_posting_list_holds_every_pair_with_enough_shared_bytes(shared):
    lists = [set(places) for places in posting_positions(shared)]
    assert all(any(places <= set(case) for places in lists) for case in combinations(range(8), shared))


@pytest.mark.parametrize("distance", [0, 3, 4, 6])
def test_fingerprint_links_join_what_is_close(spark, distance):
    pick = np.random.default_rng(distance)
    marks = pick.integers(-2 ** 63, 2 ** 63 - 1, 40).tolist()
    for mark in marks * 3:
        flips = pick.choice(63, pick.integers(1, 8), replace=False)
        marks.append(mark ^ sum(1 << int(b) for b in flips))
    marks = sorted({*marks, 0, -1, 1})
    rows = spark.createDataFrame([(m, m) for m in marks], "node long, fingerprint long")
    got = [tuple(r) for r in links(rows, distance).collect()]
    close = [(a, b) for a, b in combinations(marks, 2) if ((a ^ b) % 2 ** 64).bit_count() <= distance]
    assert {tuple(sorted(pair)) for pair in got} <= set(close)

    def groups(pairs):
        group = {m: m for m in marks}
        for _ in marks:
            before = dict(group)
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
            if group == before:
                return group
        return group

    assert groups(got) == groups(close)


def test_shared_bytes_are_counted():
    pairs = np.array([0, 1, 0x80, 0x0100_0000_0000_00FF, 2 ** 64 - 1, 0x8040_2010_0804_0201], np.uint64)
    assert shared_bytes(pairs).tolist() == [8, 7, 7, 6, 0, 0]


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_strings, near_duplicate_groups])
def test_odd_rows_and_empty_tables(spark, operator):
    odd = odd_rows(spark)
    rows = operator(odd).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted(
        (r.doc_id is None, r.doc_id or 0) for r in odd.select("doc_id").collect())
    assert operator(odd.limit(0)).count() == 0
