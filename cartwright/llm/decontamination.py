"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The search moves through the text by whole steps: a table says for each block of bytes how far
back it lies at least from the end of any test string, so most positions are never looked at.
Where a block ends a test string's opening part, the strings filed under that block are compared
directly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import stored

QUERY_BYTES = 8 << 20
LEAKS = "struct<n_words:long,n_hit:long,items:array<string>,hit:binary>"
BLOCK, TABLE_BITS, LANE, TEXTS = 8, 20, 4096, 256
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE, BORDER = 32, 1

FOLD = np.full(256, SPACE, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLD[_first:_last + 1] = np.arange(_first, _last + 1)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


class PatternGroup:
    """Search tables for test strings of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.least = min(map(len, patterns))
        self.block = min(BLOCK, self.least)
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns), np.uint8)
        heads = heads.reshape(len(patterns), self.least)
        self.shifts = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.int32)
        for end in range(self.block, self.least + 1):
            codes = self.codes(heads[:, end - self.block:end])
            np.minimum.at(self.shifts, codes, self.least - end)
        self.buckets = defaultdict(list)
        for i, code in enumerate(codes.tolist()):
            self.buckets[code].append(i)

    def codes(self, blocks: np.ndarray) -> np.ndarray:
        """Table places of the blocks (one per row)."""
        padded = np.zeros((len(blocks), 8), np.uint8)
        padded[:, :self.block] = blocks
        mixed = padded.view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(start, pattern) of all occurrences; stretches of the text are searched side by side."""
        if len(text) < self.least:
            return
        data = text.tobytes()
        blocks = np.lib.stride_tricks.sliding_window_view(text, self.block)
        at = np.arange(self.least, len(text) + 1, LANE)  # ends of the part looked at
        stop = np.minimum(at + LANE, len(text) + 1)
        while len(at):
            codes = self.codes(blocks[at - self.block])
            shift = self.shifts[codes]
            for end, code in zip(at[shift == 0].tolist(), codes[shift == 0].tolist()):
                start = end - self.least
                for i in self.buckets.get(code, ()):
                    if data.startswith(self.patterns[i], start):
                        yield start, i
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]


class TestStrings:
    """Windows of test items, searchable in texts."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners = defaultdict(set)
        for item, text in items:
            words = WORD.findall(ascii_lower(text))
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[b" ".join(words[i:i + window]) + b" "].add(item)
        sizes = defaultdict(list)
        for pattern in owners:
            sizes[len(pattern).bit_length()].append(pattern)
        self.groups = [PatternGroup(patterns) for patterns in sizes.values()]
        self.owners = dict(owners)

    def find(self, texts: list[bytes]) -> list[tuple[int, np.ndarray, set]]:
        """For each text: number of words, mask of the words inside a match, matching items."""
        sizes = np.array([len(t) + 2 for t in texts], np.int64)
        joined = b"".join(t + b"  " for t in texts)
        text = FOLD[np.frombuffer(joined, np.uint8)]
        borders = np.cumsum(sizes) - 1
        text[borders] = BORDER
        text = text[(text != SPACE) | np.r_[False, text[:-1] > SPACE]]
        starts = np.flatnonzero((text > SPACE) & np.r_[True, text[:-1] <= SPACE])
        borders = np.flatnonzero(text == BORDER)
        counts = np.diff(np.r_[0, np.searchsorted(starts, borders)])
        hits, found = np.zeros(len(starts) + 1, np.int64), [set() for _ in texts]
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        for group in self.groups:
            for start, i in group.search(text):
                if is_start[start]:
                    word = int(np.searchsorted(starts, start))
                    hits[word] += 1
                    hits[word + group.patterns[i].count(b" ")] -= 1
                    found[int(np.searchsorted(borders, start))] |= self.owners[group.patterns[i]]
        covered = np.split(np.cumsum(hits[:-1]) > 0, np.cumsum(counts)[:-1])
        return list(zip(counts.tolist(), covered, found))


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def query_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The test items in lists of about ``block_bytes``, which bounds what is sent to every task."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_test_items(documents: DataFrame, items: DataFrame, window: int = 10,
                    block_bytes: int = QUERY_BYTES) -> DataFrame:
    """Add a struct column ``leaks``: n_words, n_hit, items (sorted item_ids), hit (a bit per word).

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. A
    document word is hit where it lies inside an occurrence of ``window`` consecutive words of an
    item; an item with fewer words counts whole. ``items`` has item_id and text and is searched in
    blocks of about ``block_bytes``. Null and wordless texts have no words and no windows; hits of
    an item without an id count, but name no item. An existing ``leaks`` column is replaced, all
    others are kept.
    """
    blocks = query_blocks(items.select(F.col("item_id").cast("string"), "text"), block_bytes)
    found = documents.withColumn("leaks", F.lit(None).cast(LEAKS))
    block, following = next(blocks, []), next(blocks, None)
    while following is not None:
        found = stored(search_block(found, TestStrings(block, window)), "decontamination")
        block, following = following, next(blocks, None)
    return search_block(found, TestStrings(block, window))


def search_block(documents: DataFrame, strings: TestStrings) -> DataFrame:
    """Add what one block of test items hits to the ``leaks`` of the documents."""
    tables = documents.sparkSession.sparkContext.broadcast(strings)

    @F.pandas_udf(LEAKS)
    def search(text: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows, values = [], [(t or "").encode() for t in text]
        for begin in range(0, len(values), TEXTS):
            rows += tables.value.find(values[begin:begin + TEXTS])
        out = []
        for (n, covered, items), hit, known in zip(rows, before["hit"], before["items"]):
            if hit is not None:
                covered = covered | np.unpackbits(np.frombuffer(hit, np.uint8), count=n).astype(bool)
                items = items | set(known)
            out.append((n, int(covered.sum()), sorted(items - {None}), np.packbits(covered).tobytes()))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "hit"])

    return documents.withColumn("leaks", search("text", "leaks"))
