"""Removal of repeated word passages by level-wise doubling.

Windows of a few words are compared across the corpus first. Only where a window repeats can a
longer one repeat, so the windows repeated at one length alone are extended to twice that length,
until the asked length is reached or no candidates survive.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from cartwright.llm.blocks import (PACKET, answer_keys, answered_keys, contains, dealt, key_packets,
                                   least_holder, open_block, per_block, shards_of, store_blocks,
                                   with_answers)
from cartwright.llm.hashing import WordCodes, join_hashes
from cartwright.llm.tables import NO_ID, stored

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def level_lengths(words: int, first: int) -> list[int]:
    """Window lengths from ``first`` on, each at most twice the one before, ending at ``words``."""
    lengths = [min(first, words)]
    while lengths[-1] < words:
        lengths.append(min(2 * lengths[-1], words))
    return lengths


def block_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document position of every word of a block."""
    codes = word_codes()
    hashed = [codes.of(text.split()) for text in texts]
    return np.concatenate(hashed), np.repeat(np.arange(len(texts)), [len(h) for h in hashed])


@lru_cache(maxsize=1)
def word_codes() -> WordCodes:
    """The worker's words."""
    return WordCodes()


def window_hashes(words: np.ndarray, owner: np.ndarray, lengths: list[int]) -> list[tuple]:
    """For each length: hashes of the windows and a mask of those inside one document.

    A window is identified by two shorter windows, which overlap where the length is less than
    double. Which ones depends on ``lengths``, so only hashes from equal lists can be compared.
    """
    out, have, hashes = [], 1, words
    for length in sorted({*doubling(lengths[0]), *lengths}):
        if length > have:
            step = length - have
            hashes = join_hashes(hashes[:len(hashes) - step], hashes[step:])
            have = length
        if length in lengths:
            out.append((hashes, owner[:len(hashes)] == owner[len(owner) - len(hashes):]))
    return out


def doubling(length: int) -> list[int]:
    steps = [length]
    while steps[-1] > 1:
        steps.append((steps[-1] + 1) // 2)
    return steps


def remove_repeats(documents: DataFrame, words: int = 13, first: int = 7) -> DataFrame:
    """Remove every word covered by a ``words``-long window that a smaller doc_id holds too.

    Words are runs without ASCII white space; windows never cross documents and are judged on the
    input. Returns doc_id, n_words, n_removed, kept_sha256 (kept words joined by one space) and
    kept_text. Null texts have no words; texts shorter than a window lose nothing; rows sharing an
    id don't count as earlier than each other; a null id comes before all others and stays null.
    Columns other than doc_id and text are ignored.
    """
    blocks = store_blocks(documents, "substring_dedup")
    shards, lengths = shards_of(blocks), level_lengths(words, first)
    answers = None
    for level, length in enumerate(lengths):
        last = level == len(lengths) - 1

        def windows(block, payload, known=None, level=level, length=length, last=last):
            ids, texts = open_block(payload)
            hashed, owner = block_words(texts)
            if len(hashed) < length:
                return []
            levels = window_hashes(hashed, owner, lengths[max(level - 1, 0):level + 1])
            hashes, inside = levels[-1]
            if level:
                shorter, within = levels[0]
                alive = within & repeated(shorter, within, ids[owner], known)
                step = length - lengths[level - 1]
                inside = inside & alive[:len(hashes)] & alive[step:step + len(hashes)]
            keys, least, _ = least_holder(hashes[inside], ids[owner[:len(hashes)]][inside])
            # Only the last level asks who holds a window first.
            return key_packets(block, keys, least if last else np.zeros_like(least), shards)

        source = blocks if answers is None else with_answers(blocks, answers)
        answers = stored(answer_keys(dealt(per_block(source, windows, PACKET), shards), earlier=last),
                         "substring_dedup")

    def cut(block, payload, known):
        ids, texts = open_block(payload)
        hashed, owner = block_words(texts)
        removed = np.zeros(len(hashed) + 1, np.int64)
        if len(hashed) >= words:
            # Built from the same shorter windows as the answered keys, which equal them only then.
            hashes, inside = window_hashes(hashed, owner, lengths[-2:])[-1]
            at = np.flatnonzero(inside)
            hashes, docs = hashes[at], ids[owner[at]]
            keys, least, _ = least_holder(hashes, docs)
            late = contains(answered_keys(known), hashes)
            if len(keys):
                late |= docs > least[np.searchsorted(keys, hashes)]
            np.add.at(removed, at[late], 1)
            np.add.at(removed, at[late] + words, -1)
        keep = np.cumsum(removed[:-1]) == 0
        ends = np.cumsum(np.bincount(owner, minlength=len(ids)))
        rows, begin = [], 0
        for doc, text, end in zip(ids.tolist(), texts, ends.tolist()):
            mask = keep[begin:end]
            kept = b" ".join(compress(text.split(), mask.tolist()))
            rows.append((None if doc == NO_ID else doc, end - begin, int((~mask).sum()),
                         hashlib.sha256(kept).hexdigest(), kept.decode()))
            begin = end
        return rows

    return per_block(with_answers(blocks, answers), cut, RESULT)


def repeated(hashes: np.ndarray, inside: np.ndarray, docs: np.ndarray, known) -> np.ndarray:
    """Windows that occur in another document, of this block or of another."""
    alive = contains(answered_keys(known), hashes)
    keys, least, most = least_holder(hashes[inside], docs[:len(hashes)][inside])
    return alive | contains(keys[least != most], hashes)
