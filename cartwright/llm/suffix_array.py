"""Suffix sorting by recursive induction, with queues and results on disk where they are large.

The suffixes that start a rising stretch (a falling symbol stands before them) are sorted first,
by naming the pieces between them and sorting the shorter text of names the same way. Two sweeps
then induce the order of all others: a sweep takes suffixes in order from a priority queue and
puts each one's predecessor back under its first symbol. Suffixes reach a symbol's part of the
queue in order already, so each part is read first in, first out, and the queue is one sequentially
used file. The length of the common prefix with the suffix before travels along: a predecessor's is
one more than the least among the suffixes taken since its neighbour.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

from cartwright.llm.hashing import BASE, INVERSE, mix, powers

IN_MEMORY = 8 << 20  # entries up to which an array is kept in memory
NAMES = 8 << 20  # names up to which a text of names is sorted by doubling instead of another induction
BATCH = 1 << 20


def scratch(size: int, dtype, in_memory: int) -> np.ndarray:
    """An array in memory, or mapped to an unnamed spill file in Spark's local folder."""
    if size <= in_memory:
        return np.zeros(size, dtype)
    folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with tempfile.TemporaryFile(dir=folder) as file:
        return np.memmap(file, dtype, "w+", shape=(size,))


class SymbolQueue:
    """Priority queue of (suffix, source) by first symbol, then by arrival."""

    def __init__(self, symbols: np.ndarray, alphabet: int, in_memory: int):
        counts = np.bincount(symbols, minlength=alphabet)
        self.tail = np.cumsum(counts) - counts
        self.head = self.tail.copy()
        self.suffixes = scratch(len(symbols), np.int64, in_memory)
        self.sources = scratch(len(symbols), np.int64, in_memory)

    def push(self, symbols: np.ndarray, suffixes: np.ndarray, sources: np.ndarray) -> None:
        if not len(symbols):
            return
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        counts = np.diff(np.r_[first, len(symbols)])
        places = np.arange(len(symbols)) + np.repeat(self.tail[symbols[first]] - first, counts)
        self.suffixes[places] = suffixes[order]
        self.sources[places] = sources[order]
        self.tail[symbols[first]] += counts

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        begin = self.head[symbol]
        self.head[symbol] = end = min(self.tail[symbol], begin + BATCH)
        return self.suffixes[begin:end], self.sources[begin:end]


def sweep(text, wanted, seeds, seed_common, symbols, depth, in_memory):
    """Take the ``seeds`` and all suffixes induced from them in the order of ``symbols``.

    ``wanted`` marks the suffixes to induce. Within a symbol they come before its seeds. Returns
    the suffixes in order and, unless ``seed_common`` is None, each one's common prefix with the
    one before, up to ``depth``.
    """
    alphabet = int(text.max()) + 1
    queue = SymbolQueue(text[wanted], alphabet, in_memory)
    size = int(np.count_nonzero(wanted)) + len(seeds)
    order = scratch(size, np.int64, in_memory)
    common = None if seed_common is None else scratch(size, np.uint8, in_memory)
    firsts = text[seeds]
    changes = np.flatnonzero(np.r_[True, firsts[1:] != firsts[:-1]]) if len(seeds) else []
    parts = {int(firsts[a]): (a, b) for a, b in zip(changes, np.r_[changes[1:], len(seeds)])}
    taken = 0

    def take(suffixes):
        nonlocal taken
        order[taken:taken + len(suffixes)] = suffixes
        before = suffixes - 1
        at = np.flatnonzero((suffixes > 0) & wanted[before])
        queue.push(text[before[at]], before[at], at + taken)
        taken += len(suffixes)

    for symbol in symbols:
        source = last = None
        while True:
            suffixes, sources = queue.pop(symbol)
            if not len(suffixes):
                break
            if common is not None:
                since = np.r_[sources[0] if source is None else source + 1, sources[:-1] + 1]
                least = np.minimum.reduceat(common[since[0]:sources[-1] + 1], since - since[0])
                shared = np.minimum(least, depth - 1) + np.uint8(1)
                if source is None:
                    shared[0] = 0
                common[taken:taken + len(suffixes)] = shared
            source, last = sources[-1], suffixes[-1]
            take(suffixes)
        begin, end = parts.get(int(symbol), (0, 0))
        if begin < end and common is not None:
            common[taken:taken + end - begin] = seed_common[begin:end]
            common[taken] = 0 if last is None else min(run(text, last, depth),
                                                       run(text, seeds[begin], depth))
        for at in range(begin, end, BATCH):
            take(seeds[at:min(at + BATCH, end)])
    return order[:taken], None if common is None else common[:taken]


def run(text: np.ndarray, at: int, depth: int) -> int:
    """How often the symbol at ``at`` repeats from there, up to ``depth``."""
    other = np.flatnonzero(text[at:at + depth] != text[at])
    return int(other[0]) if len(other) else min(depth, len(text) - at)


def induce(text, rising, starts, common, depth, in_memory):
    """All suffixes in falling order, from the sorted ``starts`` of the rising stretches."""
    symbols = np.flatnonzero(np.bincount(text))
    order, shared = sweep(text, ~rising, starts, common, symbols, depth, in_memory)
    fallen = np.flatnonzero(~rising[order])[::-1]
    if shared is not None:
        shared = np.r_[np.uint8(0), shared[fallen][:-1]] if len(fallen) else shared[:0]
    return sweep(text, rising, order[fallen], shared, symbols[::-1], depth, in_memory)


def compare(text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix lengths of pairs of suffixes of a byte text, up to ``depth``."""
    padded = np.r_[text, np.zeros(depth + 8, np.uint8)]
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
    for at in range(0, depth, 8):
        if not len(open_):
            break
        differ = words[left[open_] + at] != words[right[open_] + at]
        stop = differ.any(axis=1)
        shared[open_] += np.where(stop, differ.argmax(axis=1), 8)
        open_ = open_[~stop]
    return np.minimum(shared, depth).astype(np.uint8)


def double(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a text of names by doubling, up to ``depth`` names."""
    step = 1
    while step < depth and int(names.max()) + 1 < len(names):
        after = np.r_[names[step:] + 1, np.zeros(min(step, len(names)), names.dtype)]
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(names, kind="stable")


def sort_suffixes(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY,
                  with_common: bool = True, names_in_memory: int = NAMES) -> tuple[np.ndarray, np.ndarray | None]:
    """Suffixes of ``text`` in falling order of their first ``depth`` symbols.

    ``text`` ends with its only 0. With ``with_common`` it must be of bytes and ``depth`` below
    256; the second array then has each suffix's common prefix with the one before it, up to
    ``depth``. The suffix of the final 0 is left out. Arrays longer than ``in_memory`` are kept in
    spill files, and a text of more than ``names_in_memory`` names is sorted by induction again.
    """
    if len(text) < 2:
        return np.empty(0, np.int64), np.empty(0, np.uint8) if with_common else None
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.r_[np.repeat(text[change] < text[change + 1], np.diff(np.r_[-1, change])), True]
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(starts) > 1:
        rough = starts[np.argsort(text[starts], kind="stable")]
        order = induce(text, rising, rough, None, depth, in_memory)[0][::-1]
        is_start = np.zeros(len(text), bool)
        is_start[starts[:-1]] = True
        ranked = np.r_[len(starts) - 1, np.searchsorted(starts, order[is_start[order]])]
        lengths = np.diff(np.r_[starts, len(text) - 1]) + 1
        sums = np.zeros(len(text) + 1, np.uint64)
        bits = len(text).bit_length()
        np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers(BASE, bits)[:len(text)],
                  out=sums[1:])
        pieces = (sums[starts + lengths] - sums[starts]) * powers(INVERSE, bits)[starts]
        new = (pieces[ranked[1:]] != pieces[ranked[:-1]]) | (lengths[ranked[1:]] != lengths[ranked[:-1]])
        names = np.empty(len(starts), np.int64)
        names[ranked] = np.r_[0, np.cumsum(new)]
        if int(names.max()) + 1 == len(names):
            ranked = np.argsort(names)
        elif len(names) <= names_in_memory:
            ranked = double(names, depth)
        else:
            inner = sort_suffixes(names, depth, in_memory, False, names_in_memory)[0]
            ranked = np.r_[len(names) - 1, inner[::-1]]
        starts = starts[ranked]
    common = None
    if with_common:
        common = np.r_[np.uint8(0), compare(text, starts[:-1], starts[1:], depth)]
    return induce(text, rising, starts, common, depth, in_memory)
