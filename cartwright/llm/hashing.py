"""Vectorized 64-bit hashes of byte spans."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
SYMBOLS |= np.uint64(1)


@lru_cache(maxsize=2)
def powers(base: int, bits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, 2**bits of them."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over the whole value."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes reads the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SYMBOLS[data] * powers(BASE, len(data).bit_length())[:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                sums: np.ndarray | None = None) -> np.ndarray:
    """Hash of data[start:end] for each pair; equal bytes give equal hashes anywhere."""
    sums = prefix_sums(data) if sums is None else sums
    shift = powers(INVERSE, len(data).bit_length())[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a pair of hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + (right ^ (right >> np.uint64(32))))


class WordCodes(dict):
    """XXH64 of words, kept for those asked for first."""

    def __init__(self, kept: int = 300_000):
        from xxhash import xxh64_intdigest

        self.hash, self.kept = xxh64_intdigest, kept

    def __missing__(self, word: bytes) -> int:
        code = self.hash(word)
        if len(self) < self.kept:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
