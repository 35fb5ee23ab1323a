"""Finding secrets in texts: keywords first, then anchored patterns, then embedded checksums.

One pass of an Aho-Corasick automaton finds the places where a secret can begin. Patterns are tried
only there, anchored at the keyword, so the cost of a text without keywords doesn't depend on the
number of patterns. Tokens that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum_fits(token: str) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of those after its prefix."""
    body, value = token[token.index("_") + 1:], 0
    for character in body[-6:]:
        value = value * 62 + BASE62.index(character)
    return zlib.crc32(body[:-6].encode()) == value


@dataclass(frozen=True)
class Rule:
    """A kind of secret: where it can begin, what it looks like and what else must hold."""

    kind: str
    keywords: tuple[str, ...]  # lower case; each match of the pattern begins with one
    pattern: re.Pattern
    holds: callable


# A run of hexadecimal digits has no keyword, so its first four digits serve as one.
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 8),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Rule("hex", tuple(map("".join, product("0123456789abcdef", repeat=4))),
         re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    Rule("hosting", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: checksum_fits(m[0])),
    Rule("package", ("npm_",), re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
         lambda m: checksum_fits(m[0])),
)


@lru_cache(maxsize=1)
def keyword_automaton():
    import ahocorasick

    found: dict[str, list[int]] = {}
    for i, rule in enumerate(RULES):
        for word in rule.keywords:
            found.setdefault(word, []).append(i)
    automaton = ahocorasick.Automaton()
    for word, rules in found.items():
        automaton.add_word(word, (len(word) - 1, tuple(rules)))
    automaton.make_automaton()
    return automaton


FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in a text, by start and then in the order of RULES.

    Matches of a kind never overlap and the leftmost wins, also over one that is dropped later.
    """
    if not text:
        return []
    free, spans = [0] * len(RULES), []
    for last, (back, rules) in keyword_automaton().iter(text.translate(FOLD)):
        start = last - back
        for i in rules:
            if start >= free[i] and (match := RULES[i].pattern.match(text, start)):
                free[i] = match.end()
                if RULES[i].holds(match):
                    spans.append((start, i, match.end()))
    return [(RULES[i].kind, start, end) for start, i, end in sorted(spans)]


def secret_spans(text: Column | str) -> Column:
    """The secrets of each text as an array of (kind, start, end), in characters, end exclusive.

    Null and empty texts have none.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
                          for t in texts], dtype=object)

    return scan(text)


def redact(text: Column | str, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mark``, overlapping ones by a single one."""
    def clean(value: str | None) -> str | None:
        if value is None:
            return None
        out, done = [], 0
        for _, start, end in find_secrets(value):
            if start >= done:
                out += [value[done:start], mark]
            done = max(done, end)
        return "".join([*out, value[done:]])

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)

    return run(text)
