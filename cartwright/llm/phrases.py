"""Collocations of two to four words, counted in suffix trees that are built group by group.

A tree over all suffixes of a corpus, each cut after four words, has the count of every phrase as the
total of the leaves below it. Such a tree doesn't fit in memory, but the subtrees below different first
words are independent. So prefixes that start suffixes are grouped, each group within a memory budget,
and every group's subtrees are built by a task of their own. A prefix that is too frequent for the budget
is replaced by its extensions by one more word, for which the texts are scanned again.

Words are told apart by 64-bit codes. That no two words of the corpus share one is checked; if they did,
the codes would be dealt anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.blocks import contains, pack, unpack
from cartwright.llm.hashing import join_hashes
from cartwright.llm.tables import stored

DEPTH = 4
SUFFIXES = 2 << 20  # suffixes in a group, which take about 100 bytes each
PREFIXES = 4 << 20  # frequent prefixes that are sent to every task, at most
PORTION = 4 << 20  # bytes of text that a task works on at a time
VOCABULARY = 500_000  # words that a task remembers
END = b"\xff"  # stands between pieces of text; UTF-8 doesn't use it
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
COLUMNS = [f"w{i}" for i in range(1, DEPTH + 1)]


class Codes(dict):
    """Codes of a language's words, computed when they are first asked for; 0 between pieces."""

    def __init__(self, lang: str, seed: int):
        from xxhash import xxh64_intdigest

        self.hash, self.seed = xxh64_intdigest, xxh64_intdigest(lang, seed)
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        code = self.hash(word, self.seed)
        if len(self) < VOCABULARY:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def portions(langs: list[str], texts: list[str]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of the texts of each language with END between pieces, some megabytes at a time.

    Phrases don't cross pieces, so texts may be cut between them.
    """
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(langs, texts):
        by_lang.setdefault(lang, []).append(text.encode())
    for lang, own in by_lang.items():
        data, begin = END.join(own).translate(FOLDED), 0
        while begin < len(data):
            end = data.find(END, begin + PORTION)
            end = len(data) if end < 0 else end
            yield lang, data[begin:end].replace(END, b" " + END + b" ").split()
            begin = end


def scan(documents: DataFrame, work: Callable[[Iterator[tuple[str, list[bytes]]]], Iterator[dict]],
         schema: str) -> DataFrame:
    """Apply ``work`` to the words of each task's texts; it gives columns of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (found for batch in batches
                 for found in portions(batch.column("lang").to_pylist(), batch.column("text").to_pylist()))
        for columns in work(words):
            yield pa.record_batch(columns)

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def count_words(documents: DataFrame, seed: int) -> DataFrame:
    """Every word of the corpus: lang, word, code, n."""
    def work(words):
        counts: dict[str, Counter] = {}

        def rows():
            for lang, found in counts.items():
                found.pop(END, None)
                own = list(found)
                yield {"lang": pa.array([lang] * len(own)), "word": pa.array([w.decode() for w in own], pa.string()),
                       "code": pa.array(Codes(lang, seed).of(own).view(np.int64)),
                       "n": pa.array(found.values(), pa.int64())}

        for lang, part in words:
            counts.setdefault(lang, Counter()).update(part)
            if sum(map(len, counts.values())) > VOCABULARY:
                yield from rows()
                counts = {}
        yield from rows()

    found = scan(documents, work, "lang string, word string, code long, n long")
    return found.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def suffixes(words: np.ndarray) -> list[np.ndarray]:
    """The words at each place and behind it within the piece, 0 where there is none."""
    columns = [words]
    for step in range(1, DEPTH):
        after = np.r_[words[step:], np.zeros(min(step, len(words)), words.dtype)]
        columns.append(np.where(columns[-1] != 0, after, 0).astype(words.dtype))
    return [c[words != 0] for c in columns]


def group_prefix(columns: list[np.ndarray], frequent: np.ndarray) -> np.ndarray:
    """Hash of each suffix's shortest prefix that is not a frequent one."""
    prefix = key = columns[0]
    longer = contains(frequent, prefix)
    for column in columns[1:]:
        if not longer.any():
            break
        prefix = join_hashes(prefix, column)
        key = np.where(longer, prefix, key)
        longer &= contains(frequent, prefix)
    return key


def frequent_prefixes(documents: DataFrame, words: DataFrame, seed: int, budget: int) -> np.ndarray:
    """Hashes of all prefixes that start more than ``budget`` suffixes, in order.

    For each prefix length there are at most as many as the corpus has budgets.
    """
    level = words.where(F.col("n") > budget).select("code").toArrow()["code"].to_numpy().view(np.uint64)
    known = [level]
    for depth in range(2, DEPTH):
        if not len(level):
            break
        level = np.sort(level)

        def work(portions, level=level, depth=depth):
            codes: dict[str, Codes] = {}
            for lang, part in portions:
                columns = suffixes(codes.setdefault(lang, Codes(lang, seed)).of(part))
                prefix = columns[0]
                for column in columns[1:depth - 1]:
                    prefix = join_hashes(prefix, column)
                inside = contains(level, prefix)
                found, counts = np.unique(join_hashes(prefix[inside], columns[depth - 1][inside]), return_counts=True)
                yield {"prefix": found.view(np.int64), "n": counts.astype(np.int64)}

        counted = scan(documents, work, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
        level = counted.where(F.col("n") > budget).select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
        known.append(level)
    return np.unique(np.concatenate(known))


def grouped_suffixes(words: np.ndarray, frequent: np.ndarray, groups: int) -> dict | None:
    """Distinct suffixes of a portion with their counts, packed for each group."""
    table, ids = np.unique(np.r_[np.uint64(0), words], return_inverse=True)
    columns = suffixes(ids[1:])
    if not len(columns[0]):
        return None
    ends = [columns[0] * len(table) + columns[1], columns[2] * len(table) + columns[3]]
    if len(table) > 1 << 16:
        ends = [np.unique(e, return_inverse=True)[1] for e in ends]
    _, first, counts = np.unique(ends[0].astype(np.uint64) << np.uint64(32) | ends[1].astype(np.uint64),
                                 return_index=True, return_counts=True)
    columns = [c[first] for c in columns]
    group = (group_prefix([table[c] for c in columns], frequent) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    rows = []
    for part in np.split(order, cuts):
        own, at = np.unique(np.concatenate([c[part] for c in columns]), return_inverse=True)
        rows.append((int(group[part[0]]), pack(table[own]), pack(at.astype(np.int32)), pack(counts[part].astype(np.int32))))
    names = ("group", "words", "suffixes", "counts")
    types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return {name: pa.array(c, type_) for name, c, type_ in zip(names, zip(*rows), types)}


def subtree_totals(packets: pd.DataFrame, frequent: np.ndarray, min_count: int) -> pd.DataFrame:
    """Build a group's subtrees and read off the phrases that occur at least ``min_count`` times.

    Below a frequent prefix a group has only some suffixes; phrases that are such prefixes come with
    whatever total the group has, to be added up.
    """
    tables = [unpack(w, np.uint64) for w in packets["words"]]
    words, columns = np.unique(np.concatenate(tables)), []
    for table, suffix in zip(tables, packets["suffixes"]):
        columns.append(np.searchsorted(words, table)[unpack(suffix, np.int32)].reshape(DEPTH, -1))
    columns = np.hstack(columns)
    counts = np.concatenate([unpack(c, np.int32) for c in packets["counts"]]).astype(np.int64)
    order = np.lexsort((columns[2] * len(words) + columns[3], columns[0] * len(words) + columns[1]))
    columns, counts = columns[:, order], counts[order]
    new, prefix, out = np.r_[True, columns[0][1:] != columns[0][:-1]], words[columns[0]], []
    for depth in range(2, DEPTH + 1):
        column = columns[depth - 1]
        new |= np.r_[True, column[1:] != column[:-1]]
        prefix = join_hashes(prefix, words[column])
        nodes = np.flatnonzero(new)
        totals = np.add.reduceat(counts, nodes)
        wanted = (words[column[nodes]] != 0) & ((totals >= min_count) | contains(frequent, prefix[nodes]))
        phrases = words[columns[:depth, nodes[wanted]]].view(np.int64)
        rest = np.zeros(int(wanted.sum()), np.int64)
        out.append(pd.DataFrame(dict(zip([*COLUMNS, "n"], [*phrases, *[rest] * (DEPTH - depth), totals[wanted]]))))
    return pd.concat(out)


def count_phrases(documents: DataFrame, min_count: int = 30, budget: int = SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, code, n), and phrases of one to four words with at least ``min_count`` occurrences.

    The latter are rows (phrase, n) with the codes of the words, which tell languages apart too.
    """
    for seed in range(100):
        words = stored(count_words(documents, seed), "phrases")
        codes = words.where("code != 0").select("code").distinct().count()
        if codes == words.count():
            break
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # No more prefixes than PREFIXES can then be frequent, however large the corpus is.
    budget = max(budget, (DEPTH - 1) * total // PREFIXES)
    frequent = frequent_prefixes(documents, words, seed, budget)
    groups = 1 + 2 * total // budget

    def work(portions):
        codes: dict[str, Codes] = {}
        for lang, part in portions:
            found = grouped_suffixes(codes.setdefault(lang, Codes(lang, seed)).of(part), frequent, groups)
            if found is not None:
                yield found

    packets = scan(documents, work, "group long, words binary, suffixes binary, counts binary")
    found = packets.groupBy("group").applyInPandas(
        lambda pdf: subtree_totals(pdf, frequent, min_count), ", ".join(f"{c} long" for c in [*COLUMNS, "n"]))
    longer = found.groupBy(COLUMNS).agg(F.sum("n").alias("n")).select(
        F.filter(F.array(*COLUMNS), lambda w: w != 0).alias("phrase"), "n")
    single = words.select(F.array("code").alias("phrase"), "n")
    return words, stored(longer.union(single).where(F.col("n") >= min_count), "phrases")


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, budget: int = SUFFIXES) -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased, and texts fall into pieces at .,;:!? and line breaks; words are what spaces and tabs
    separate. A phrase has two to four words of one piece and occurs at least ``min_count`` times (a).
    Cut in two, its parts occur l and r times, and 2000000 * a / (l + r), rounded down, is its score; the
    cut with the lowest score counts, of equal ones the first. Phrases inside a longer one that occurs at
    least 0.8 times as often are left out. Of each language the first ``top`` by score, then a, then phrase
    in byte order are returned; n is the number of the language's words. Null texts are empty, a null lang
    is ``und``, and every row counts, repeated ones too. Columns other than text and lang are ignored.

    ``budget`` bounds how many suffixes a task keeps in memory.
    """
    words, phrases = count_phrases(documents, min_count, budget)
    size = F.size("phrase")
    candidates = phrases.where(size > 1).withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "*", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    halves = cuts.join(phrases.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left").join(
        phrases.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div CAST(l + r AS DECIMAL(19, 0))")
    scored = halves.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n))))
    inside = candidates.where(size > 2).select(F.explode(parts).alias("phrase"), "a").groupBy("phrase").agg(
        F.max("a").alias("longer"))
    kept = scored.join(inside, "phrase", "left").where("longer IS NULL OR 5 * longer < 4 * a")
    named = kept.select("*", F.posexplode("phrase").alias("at", "code")).join(
        words.where(F.col("n") >= min_count).select("code", "lang", "word"), "code").groupBy(
        "phrase", "lang", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = named.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
