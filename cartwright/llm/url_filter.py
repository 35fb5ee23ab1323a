"""URL allow and block lists held as Bloom filter cascades.

A Bloom filter takes some keys for listed that aren't. All keys that can ever be asked are known here:
they are those of the corpus. So a second filter holds the first one's false positives, a third the
listed keys that the second takes for such, and so on until no key is mistaken. The answers are then
exact for the whole corpus, and a page needs only the filters, not a join with the lists. A cascade
takes a few bits per listed key and hardly grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BYTES = 256 << 20
KEYS = 1 << 20  # in a partition


def places(keys: list[str], level: int, hashes: int, bits: int) -> np.ndarray:
    """Bit positions of keys in a level's filter, one row for each key."""
    from xxhash import xxh64_intdigest

    code = np.array([xxh64_intdigest(k.encode(), level) for k in keys], np.uint64)
    steps = np.arange(hashes, dtype=np.uint64)
    return ((code[:, None] + steps * ((code[:, None] >> np.uint64(32)) | np.uint64(1)))
            % np.uint64(bits)).astype(np.int64)


class Cascade:
    """Alternating filters; odd levels (from 1) hold listed keys, even ones unlisted keys."""

    def __init__(self):
        self.levels: list[tuple[int, int, np.ndarray]] = []

    def __contains__(self, key: str) -> bool:
        return bool(self.listed([key])[0])

    def in_level(self, keys: list[str], level: int) -> np.ndarray:
        hashes, bits, filter_ = self.levels[level]
        at = places(keys, level, hashes, bits)
        return (filter_[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)

    def listed(self, keys: list[str]) -> np.ndarray:
        """For each key of the corpus whether it is listed."""
        answer = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            if not len(left):
                break
            left = left[self.in_level([keys[i] for i in left], level)]
            answer[left] = level % 2 == 0
        return answer


def files_for(count: int) -> int:
    """Number of partitions for so many keys; there are often few, and every level reads them again."""
    return 1 + count // KEYS


def build_filter(keys: DataFrame, level: int, hashes: int, bits: int) -> np.ndarray:
    """Bits of a filter over the ``key`` column, put together from parts of 4 KB."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places(batch.column("key").to_pylist(), level, hashes, bits)
            yield pa.record_batch({"bit": at.ravel() + 1})  # the functions below count from 1

    parts = keys.mapInArrow(spread, "bit long").groupBy(
        F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros((bits // 32768 + 1) * 4096, np.uint8)
    for row in parts.collect():  # as large as the filter, whose size is checked
        begin = (row["part"] - 1) * 4096
        out[begin:begin + 4096] |= np.frombuffer(row["bits"], np.uint8)
    return out


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES) -> Cascade:
    """The cascade that tells ``listed`` keys from all others of ``universe``.

    Both have a ``key`` column, distinct in the universe; listed keys outside it don't matter. The filters
    go to every task, so their size is checked against ``max_bytes``.
    """
    known = listed.select("key").distinct()
    inside = kept(universe.select("key").join(known, "key", "left_semi"), known.count())
    outside = universe.select("key").join(known, "key", "left_anti")
    cascade, size = Cascade(), 0
    count = inside.count()
    others = universe.count() - count
    while count:
        level = len(cascade.levels)
        hashes = max(1, round(math.log2(max(others, 1) / count))) if level == 0 else 1
        bits = max(64, math.ceil(hashes * count / math.log(2)))
        size += bits // 8
        if size > max_bytes:
            raise ValueError(f"the filters need over {max_bytes} bytes; split the list")
        cascade.levels.append((hashes, bits, build_filter(inside.coalesce(files_for(count)), level, hashes, bits)))
        inside, outside = kept(passing(outside, cascade, level), count), inside
        count, others = inside.count(), count
    return cascade


def kept(keys: DataFrame, count: int) -> DataFrame:
    """Store about ``count`` keys in few files."""
    return stored(keys.repartition(files_for(count)), "url_filter")


def passing(keys: DataFrame, cascade: Cascade, level: int) -> DataFrame:
    """The keys that a level takes for its own."""
    sent = keys.sparkSession.sparkContext.broadcast(cascade)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.in_level(batch.column("key").to_pylist(), level)))

    return keys.mapInArrow(run, "key string")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null and where ``://`` is missing."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """What a list can name a URL by: its host and the domains above it, alone and followed by the
    first characters of the path, for each of the ``lengths`` that it has."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(F.lit(""), *[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.array_distinct(F.filter(keys, lambda k: k.isNotNull() & (k != "")))


def judge_urls(pages: DataFrame, block: list[str], allow: list[str],
               blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule, verdict.

    Rules are written host/path, like ``example.net/en/``, and fit the host and its subdomains where
    the URL's path starts with the rule's. The longest rule that fits decides (of equally long ones
    the last in the alphabet, and block if it is on both lists). Without one, the verdict is block for
    hosts listed in the ``host`` column of ``blocked_hosts`` and their subdomains, and else allow. Null
    URLs and those without ``://`` have an empty host and path and are allowed. Columns other than
    page_id and url are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    lengths = sorted({len(rule) - rule.index("/") for rule in [*block, *allow]})
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = stored(parsed.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths)), "url_filter")
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url_filter")
    blocked = spark.createDataFrame([(r,) for r in block], "key string")
    if blocked_hosts is not None:
        blocked = blocked.union(blocked_hosts.where("host IS NOT NULL").select("host"))
    allowed = spark.createDataFrame([(r,) for r in allow], "key string")
    lists = spark.sparkContext.broadcast(
        (build_cascade(blocked, universe), build_cascade(allowed, universe)))

    @F.pandas_udf("rule string, verdict string")
    def judge(arrays: pd.Series) -> pd.DataFrame:
        sizes = [len(a) for a in arrays]
        keys = [k for a in arrays for k in a]
        bad, good = (c.listed(keys).tolist() for c in lists.value)
        out, begin = [], 0
        for size in sizes:
            own = range(begin, begin + size)
            begin += size
            rules = [(len(keys[i]), keys[i], bad[i]) for i in own if "/" in keys[i] and (bad[i] or good[i])]
            if rules:
                _, rule, is_bad = max(rules)
            else:
                rule, is_bad = None, any(bad[i] for i in own)
            out.append((rule, "block" if is_bad else "allow"))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    return keyed.select("page_id", "host", "path", judge("keys").alias("found")).select(
        "page_id", "host", "path", "found.rule", "found.verdict")
