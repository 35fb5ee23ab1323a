"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are compared through an inverted index over byte positions. With at most d differing
bits, at least 8 - d of a fingerprint's 8 bytes stay equal in place. Pairs meet in posting lists of
one byte position fewer than that minimum, taken together, since lists of single bytes would hold
nearly all pairs. A few such lists reach every pair with enough shared bytes. There each pair's
shared positional bytes are tallied, pairs below the minimum are dropped and the others are verified
on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import NO_ID, id_order, stored
from cartwright.operators.graph import connected_components

SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash over the text's word shingles: a bit is set where over half of them set it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: folds A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    last = min(shingle, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(starts) - last].tolist(), (ends[last:] - 1).tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin:begin + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Integer columns ``ids`` and fingerprint; null texts have no words and get fingerprint 0."""
    rows = documents.select(*ids, F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(t.as_py().encode(), shingle) for t in batch.column("text")]
            yield pa.record_batch({name: batch.column(name).cast(pa.int64()) for name in ids}
                                  | {"fingerprint": pa.array(marks, pa.int64())})

    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in (*ids, "fingerprint")))


def posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any ``shared`` equal bytes of 8 hold at least one whole.

    Each has one position fewer than ``shared``. The set that serves most of the open cases is taken next,
    so 20 or a few more sets do for four shared bytes instead of all 56.
    """
    size = shared - 1 if shared > 1 else shared
    missed, chosen = {frozenset(c) for c in combinations(range(8), shared)}, []
    while missed:
        best = max(combinations(range(8), size), key=lambda places: sum(case.issuperset(places) for case in missed))
        chosen.append(best)
        missed = {case for case in missed if not case.issuperset(best)}
    return chosen


def links(marks: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (src, dst) between distinct fingerprints at most ``max_distance`` bits apart.

    ``marks`` has ``node`` and ``fingerprint``. Within a posting list only links that join what
    no earlier link of the list has joined are returned: enough for components, and never more
    than the list is long.
    """
    code = F.col("fingerprint")
    lists = [sum(0xFF << 8 * i for i in places) for places in posting_positions(max(8 - max_distance, 0))]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in lists])
    posted = marks.select("node", "fingerprint", F.posexplode(masks).alias("list", "mask")).select(
        "node", "fingerprint", F.xxhash64("list", code.bitwiseAND(F.col("mask"))).alias("posting"))
    ranked = posted.repartition("posting").sortWithinPartitions("posting", "fingerprint")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            table = table if rest is None else np.hstack([rest, table])
            end = int(np.searchsorted(table[2], table[2][-1])) if table.shape[1] else 0
            yield forest(*table[:, :end], max_distance)
            rest = table[:, end:]
        if rest is not None:
            yield forest(*rest, max_distance)

    return ranked.mapInArrow(meet, "src long, dst long")


def shared_bytes(differing: np.ndarray) -> np.ndarray:
    """How many of the 8 bytes are equal, from the differing bits of each pair."""
    for shift in (4, 2, 1):
        differing = differing | differing >> np.uint64(shift)
    return 8 - np.bitwise_count(differing & np.uint64(0x0101010101010101))


def forest(nodes: np.ndarray, marks: np.ndarray, postings: np.ndarray, max_distance: int):
    """Verified links that span the components of each posting list, lists lying in a row."""
    root = np.arange(len(nodes))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    marks, out = marks.view(np.uint64), []
    left, step = np.arange(len(nodes)), 1
    while len(left):
        left = left[left + step < len(nodes)]
        left = left[postings[left] == postings[left + step]]
        differing = marks[left] ^ marks[left + step]
        enough = shared_bytes(differing) >= 8 - max_distance
        near = left[enough][np.bitwise_count(differing[enough]) <= max_distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[b] = a
                out.append((i, i + step))
        # Every row points at its root again, so the next step passes over pairs that are joined.
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pa.record_batch({"src": nodes[pairs[:, 0]], "dst": nodes[pairs[:, 1]]})


def fingerprint_groups(marks: DataFrame, max_distance: int) -> DataFrame:
    """Rows (fingerprint, component, first): each distinct fingerprint, its group's least one, and the
    least value of the column ``first`` of ``marks`` that has the fingerprint.

    The fingerprints themselves are the graph's nodes, so ids that several texts share join nothing.
    """
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("first").alias("first")), "simhash")
    nodes = distinct.select(F.col("fingerprint").alias("node"), "fingerprint")
    found = connected_components(nodes.select("node"), links(nodes, max_distance))
    return distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint").select(
        "fingerprint", "component", "first")


def one_of_each_group(documents: DataFrame, row: str, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The value of ``row``, a unique integer column, for one row of each near-duplicate group.

    That is the row with the least doc_id, a null one coming first; among equal ids the least ``row``.
    Groups are those of near_duplicate_groups.
    """
    marks = stored(fingerprints(documents, shingle, ("doc_id", row)), "simhash")
    groups = fingerprint_groups(marks.select("fingerprint", F.struct(id_order(), row).alias("first")), max_distance)
    return groups.groupBy("component").agg(F.min("first").alias("first")).select(f"first.{row}")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    Words are runs without ASCII white space, with A-Z lower-cased; ``shingle`` consecutive ones
    are hashed, or all where a text has fewer. Documents are linked where their fingerprints differ
    in at most ``max_distance`` bits, and component_id is the least doc_id reachable over links.
    The fingerprint is 16 hexadecimal digits. Null and wordless texts have fingerprint 0 and are
    linked like any other. Rows repeated or sharing an id each keep a row; null ids stay null and
    count as less than every other id. Columns other than doc_id and text are ignored.
    """
    marks = stored(fingerprints(documents, shingle), "simhash")
    found = stored(fingerprint_groups(marks.select("fingerprint", id_order().alias("first")), max_distance), "simhash")
    least = found.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = found.join(least, "component").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.expr(f"nullif(component_id, {NO_ID}L)").alias("component_id"))
