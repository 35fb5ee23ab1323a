"""Exact copies among whole texts, found in Patricia tries.

Texts are dealt to owners by length and content hash, so equal texts have one owner. An owner inserts
them byte for byte into a compressed radix trie, where a text's end holds the smallest identifier
that came with it. The task that reads the texts keeps such a trie too and sends each text on once,
however often it holds it, so a text that a large part of the corpus repeats costs its owner one row
for each task. A trie that outgrows its memory hands on its largest subtree. Owners receive texts in
the order of their length and hash, so the texts of such a subtree are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import NO_ID, id_order, stored

TRIE_BYTES = 48 << 20
BATCH_BYTES = 4 << 20
FREQUENT = 10_000  # a text counts as frequent if over one row in so many holds it
COUNTED = "text binary, id long, row long, copies long"


class Trie:
    """Compressed radix trie from byte strings to (identifier, copies), the smallest identifier winning.

    A node is a list: the bytes on the edge to it, its children by their first byte, and its value.
    """

    def __init__(self):
        self.root: list = [b"", {}, None]
        self.sizes: dict[int, int] = {}  # bytes below each child of the root

    def insert(self, text: bytes, first: tuple, copies: int) -> None:
        node, at, size = self.root, 0, len(text)
        while at < size:
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = leaf = [text[at:], {}, None]
                self.sizes[text[0]] = self.sizes.get(text[0], 0) + size - at + 400
                node = leaf
                break
            edge = child[0]
            if not text.startswith(edge, at):
                shared = common_prefix(edge, text[at:at + len(edge)])
                child[0] = edge[shared:]
                node[1][text[at]] = child = [edge[:shared], {edge[shared]: child}, None]
            node, at = child, at + len(child[0])
        value = node[2]
        node[2] = (first, copies) if value is None else (min(first, value[0]), copies + value[1])

    def size(self) -> int:
        return sum(self.sizes.values())

    def take_largest(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove the largest subtree below the root and give its texts."""
        byte = max(self.sizes, key=self.sizes.get)
        del self.sizes[byte]
        return texts_below(self.root[1].pop(byte))

    def take_all(self) -> Iterator[tuple[bytes, tuple, int]]:
        root = self.root
        self.__init__()
        return texts_below(root)


def common_prefix(left: bytes, right: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def texts_below(node: list) -> Iterator[tuple[bytes, tuple, int]]:
    open_ = [(b"", node)]
    while open_:
        before, (edge, children, value) = open_.pop()
        text = before + edge
        if value is not None:
            yield text, *value
        open_ += [(text, child) for child in children.values()]


def as_batches(found: Iterator[tuple[bytes, tuple, int]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch():
        texts, firsts, copies = zip(*rows)
        return pa.record_batch({"text": pa.array(texts, pa.binary()), "id": pa.array([f[0] for f in firsts], pa.int64()),
                                "row": pa.array([f[1] for f in firsts], pa.int64()),
                                "copies": pa.array(copies, pa.int64())})

    for row in found:
        rows.append(row)
        size += len(row[0]) + 100
        if size >= BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def merge_copies(texts: DataFrame, limit: int, complete: bool) -> DataFrame:
    """Merge equal texts within each task; with ``complete``, rows come in order and none are merged later.

    Then a subtree is handed on only between two different texts, and texts without a copy are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = Trie(), None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("text", "id", "row", "copies")]
            for text, id_, row, copies in zip(*columns):
                if trie.size() > limit and not (complete and text == last):
                    yield from as_batches(wanted(trie.take_largest()))
                trie.insert(text, (id_, row), copies)
                last = text
        yield from as_batches(wanted(trie.take_all()))

    def wanted(found):
        return (f for f in found if f[2] > 1) if complete else found

    return texts.mapInArrow(run, COUNTED)


def plain_spaces(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_copies(documents: DataFrame, limit: int = TRIE_BYTES) -> DataFrame:
    """Which documents repeat the whole text of another: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are so with every run of ASCII white space as one space; null counts as
    empty. One row of each group of equal texts is kept, that with the smallest doc_id, which all of them
    name as keep_id; a null id comes before all others. Among rows that share this id one is kept.
    text_sha256 is that of the text with plain spaces. ``limit`` bounds the bytes in a task's trie.
    Columns other than doc_id and text are ignored.
    """
    rows = stored(documents.select(
        id_order().alias("id"), F.monotonically_increasing_id().alias("row"),
        plain_spaces(F.col("text")).alias("text")).withColumn("digest", F.sha2("text", 256)), "exact_copies")
    texts = rows.select(F.col("text").cast("binary").alias("text"), "id", "row", F.lit(1).cast("long").alias("copies"))
    key = [F.length("text"), F.xxhash64("text")]
    dealt = merge_copies(texts, limit, complete=False).select(
        "*", key[0].alias("size"), key[1].alias("hash")).repartition("size", "hash")
    groups = stored(merge_copies(dealt.sortWithinPartitions("size", "hash", "text"), limit, complete=True).select(
        F.sha2("text", 256).alias("digest"), F.col("id").alias("first_id"), F.col("row").alias("first_row"),
        F.col("copies").alias("group_size")), "exact_copies")
    return with_groups(rows.drop("text"), groups).select(
        F.expr(f"nullif(id, {NO_ID}L)").alias("doc_id"),
        F.expr(f"nullif(coalesce(first_id, id), {NO_ID}L)").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first_row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row with its group, if it has one.

    At most FREQUENT texts can be frequent. Their groups are broadcast, so that their rows stay where
    they are; only the other rows are shuffled.
    """
    is_frequent = F.col("group_size") * FREQUENT > rows.count()
    frequent = F.broadcast(groups.where(is_frequent))
    return rows.join(frequent, "digest").unionByName(
        rows.join(frequent, "digest", "left_anti").join(groups.where(~is_frequent), "digest", "left"))
