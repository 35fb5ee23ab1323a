"""Corpora packed into blocks, and window keys exchanged between the blocks.

Finding passages that repeat across a corpus needs every window of every text to meet its equals.
Shuffling one row per window would move many times the corpus. Here texts are packed into blocks
of a few megabytes; a block sends each distinct window key once, sorted and compressed, to the
shard that owns the key's range. However often a passage occurs, a shard hears of it at most once
per block, so no hot passage can fill a task. Shards answer each block with the keys that matter
to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import id_order, shuffle_width, stored

BLOCK_BYTES = 2 << 20
SHARD_BLOCKS = 16  # blocks for each shard: a shard then gets as many keys as so many blocks have
PACKET = "shard long, block long, keys binary, docs binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array: differences, split into byte planes."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    width = np.dtype(dtype).itemsize
    steps = np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()
    return np.cumsum(steps, dtype=dtype)


def store_blocks(documents: DataFrame, job: str, block_bytes: int = BLOCK_BYTES, *,
                 index: Callable[[list[bytes]], bytes] | None = None) -> DataFrame:
    """Pack (doc_id, text) into rows (block, payload) of about ``block_bytes`` and store them.

    A text is never split; null texts count as empty, null ids as the smallest id. With ``index``, a column
    of this name has what the function makes of a block's texts, for passes that need it again.
    """
    rows = documents.select(id_order().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def seal(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, parts[0].schema, options=options) as writer:
            for part in parts:
                writer.write_batch(part)
        payload = sink.getvalue().to_pybytes()
        extra = {"index": pa.array([index(open_block(payload)[1])], pa.binary())} if index else {}
        return pa.record_batch({"payload": pa.array([payload], pa.binary())} | extra)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            lengths = np.asarray(pc.binary_length(batch.column("text")))
            begin = 0
            for i, length in enumerate(lengths.tolist()):
                size += length + 8
                if size >= block_bytes:
                    yield seal([*parts, batch.slice(begin, i + 1 - begin)])
                    parts, size, begin = [], 0, i + 1
            if begin < len(lengths):
                parts.append(batch.slice(begin))
        if parts:
            yield seal(parts)

    packed = rows.mapInArrow(fill, "payload binary, index binary" if index else "payload binary")
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), "*"), job)


def open_block(payload: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Ids and UTF-8 texts of a block."""
    table = pa.ipc.open_stream(payload).read_all()
    return (table.column("doc_id").to_numpy(),
            table.column("text").cast(pa.binary()).to_pylist())


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where sorted keys are cut into the ranges of the shards."""
    return np.searchsorted(keys, np.array([i * (1 << 64) // shards for i in range(1, shards)], np.uint64))


def key_packets(block: int, keys: np.ndarray, docs: np.ndarray, shards: int) -> list[tuple]:
    """Packets of distinct keys (with the least id holding each), one per shard.

    ``keys`` are uniform 64-bit hashes in rising order; a shard owns a range of them.
    """
    cuts = shard_cuts(keys, shards)
    return [(shard, block, pack(k), pack(d))
            for shard, (k, d) in enumerate(zip(np.split(keys, cuts), np.split(docs, cuts)))
            if len(k)]


def least_holder(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in rising order, the least and the greatest id that holds each."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    if not len(first):
        return keys, docs, docs
    return keys[first], np.minimum.reduceat(docs, first), np.maximum.reduceat(docs, first)


def answer_keys(packets: DataFrame, earlier: bool, crowd: int | None = None) -> DataFrame:
    """Rows (block, answer): each block's keys that other blocks hold too.

    With ``earlier``, only keys that another block holds under a smaller id. With ``crowd``, keys are
    even and come with amounts in place of ids; those whose amounts add up to more are answered plus one.
    """
    def meet(pdf):
        parts = [unpack(k, np.uint64) for k in pdf["keys"]]
        keys = np.concatenate(parts)
        source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(keys, kind="stable")
        ranked, source = keys[order], source[order]
        same = ranked[1:] == ranked[:-1]
        if earlier:
            docs = np.concatenate([unpack(d, np.int64) for d in pdf["docs"]])[order]
            first = np.flatnonzero(np.r_[True, ~same])
            least = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.r_[first, len(docs)]))
            wanted = docs > least
        else:
            wanted = np.r_[same, False] | np.r_[False, same]
            if crowd is not None:
                amounts = np.concatenate([unpack(d, np.int64) for d in pdf["docs"]])[order]
                first = np.flatnonzero(np.r_[True, ~same])
                many = np.add.reduceat(amounts, first) > crowd
                ranked = ranked | np.repeat(many, np.diff(np.r_[first, len(amounts)])).astype(np.uint64)
        ranked, source = ranked[wanted], source[wanted]
        order = np.argsort(source, kind="stable")
        ranked, counts = ranked[order], np.bincount(source, minlength=len(parts))
        out = [(b, pack(k)) for b, k in zip(pdf["block"], np.split(ranked, np.cumsum(counts)[:-1]))
               if len(k)]
        return pd.DataFrame(out, columns=["block", "answer"])

    return packets.groupBy("shard").applyInPandas(meet, "block long, answer binary")


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the list of their answers; a block's answers are never more than its keys."""
    gathered = answers.groupBy("block").agg(F.collect_list("answer").alias("answers"))
    return blocks.join(gathered, "block", "left")


def answered_keys(answers: list[bytes] | None) -> np.ndarray:
    """All answered keys of a block, sorted."""
    parts = [unpack(a, np.uint64) for a in answers or []]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def contains(ranked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the sorted array ``ranked``."""
    if not len(ranked):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(ranked, keys)
    return ranked[np.minimum(at, len(ranked) - 1)] == keys


def per_block(blocks: DataFrame, work: Callable[..., list], schema: str) -> DataFrame:
    """Apply ``work(block, payload, *further columns)`` to every block; it returns rows or whole record batches.

    A column with lists of structs is passed as one Arrow array for each block.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def value(cell: pa.Scalar):
        structs = pa.types.is_list(cell.type) and pa.types.is_struct(cell.type.value_type)
        return cell.values if structs else cell.as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = work(*(value(column[i]) for column in batch.columns))
                if rows and isinstance(rows[0], pa.RecordBatch):
                    yield from rows
                elif rows:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), target)]
                    yield pa.record_batch(columns, schema=target)

    return blocks.mapInArrow(run, schema)


def shards_of(blocks: DataFrame) -> int:
    """Number of shards: the session's shuffle partitions, or more if these would get too large."""
    return max(shuffle_width(blocks.sparkSession), blocks.count() // SHARD_BLOCKS)


def dealt(rows: DataFrame, shards: int) -> DataFrame:
    """Rows in as many partitions as there are shards, so that a task doesn't grow with the corpus."""
    return rows.repartition(shards, "shard")
