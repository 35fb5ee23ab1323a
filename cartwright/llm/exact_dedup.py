"""Removal of repeated byte strings with suffix arrays.

One suffix array over a whole corpus can't be split over machines, so strings are dealt to shards
by content. Every string of the asked length has an anchor, the piece with the least hash in it;
equal strings have equal anchors. Neighbouring strings mostly share their anchor, and each such
stretch of text goes to the shard of its anchor. There it is suffix-sorted with the other
stretches: equal strings stand side by side, and all but the earliest are removed.

Stretches whose anchor occurs nowhere else can't hold a repeat and are not sent. Equal stretches
are merged before they are sorted, so a passage shared by a large part of the corpus costs no more
than one that occurs twice. Those that then have no other stretch with their anchor are left out.
Stretches travel as single rows: packets from each block to each shard would grow with the square of the corpus.

A short line that stands in many different surroundings gives one anchor to many different stretches.
The strings of such a crowded anchor are compared by their own hashes instead, which spread over all
shards. So no anchor can fill a task, and a shard is sorted in parts of bounded size.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwright.llm.blocks import (PACKET, answer_keys, answered_keys, contains, dealt, key_packets,
                                   open_block, pack, per_block, shard_cuts, shards_of, store_blocks,
                                   unpack, with_answers)
from cartwright.llm.hashing import mix, prefix_sums, span_hashes
from cartwright.llm.suffix_array import sort_suffixes
from cartwright.llm.tables import NO_ID, stored

ANCHOR = 32
QUEUED = 1 << 18  # suffixes above which a part's queues and results are kept on disk
BLOCK = 1_000_000  # bytes of text in a block; a worker takes up to 50 times as much for it
PIECE = 1 << 17  # bytes of a block's text in which anchors are looked for at a time
CROWD = 8192  # distinct stretches up to which an anchor's are sorted together, about 1 MB
PART = 1 << 20  # bytes of stretches sorted at a time, and at most one anchor's more
SHARDS = 8  # shards of stretches for each shuffle partition, to keep them small
RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
          "kept binary")
STRETCHES = "shard long, block long, key long, anchor long, doc long, place long, count long, text binary"
RUNS = "block long, key long, begin long, end long"
SENT = 4096  # stretches in a batch, about 0.5 MB
ODD = np.uint64(1)  # anchors are even; the last bit marks crowded ones
SEPARATOR, SHIFT = 1, 2  # UTF-8 has no bytes above 0xF4, so shifted bytes still fit


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in a row with a line break behind each, and where each begins and how long it is."""
    sizes = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), np.cumsum(sizes + 1) - sizes - 1, sizes


def find_stretches(texts: list[bytes], length: int, anchor: int) -> bytes:
    """Stretches of string starts that share an anchor: their start, number of starts and way to the anchor."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    cuts = np.flatnonzero(np.diff(ends // PIECE)) + 1
    found = [anchored(texts[a:b], length, anchor) + [[ends[a - 1] if a else 0], [0], [0]]
             for a, b in zip([0, *cuts], [*cuts, len(texts)])]
    return pack(np.concatenate(found, axis=1).astype(np.int32).ravel())


def anchored(texts: list[bytes], length: int, anchor: int) -> np.ndarray:
    """The three rows of find_stretches for a few texts."""
    data, begins, sizes = laid_out(texts)
    strings = np.maximum(sizes - length + 1, 0)
    starts = np.repeat(begins - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    if not len(starts):
        return np.empty((3, 0), np.int64)
    pieces = np.arange(len(data) - anchor + 1)
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    least = (span_hashes(data, pieces, pieces + anchor) & ~bits) | pieces.astype(np.uint64)
    have, width = 1, length - anchor + 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    at = (least[starts] & bits).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, len(at)])
    return np.stack([starts[first], count, at[first] - starts[first]])


def stretches(texts: list[bytes], found: bytes, length: int, anchor: int) -> dict:
    """The block's text and its stretches, found by find_stretches, with hashes of anchors and of whole stretches.

    Anchors were chosen for their low hashes, so these are mixed again: else most would fall to the first shard.
    """
    data, begins, sizes = laid_out(texts)
    start, count, way = unpack(found, np.int32).astype(np.int64).reshape(3, -1)
    sums = prefix_sums(data)
    return {"data": data, "begins": begins, "sizes": sizes, "start": start, "count": count,
            "anchor": mix(span_hashes(data, start + way, start + way + anchor, sums)) & ~ODD,
            "doc": np.searchsorted(begins, start, side="right") - 1,
            "key": span_hashes(data, start, start + count + length - 1, sums)}


def anchor_counts(found: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's anchors in rising order, and the number of distinct stretches of each."""
    first = np.unique(found["key"], return_index=True)[1]
    return np.unique(found["anchor"][first], return_counts=True)


def string_packets(found: dict, ids: np.ndarray, part: np.ndarray, length: int,
                   shards: int) -> list[tuple]:
    """Rows (shard, settled, keys, docs, places, starts) for the strings of the stretches ``part``.

    Each distinct string is sent once, by its hash, with its first place; ``settled`` are the starts
    in the block's text of those that the block itself holds earlier.
    """
    count = found["count"][part]
    starts = np.repeat(found["start"][part] - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.repeat(found["doc"][part], count)
    keys, docs, places = span_hashes(found["data"], starts, starts + length), ids[owner], starts - found["begins"][owner]
    rank = np.lexsort((places, docs, keys))
    new = np.r_[True, keys[rank][1:] != keys[rank][:-1]]
    settled, rank = np.sort(starts[rank[~new]]), rank[new]
    cuts = shard_cuts(keys[rank], shards)
    rows = [[shard, None, *(pack(x[at]) for x in (keys, docs, places, starts))]
            for shard, at in enumerate(np.split(rank, cuts)) if len(at)]
    rows[0][1] = pack(settled)
    return [tuple(row) for row in rows]


def table_of(schema: str, *columns) -> pa.Table:
    """A table with the columns of ``schema``, of which all but binary ones are whole numbers."""
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.table({name: column if isinstance(column, pa.Array) else pa.array(column, pa.int64())
                     for name, column in zip(names, columns, strict=True)})


def late_strings(blocks: np.ndarray, packets: list[tuple]) -> pa.Table:
    """Runs of starts of strings that their block or another one holds earlier, without a key."""
    settled, keys, docs, places, starts = zip(*packets)
    keys = [unpack(k, np.uint64) for k in keys]
    source, keys = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.concatenate(keys)
    docs, places, starts = (np.concatenate([unpack(v, np.int64) for v in c]) for c in (docs, places, starts))
    rank = np.lexsort((places, docs, keys))
    late = rank[1:][keys[rank][1:] == keys[rank][:-1]]
    known = [(i, unpack(s, np.int64)) for i, s in enumerate(settled) if s is not None]
    source = np.concatenate([source[late], *(np.full(len(s), i) for i, s in known)]).astype(np.int64)
    starts = np.concatenate([starts[late], *(s for _, s in known)])
    rank = np.lexsort((starts, source))
    source, starts = source[rank], starts[rank]
    new = np.flatnonzero((np.diff(source) != 0) | (np.diff(starts) > 1)) + 1
    first, last = np.r_[0, new][:len(starts)], np.r_[new, len(starts)][:len(starts)] - 1
    return table_of(RUNS, blocks[source[first]], pa.nulls(len(first), pa.int64()), starts[first], starts[last] + 1)


def sorting_parts(chosen: np.ndarray, anchors: np.ndarray, sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """``chosen`` stretches in parts that keep anchors whole, of ``limit`` bytes and one anchor's at most."""
    ranked = chosen[np.argsort(anchors[chosen], kind="stable")]
    if not len(ranked):
        return []
    first = np.flatnonzero(np.r_[True, anchors[ranked][1:] != anchors[ranked][:-1]])
    before = (np.cumsum(sizes[ranked]) - sizes[ranked])[first] // limit
    return [np.sort(part) for part in np.split(ranked, first[1:][before[1:] != before[:-1]])]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """data[start:start + size] for all pairs, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def first_of(keys: np.ndarray) -> np.ndarray:
    """For each key the position of its first occurrence."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first[inverse]


def repeated_starts(text, docs, places, counts, length, in_memory):
    """Runs (stretch, begin, end) of string starts that also occur earlier.

    ``text`` holds the distinct stretches one after the other; docs and places say where each
    begins in the corpus.
    """
    sizes = counts + length - 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(sizes.sum()) + len(sizes) + 1, SEPARATOR, np.uint8)
    joined[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(text))] = text + SHIFT
    joined[-1] = 0
    order, common = sort_suffixes(joined, length, in_memory)
    same = common >= length
    part = np.flatnonzero(same | np.r_[same[1:], False])
    at, group = order[part], np.cumsum(~same[part])
    owner = np.searchsorted(begins, at, side="right") - 1
    inside = at - begins[owner]
    whole = inside < counts[owner]  # the others run over the end of their stretch
    at, group, owner, inside = at[whole], group[whole], owner[whole], inside[whole]
    rank = np.lexsort((places[owner] + inside, docs[owner], group))
    again = np.flatnonzero(group[rank][1:] == group[rank][:-1]) + 1
    late = np.sort(at[rank[again]])
    if not len(late):
        return late, late, late
    gaps = np.flatnonzero(np.diff(late) != 1)
    first, last = late[np.r_[0, gaps + 1]], late[np.r_[gaps, len(late) - 1]]
    owner = np.searchsorted(begins, first, side="right") - 1
    return owner, first - begins[owner], last + 1 - begins[owner]


def remove_repeated_strings(documents: DataFrame, length: int = 100, anchor: int = ANCHOR,
                            in_memory: int = QUEUED, crowd: int = CROWD, part_bytes: int = PART,
                            block_bytes: int = BLOCK) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Texts are taken as UTF-8 bytes; strings never cross texts. Earlier means in a document with a
    smaller doc_id, or further up in the same one; of rows sharing an id, places count as if in
    one text. Strings are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans
    (separate removed runs), kept_sha256 and kept (the remaining bytes, which may begin or end
    inside a character). Null texts count as empty; a null id comes before all others and stays
    null. Columns other than doc_id and text are ignored.
    """
    blocks = store_blocks(documents, "exact_dedup", block_bytes,
                          index=lambda texts: find_stretches(texts, length, anchor))
    shards = shards_of(blocks)

    def anchors(block, payload, index):
        return key_packets(block, *anchor_counts(stretches(open_block(payload)[1], index, length, anchor)), shards)

    shared = stored(answer_keys(dealt(per_block(blocks, anchors, PACKET), shards), earlier=False, crowd=crowd), "exact_dedup")

    def send(block, payload, index, known):
        ids, texts = open_block(payload)
        found = stretches(texts, index, length, anchor)
        keys, counts = np.unique(found["anchor"], return_counts=True)
        known = answered_keys(known)
        alive = contains(known & ~ODD, found["anchor"])
        alive |= contains(keys[counts > 1], found["anchor"])
        order = np.flatnonzero(alive)
        places = found["start"] - found["begins"][found["doc"]]
        order = order[np.lexsort((places[order], ids[found["doc"][order]]))]
        order = order[np.unique(found["key"][order], return_index=True)[1]]
        keys, counts = anchor_counts(found)
        crowded = contains(known, found["anchor"][order] | ODD)
        crowded |= contains(keys[counts > crowd], found["anchor"][order])
        batches = []
        if crowded.any():
            owners, packets = zip(*((SHARDS * shards + shard, pickle.dumps(packet)) for shard, *packet
                                    in string_packets(found, ids, order[crowded], length, shards)))
            none = np.zeros(len(owners), np.int64)
            batches += table_of(STRETCHES, owners, none + block, none, none, none, none, none,
                                pa.array(packets, pa.binary())).to_batches()
            order = order[~crowded]
        for at in range(0, len(order), SENT):
            part = order[at:at + SENT]
            sizes = found["count"][part] + length - 1
            text = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                pa.py_buffer(gather(found["data"], found["start"][part], sizes))])
            hashes = found["anchor"][part]
            batches += table_of(
                STRETCHES, ((hashes >> np.uint64(11)) % np.uint64(SHARDS * shards)).astype(np.int64),
                np.full(len(part), block), found["key"][part].view(np.int64), hashes.astype(np.uint32).astype(np.int64),
                ids[found["doc"][part]], places[part], found["count"][part], text).to_batches()
        return batches

    def sort_shard(rows):
        rows = rows.combine_chunks()
        if rows["shard"][0].as_py() >= SHARDS * shards:
            return late_strings(rows["block"].to_numpy(), [pickle.loads(packet) for packet in rows["text"].to_pylist()])
        blocks, keys, anchors, docs, places, counts = (
            rows[name].to_numpy() for name in ("block", "key", "anchor", "doc", "place", "count"))
        text = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
        order = np.lexsort((places, docs, keys))
        new = np.r_[True, keys[order][1:] != keys[order][:-1]]
        chosen, again = np.sort(order[new]), order[~new]
        _, which, holders = np.unique(anchors[chosen], return_inverse=True, return_counts=True)
        chosen = chosen[holders[which] > 1]
        sizes = counts + length - 1
        begins, found = np.cumsum(sizes) - sizes, [(again, np.zeros_like(again), counts[again])]
        for part in sorting_parts(chosen, anchors, sizes, part_bytes):
            owner, begin, end = repeated_starts(
                gather(text, begins[part], sizes[part]), docs[part], places[part], counts[part], length, in_memory)
            found.append((part[owner], begin, end))
        owner, begin, end = map(np.concatenate, zip(*found))
        return table_of(RUNS, blocks[owner], keys[owner], begin, end)

    sent = per_block(with_answers(blocks, shared), send, STRETCHES)
    runs = dealt(sent, shards).groupBy("shard").applyInArrow(sort_shard, RUNS)
    runs = runs.selectExpr("block", "struct(key, begin, end) AS answer")

    def cut(block, payload, index, known):
        ids, texts = open_block(payload)
        found = stretches(texts, index, length, anchor)
        data, start = found["data"], found["start"]
        covered = np.zeros(len(data) + 1, np.int32)
        if len(start):
            keys, begin, end, late = start[:0].view(np.uint64), start[:0], start[:0], (start[:0], start[:0])
            if known is not None:
                by_place = known.field("key").is_null().to_numpy(zero_copy_only=False)
                keys = known.field("key").fill_null(0).to_numpy().view(np.uint64)[~by_place]
                begin, end = known.field("begin").to_numpy(), known.field("end").to_numpy()
                late, begin, end = (begin[by_place], end[by_place]), begin[~by_place], end[~by_place]
            places = start - found["begins"][found["doc"]]
            order = np.lexsort((places, ids[found["doc"]]))
            first = order[first_of(found["key"][order])]
            again = order[first != order]
            # Runs hold for a stretch's first occurrence; later ones are removed whole below.
            first = np.unique(first)
            first = first[np.argsort(found["key"][first])]
            at = np.minimum(np.searchsorted(found["key"][first], keys), len(first) - 1)
            begin, end = start[first[at]] + begin, start[first[at]] + end
            begin, end = np.r_[begin, start[again]], np.r_[end, start[again] + found["count"][again]]
            begin, end = np.r_[begin, late[0]], np.r_[end, late[1]]
            np.add.at(covered, begin, 1)
            np.add.at(covered, end + length - 1, -1)
        keep = np.cumsum(covered[:-1]) == 0
        rows = []
        for doc, text, at in zip(ids.tolist(), texts, found["begins"].tolist()):
            mask = keep[at:at + len(text)]
            removed = len(text) - int(np.count_nonzero(mask))
            spans = int(np.count_nonzero(np.diff(np.r_[True, mask].view(np.int8)) == -1))
            kept = data[at:at + len(text)][mask].tobytes() if removed else text
            rows.append((None if doc == NO_ID else doc, len(text), removed, spans,
                         hashlib.sha256(kept).hexdigest(), kept))
        return rows

    return per_block(with_answers(blocks, runs), cut, RESULT)
