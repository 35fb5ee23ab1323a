"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences spell the same bytes. Each tokenizer's cumulative token ends go into a dictionary
from byte offset to token index; the offsets that are keys of both, in order, slice the two id lists
into groups that cover the same bytes. Tokens that end together are linked.

No token of either vocabulary runs over the start of a word, so each stretch of text between single
spaces is aligned by itself, and workers remember the stretches they have seen.

Of two linked tokens one ends with the other. There are therefore at most as many different links as the
tokens of both vocabularies have bytes, about half a million, and their counts over a whole corpus can be
sent to every task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import stored

BLANK = "▁"
REMEMBERED = 450_000  # stretches kept by a worker, about 200 MB; beyond it those needed only once go
LONG = 64  # characters of a stretch up to which it is remembered
MERGED = 4 << 20  # links that a task gathers before it counts them
PAIR = np.uint64(1 << 32)  # a link is the first vocabulary's id times this plus the second's
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple]:
    """Groups (a's ids, b's ids) between the byte offsets at which tokens of both end."""
    a_ends = dict(zip(accumulate(a_sizes), range(1, len(a) + 1)))
    b_ends = dict(zip(accumulate(b_sizes), range(1, len(b) + 1)))
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        i_next, j_next = a_ends[end], b_ends[end]
        groups.append((a[i:i_next], b[j:j_next]))
        i, j = i_next, j_next
    return groups


class Aligner:
    """Aligns texts between a byte-level BPE vocabulary and a SentencePiece BPE model."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        alphabet, self.a_bytes = byte_alphabet(), {}
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if all(c in alphabet for c in token):
                self.a_bytes[i] = bytes([alphabet[c] for c in token])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(BLANK, " ").encode()
                        for i, n in enumerate(names)]
        if any(re.search(f"[^{BLANK}]{BLANK}", n) for n in names):
            raise ValueError("the model has pieces that run over the start of a word")
        self.written = [str(i) for i in range(max(len(names), *self.a_bytes) + 1)]
        self.known: dict[str, tuple | None] = {}
        self.again: set[str] = set()  # known ones that later texts needed too

    def align_stretch(self, stretch: str, a: list[int], b: list[int]) -> tuple | None:
        """Token and group counts, the written groups and the links; None if the bytes differ."""
        a_bytes, b_bytes = [*map(self.a_bytes.__getitem__, a)], [*map(self.b_bytes.__getitem__, b)]
        data = stretch.encode()
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        groups = align(a, b, list(map(len, a_bytes)), list(map(len, b_bytes)))
        # Every token has bytes, so of each group only the last tokens end together.
        links = array("Q", [(left[-1] << 32) + right[-1] for left, right in groups])
        name = self.written
        written = ";".join([(name[left[0]] if len(left) == 1 else ",".join([name[i] for i in left])) + "|" + (
            name[right[0]] if len(right) == 1 else ",".join([name[i] for i in right])) for left, right in groups])
        return len(a), len(b), len(groups), written, links.tobytes()

    def align_texts(self, texts: list[str]) -> list[tuple]:
        """For each text its token and group counts, the digest of its groups and its links."""
        cut = [STRETCH.findall(" " + text) if text else [] for text in texts]
        needed = set().union(*cut)
        new = list(needed.difference(self.known))
        self.again |= needed.intersection(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.again = {s: self.known[s] for s in self.again}, set()
        found = dict(zip(new, map(self.align_stretch, new, (e.ids for e in self.a.encode_batch_fast(
            new, add_special_tokens=False)), self.b.encode([s[1:] for s in new], num_threads=1))))
        self.known.update(found)
        out = []
        for stretches in cut:
            parts = [*map(self.known.__getitem__, stretches)]
            if not parts or None in parts:
                out.append((0, 0, 0, "", b""))
                continue
            n_a, n_b, n_groups, written, links = zip(*parts)
            out.append((sum(n_a), sum(n_b), sum(n_groups), sha256(";".join(written).encode()).hexdigest(), b"".join(links)))
        for stretch in found:
            if len(stretch) > LONG:
                del self.known[stretch]
        return out


# A new stretch begins at each single space between two characters that aren't white space.
STRETCH = re.compile(r"\s+\S+(?:(?! \S)\s+\S+)*(?:\s+\Z)?|\s+\Z")


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two vocabulary files that Spark has sent to this worker."""
    return Aligner(SparkFiles.get(byte_level), SparkFiles.get(pieces))


def portions(texts: list[str], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters, to bound a worker's memory."""
    begin = taken = 0
    for i, text in enumerate(texts):
        taken += len(text)
        if taken >= size:
            yield begin, i + 1
            begin, taken = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align two tokenizers over every text, a space standing before it.

    ``byte_level`` is a tokenizer file with a byte-level BPE vocabulary, ``pieces`` a SentencePiece BPE
    model that keeps white space. Strings of special tokens are plain text. Returns doc_id, the numbers of
    tokens n_a and n_b, n_groups, groups_sha256 (of groups written as ids, like 1,2|3;4|5,6) and links, one
    for each place where tokens of both end (see unpack_links). Null and empty texts, and those that one of
    the vocabularies can't spell byte for byte, have no tokens: zeros, an empty digest and no links. Rows
    with repeated or null ids each keep a row. Columns other than doc_id and text are ignored.
    """
    context = documents.sparkSession.sparkContext
    context.addFile(byte_level)
    context.addFile(pieces)
    files = os.path.basename(byte_level), os.path.basename(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for begin, end in portions(texts):
                n_a, n_b, n_groups, digests, links = zip(*aligner(*files).align_texts(texts[begin:end]))
                yield pa.record_batch({
                    "doc_id": ids.slice(begin, end - begin), "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                    "groups_sha256": pa.array(digests), "links": pa.array(map(pack_links, links), pa.binary())})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, ALIGNED)


def pack_links(links: bytes) -> bytes:
    return zstandard.compress(links, 1)


def unpack_links(links: bytes) -> np.ndarray:
    """Links of a text in order: the first vocabulary's id times 2**32 plus the second's."""
    return np.frombuffer(zstandard.decompress(links), np.uint64)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of a corpus in order, how often each occurs, and whether none of its second id is more frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, waiting, size = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

        def add():
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            both, at = np.unique(np.r_[pairs, found], return_inverse=True)
            return both, np.bincount(at, np.r_[totals, counts], len(both)).astype(np.int64)

        for links in (unpack_links(x.as_py()) for batch in batches for x in batch.column("links")):
            waiting.append(links)
            size += len(links)
            if size > MERGED:
                pairs, totals = add()
                waiting, size = [], 0
        if waiting:
            pairs, totals = add()
        yield pa.record_batch({"pair": pairs.view(np.int64), "n": totals})

    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    pairs, totals = table["pair"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, totals = pairs[order], totals[order]
    second = (pairs % PAIR).astype(np.int64)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, totals)
    return pairs, totals, totals == highest[second]


def alignment_support(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well the corpus supports the links of each text.

    Beside the columns of align_tokens but links, n_links counts the links, n_best those of which the second
    token is linked with no other token more often in the corpus, and count_sum adds up how often each
    link occurs in the corpus.
    """
    aligned = stored(align_tokens(documents, byte_level, pieces), "alignment")
    known = aligned.sparkSession.sparkContext.broadcast(link_counts(aligned))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = known.value
        for batch in batches:
            links = [unpack_links(x.as_py()) for x in batch.column("links")]
            at = [np.searchsorted(pairs, x) for x in links]
            columns = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")}
            yield pa.record_batch(columns | {
                "n_links": pa.array([len(x) for x in links], pa.int64()),
                "n_best": pa.array([int(np.count_nonzero(best[x])) for x in at], pa.int64()),
                "count_sum": pa.array([int(totals[x].sum()) for x in at], pa.int64()),
                "groups_sha256": batch.column("groups_sha256")})

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")
