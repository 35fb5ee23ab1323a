"""Encoding texts with a SentencePiece BPE model, and decoding them.

In byte-pair encoding the last token of every prefix of a text is unique: of the vocabulary entries
that end there, it is the one that can stand behind the last token of the prefix before it. So a
text is encoded in one pass that fills a table with each prefix's last token, from the matches of an
automaton over the vocabulary, and the ids are read from the table backwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
MARK = r"!-/:-@\[-`{-~"
REMEMBERED = 300_000  # words and token pairs kept by a worker


class PieceTable:
    """Encoder and decoder for a BPE model that keeps all white space and falls back to bytes."""

    def __init__(self, model: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=model)
        ids = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) for i in ids]
        self.scores = {self.pieces[i]: library.get_score(i) for i in ids if not special[i]}
        self.ids = {self.pieces[i]: i for i in ids if not special[i]}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.surface = [b"" if special[i] else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(self.pieces)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        # Texts fall apart where no piece holds both neighbours: before blanks, at line breaks and
        # between letters and ASCII punctuation.
        over = re.compile(f"[^{BLANK}]{BLANK}|\n|[{LETTER}][{MARK}]|[{MARK}][{LETTER}]")
        if any(over.search(p) for p in self.ids):
            raise ValueError("the model has pieces that run over a word's end")
        self.words = re.compile(
            f"{BLANK}*(?:[{LETTER}]+(?=[{MARK}{BLANK}\n]|\\Z)|[{MARK}]+(?=[{LETTER}{BLANK}\n]|\\Z)"
            f"|[^{BLANK}\n]+)|{BLANK}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge a few characters by score, the leftmost first; decides which tokens are compatible."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return fits

    def encode_word(self, word: str) -> tuple[int, ...]:
        pairs, last = self.pairs, [""] * (len(word) + 1)
        for end, piece in self.matches.iter(word):
            end += 1
            if last[end]:
                continue
            before = end - len(piece)
            if before:
                left = last[before] or word[before - 1]
                fits = pairs.get((left, piece))
                if not (self.compatible(left, piece) if fits is None else fits):
                    continue
            last[end] = piece
        out, end = [], len(word)
        while end:
            piece = last[end]
            if piece:
                out.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                out += [self.bytes[b] for b in reversed(word[end].encode())]
        return tuple(reversed(out))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text, without begin and end marks; null counts as empty."""
        if not text:
            return []
        out, known = [], self.known
        for word in self.words.findall(BLANK + text.replace(" ", BLANK)):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids: the leading blank that encoding adds is dropped, broken bytes are replaced."""
        text = b"".join([self.surface[i] for i in ids]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_table(name: str) -> PieceTable:
    """The table of a model file that Spark has sent to this worker."""
    return PieceTable(SparkFiles.get(name))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ship_model(spark: SparkSession, model: str | None = None) -> str:
    """Send a model file to all workers and return the name that the columns below take."""
    model = model or default_model()
    spark.sparkContext.addFile(model)
    return os.path.basename(model)


def encode(text: Column | str, model: str) -> Column:
    """Ids of each text as an array<int>; null and empty texts give an empty array."""
    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        table = piece_table(model)
        return pd.Series([table.encode(t) for t in texts], dtype=object)

    return run(text)


def decode(ids: Column | str, model: str) -> Column:
    """Text of each array of ids; null for a null array."""
    @F.pandas_udf("string")
    def run(arrays: pd.Series) -> pd.Series:
        table = piece_table(model)
        return pd.Series([None if a is None else table.decode(a) for a in arrays], dtype=object)

    return run(ids)


def digest(text: Column | str, model: str) -> Column:
    """Ids and decoded text of each text as digests: n_tokens, ids_sha256, decoded_sha256.

    Ids are joined by commas. Unlike ``encode``, this keeps the ids of a large corpus in the worker.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pd.Series) -> pd.DataFrame:
        table, rows = piece_table(model), []
        names = [str(i) for i in range(len(table.pieces))]
        for text in texts:
            ids = table.encode(text)
            rows.append((len(ids), sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                         sha256(table.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)
