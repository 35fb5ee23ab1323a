"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is plain
text of that language; a text is compressed with every dictionary, and the smallest result names its
language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 300  # labelled texts read for each language
DICTIONARY_BYTES = 64 << 10
HASHES = 1 << 40
PIECE = 4096  # texts are compressed in pieces, so that the dictionary counts in long texts too
MARGIN = 0.01
UNKNOWN = "und"
VERDICT = "lang_pred string, score double, sure boolean"


def language_dictionaries(labelled: DataFrame, rows: int = SAMPLE_ROWS,
                          size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A raw dictionary of at most ``size`` bytes for each lang of the labelled texts.

    It is made of equal shares of at most ``rows`` texts per language, chosen by a hash of doc_id:
    a bounded sample, as the dictionary's size is bounded too. With fewer texts the shares are longer.
    Rows with a null text or lang teach nothing.
    """
    from pyspark.sql import Window

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)).alias("at"))
    # One row per language, like the dictionaries that every task gets.
    texts = F.broadcast(known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    # The least hashes of a language lie below this bound, so only about twice as many rows as needed are ranked.
    near = known.join(texts, "lang").where(F.col("at") / HASHES * F.col("texts") < 2 * rows + 50)
    share = F.ceil(size / F.least("texts", F.lit(rows))).cast("int")
    chosen = near.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))).where(
        F.col("n") <= rows).select("lang", "n", F.substring("text", F.lit(1), share).alias("text"))
    found: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["text"].lower().encode())
    return {lang: b"\n".join(t[:max(size // len(parts), 1)] for t in parts)[:size] for lang, parts in found.items()}


def predict_language(text: Column | str, dictionaries: dict[str, bytes], margin: float = MARGIN) -> Column:
    """Language of each text: a struct of lang_pred, score and sure.

    score is the share by which the best dictionary beats the second (1 with only one language);
    below ``margin`` the prediction is rejected: sure is false, and lang_pred still names the best.
    Null texts and texts without a letter, and all texts where nothing was learned, are ``und`` with
    score 0. Case doesn't count. Equal sizes go to the language that comes first in the alphabet.
    """
    letter = re.compile(r"[^\W\d_]")

    def coders():
        import zstandard as z

        for lang in sorted(dictionaries):
            data = z.ZstdCompressionDict(dictionaries[lang], dict_type=z.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=3)
            yield lang, z.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)

    @F.pandas_udf(VERDICT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ready = list(coders())

        def judge(value):
            if value is None or not ready or not letter.search(value):
                return UNKNOWN, 0.0, False
            data = value.lower().encode()
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            sizes = sorted((sum(len(coder.compress(p)) for p in pieces), lang) for lang, coder in ready)
            score = 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], score, score >= margin

        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score", "sure"])

    return run(text)
