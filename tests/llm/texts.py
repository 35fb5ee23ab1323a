"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = ["harbour", "lamp", "green", "seven", "the", "of", "winter", "naïve", "Größe", "river", "a", "stone"]


def prose(seed: int, words: int) -> str:
    picker = random.Random(seed)
    return " ".join(picker.choice(WORDS) + str(picker.randrange(40)) for _ in range(words))


def with_repeats(count: int = 40) -> list[tuple]:
    """Documents with whole copies, edited copies and shared passages, ids in no order."""
    passage, rows = prose(99, 40), []
    for i in range(count):
        text = prose(i, 30 + 7 * (i % 9))
        if i % 4 == 1:
            text = rows[-1][1]
        elif i % 4 == 2:
            text = f"{text[:60]}\n{passage}\t{text[60:]}"
        elif i % 4 == 3:
            text = rows[0][1].replace("lamp", "LAMP", 1) + " " + passage[: 5 * i]
        rows.append(((i * 17) % count, text))
    return rows


def odd_rows(spark):
    """Nulls, empty and long texts, repeated rows, and further columns named like the results."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5, 30_000)), (6, "é" * 300),
            (7, prose(7, 60)), (7, prose(7, 60)), (8, prose(7, 60)), (None, prose(7, 60)), (None, None),
            (9, "\x00\x01 odd \U0001F600 " * 40), (10, "x" * 50_000)]
    schema = ("doc_id long, text string, lang string, fingerprint string, node long, block string, "
              "keys string, n_words string, _text string, _words string, found string, kept string, "
              "leaks string, component_id string, answers string, size string")
    return spark.createDataFrame([(*row, "en", *["x", 5], *["x"] * 11) for row in rows], schema)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")
