"""Rule-based text quality with a short-circuit cascade.

A text is rejected by the first rule it breaks, so the verdict doesn't depend on the rules' order but
the work does. Each rule's cost and the share it rejects are measured on a sample, and the rules run
in order of rejections per cost. Everything is built-in column functions.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000
SAMPLE_PARTS = 8
FIRST_COPIES, MOST_COPIES = 4, 64  # how often a rule judges each row of the sample to be timed
WINDOW = 8
STRETCH = 1000  # words among which new ones are counted


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(without(text, characters))).cast("long")


def new_words(words: str, stretch: int = STRETCH) -> Column:
    """Words that are new in their stretch of ``stretch`` words, over all stretches of a text.

    Over a whole text their share would fall with its length, however clean it is.
    """
    parts = F.sequence(F.lit(0), F.floor((F.greatest(F.size(words), F.lit(1)) - 1) / stretch).cast("int"))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, i: total + F.size(
        F.array_distinct(F.slice(words, i * stretch + 1, stretch))))


def quality_rules() -> dict[str, Column]:
    """Rejecting conditions over a text and its measures (see text_measures).

    symbols: more than one symbol for ten words. shouting: more than three exclamation marks for ten
    words. capitals: over 60 % of the letters are capitals. lines: over half of the lines repeat an
    earlier one. words: fewer than one word in ten is new in its stretch of the text. length: the mean
    word has under 2 or over 12 characters.
    """
    text, letters = F.col("_text"), F.regexp_replace("_text", r"[^\p{L}]+", "")
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "shouting": 10 * count_of(text, "!") > 3 * F.col("n_words"),
        "capitals": 10 * F.length(F.regexp_replace(letters, r"\P{Lu}+", "")) > 6 * F.length(letters),
        "lines": 2 * F.col("n_dup_lines") > F.size("_lines"),
        "words": 10 * new_words("_words") < F.col("n_words"),
        "length": ~F.col("word_chars").between(2 * F.col("n_words"), 12 * F.col("n_words")),
    }


def text_measures(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Measures of each text beside doc_id and the columns in ``carry``.

    Columns with an underscore are for the rules.

    The steps are separate projections, so what several measures need is computed once.
    """
    text, blanks = F.col("_text"), " \t\n\x0b\x0c\r"
    kept = ["doc_id", *(carry or [])]
    first = documents.select(*kept, F.coalesce("text", F.lit("")).alias("_text")).select(
        *kept, "_text",
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda l: F.length(without(l, blanks)) > 0).alias("_lines"))
    second = first.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(without(text, blanks)).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).alias("_windows"))
    # Only texts with a repeated window, which are few, have their windows sorted.
    third = second.withColumn("_ranked", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    fourth = third.withColumn("_starts", F.array_sort(F.transform(F.filter(
        "_ranked", lambda x, i: (x["h"] == F.get("_ranked", i - 1)["h"]).eqNullSafe(True)
        | (x["h"] == F.get("_ranked", i + 1)["h"]).eqNullSafe(True)), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW))).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return fourth.select(*[c for c in second.columns if c != "_windows"],
                         F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def rule_costs(rows: DataFrame, rules: dict[str, Column]) -> dict[str, float]:
    """Seconds that each rule takes over the persisted ``rows``, without what any query takes.

    One pass over a sample takes no longer than an empty query, so a rule judges each row many times: four
    times as often until it takes twice as long as a query that only counts the rows, or ``MOST_COPIES``
    times. Costs are rounded to powers of two, as repeated measurements differ by less.
    """
    def seconds(copies: int, result: Column) -> float:
        query = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).agg(result)
        query.first()
        times = []
        for _ in range(2):
            begin = time.perf_counter()
            query.first()
            times.append(time.perf_counter() - begin)
        return min(times)

    empty, costs = {}, {}
    for name, rule in rules.items():
        copies = FIRST_COPIES
        while True:
            empty[copies] = empty.get(copies) or seconds(copies, F.count(F.lit(1)))
            spent = seconds(copies, F.count_if(rule)) - empty[copies]
            if spent > empty[copies] or copies >= MOST_COPIES:
                break
            copies *= 4
        costs[name] = 2.0 ** round(math.log2(max(spent, empty[copies]) / copies))
    return costs


def rule_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on ``sample``, the most first; equal ones stay in order.

    Rules that gain nearly the same can change places between runs, which costs next to nothing.
    """
    rows = sample.persist()
    try:
        rejected = rows.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()]).first()
        costs = rule_costs(rows, rules)
        return sorted(rules, key=lambda name: -rejected[name] / costs[name])
    finally:
        rows.unpersist()


def judge_quality(documents: DataFrame, rules: dict[str, Column] | None = None,
                  sample_rows: int = SAMPLE_ROWS, carry: list[str] | None = None) -> DataFrame:
    """Measures and verdict of every text.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words (words in eight-word windows that the text holds
    at least twice), base_failed (under 20 words, or over 30 % repeated words) and kept. Texts that
    fail the base or break a rule of ``rules`` (default: quality_rules) aren't kept. Null texts have
    no words. About ``sample_rows`` rows decide the rules' order. Of the other columns, those named in ``carry`` are kept and the rest is ignored.
    """
    rules = quality_rules() if rules is None else rules
    measured = text_measures(documents, carry)
    share = min(1.0, sample_rows / max(documents.count(), 1))
    # In few parts, or each timed query would start a task for every part of the table.
    order = rule_order(text_measures(documents.sample(share, seed=1).repartition(SAMPLE_PARTS)), rules)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    judged = measured.withColumn("base_failed", base).select(
        "doc_id", *(carry or []), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", verdict.otherwise(True).alias("kept"))
    # A filter on an unwritten verdict would be pushed down and repeat the measures at every step.
    return stored(judged, "quality")
