"""Preparing a training corpus: the stages from raw documents to token ids.

Every stage takes (spark, docs, data_dir) and works on what the one before it kept. All but the last
return the columns of the documents table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.llm.decontamination import find_test_items
from cartwright.llm.quality import judge_quality
from cartwright.llm.secrets import redact
from cartwright.llm.simhash import one_of_each_group
from cartwright.llm.tables import corpus_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs.select(COLUMNS), carry=COLUMNS[1:]).where("kept").select(COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the least doc_id.

    Ids can be missing or repeated, as in a batch delivered twice, so rows are told apart by a number.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "corpus_pipeline")
    return rows.join(one_of_each_group(rows, "row"), "row", "left_semi").select(COLUMNS)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = find_test_items(docs, corpus_table(spark, data_dir, "benchmark"))
    return found.where("leaks.n_hit = 0").select(COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows the text."""
    clean = docs.withColumn("text", redact("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = tokens.encode("text", tokens.ship_model(spark))
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("secret scan", hide_secrets),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result written before the next."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
