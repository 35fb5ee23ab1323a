"""Corpus queries over the tables of a folder, each taking (spark, data_dir).

They run the operators of this package with production parameters over whole tables and reduce texts,
spans and ids to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import tokens
from cartwright.llm.alignment import alignment_support
from cartwright.llm.decontamination import find_test_items
from cartwright.llm.exact_copies import exact_copies
from cartwright.llm.exact_dedup import remove_repeated_strings
from cartwright.llm.language import language_dictionaries, predict_language
from cartwright.llm.phrases import collocations
from cartwright.llm.quality import judge_quality
from cartwright.llm.secrets import secret_spans
from cartwright.llm.simhash import near_duplicate_groups
from cartwright.llm.substring_dedup import remove_repeats
from cartwright.llm.tables import corpus_table
from cartwright.llm.unwanted_hosts import unwanted_hosts
from cartwright.llm.url_filter import judge_urls

BLOCK_RULES = ["net/", "example.com/de/"]
ALLOW_RULES = ["example.net/en/", "org/fr/"]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the list of unwanted hosts."""
    pages = corpus_table(spark, data_dir, "pages")
    return judge_urls(pages, BLOCK_RULES, ALLOW_RULES, unwanted_hosts(pages))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier."""
    return remove_repeated_strings(corpus_table(spark, data_dir, "documents")).drop("kept")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier document has."""
    return remove_repeats(corpus_table(spark, data_dir, "documents")).drop("kept_text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and the items."""
    found = find_test_items(corpus_table(spark, data_dir, "documents"),
                            corpus_table(spark, data_dir, "benchmark"))
    items = F.col("leaks.items")
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    model = tokens.ship_model(spark)
    return corpus_table(spark, data_dir, "documents").select(
        "doc_id", tokens.digest("text", model).alias("found")).select("doc_id", "found.*")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = language_dictionaries(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"),
                            predict_language("text", dictionaries).alias("found")).select(
        "doc_id", "held_out", "found.*")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_quality(corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind, with their places."""
    spans = F.col("found")
    found = corpus_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(corpus_table(spark, data_dir, "documents"))


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them is kept."""
    return exact_copies(corpus_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of a byte-level and of a SentencePiece vocabulary aligned over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_support(corpus_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
