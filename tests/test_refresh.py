"""The daily refresh: stage counts obey their laws and a stopped run resumes to the same tables."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.plans import ingest
from cartwright.sources.tables import read_table
from tests.conftest import sf_dir


def _landed(spark, scale):
    return {name: read_table(spark, sf_dir(scale), name) for name in ingest.DATASETS}


def _table_rows(spark, prefix, name):
    df = ingest.refreshed_table(spark, prefix, name).drop("created_at", "updated_at")
    return Counter(repr(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def full_run(spark):
    prefix = f"{spark.conf.get('spark.checkpoint.dir')}/refresh-test-{uuid.uuid4().hex}/"
    counts = {(r.stage, r.dataset): r.rows for r in ingest.daily_refresh(spark, _landed(spark, "odd"), prefix).collect()}
    return prefix, counts


def test_stage_counts_obey_laws(spark, full_run):
    _, counts = full_run
    for name in ingest.DATASETS:
        assert counts[("clean", name)] <= counts[("extract", name)]
        assert counts[("stage", name)] == counts[("clean", name)]
        assert counts[("loaded", name)] + counts[("rejected", name)] == counts[("stage", name)]


def test_stopped_refresh_resumes_to_the_uninterrupted_result(spark, full_run):
    full_prefix, full_counts = full_run
    prefix = f"{spark.conf.get('spark.checkpoint.dir')}/refresh-test-{uuid.uuid4().hex}/"
    landed = _landed(spark, "odd")
    failing = dict(landed)
    # The carts input is made to fail on purpose, to stop the first run partway.
    failing["carts"] = landed["carts"].withColumn(
        "id", F.when(F.col("id").isNotNull(), F.raise_error(F.lit("landing stopped"))).cast("bigint"))
    with pytest.raises(Exception):
        ingest.daily_refresh(spark, failing, prefix)
    assert ingest.read_marker(spark, prefix, "extract", "products") is not None
    assert ingest.read_marker(spark, prefix, "extract", "carts") is None
    resumed = {(r.stage, r.dataset): r.rows for r in ingest.daily_refresh(spark, landed, prefix).collect()}
    assert resumed == full_counts
    again = {(r.stage, r.dataset): r.rows for r in ingest.daily_refresh(spark, landed, prefix).collect()}
    assert again == full_counts
    for name in ingest.DATASETS:
        assert _table_rows(spark, prefix, name) == _table_rows(spark, full_prefix, name)
        assert spark.table(f"shop.{name}").count() == full_counts[("loaded", name)]
