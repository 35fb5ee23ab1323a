"""Hand-worked cases for input checks, exact money, hot keys and city revenue."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartwright.functions import round_units, to_units
from cartwright.operators.clean import standard_name
from cartwright.plans import customers, quality, sales
from cartwright.session import scoped_conf
from tests.conftest import sf_dir

# Made-up bodies, some broken on purpose.
BODIES = [
    ("products", '{"id": 1, "title": "a"}\n', "parsed", 1), ("products", "{'id': 3}", "malformed", None),
    ("products", '{"id": 3, "title": "a\nb"}', "malformed", None), ("products", '{"id": 3} {"id": 4}', "malformed", None),
    ("carts", '{"id": 4, "products": [{"productId": 1, "quantity": "4"}]}', "partial", 4),
    ("carts", '{"id": 4, "products": [{"productId": 1, "quantity": 4}, 7]}', "partial", 4),
    ("carts", '{"id": 6, "products": [{"productId": 1, "quantity": null}]}', "parsed", 6),
    ("products", '{"id": 5, "price": "NaN"}', "partial", 5), ("products", "[]", "malformed", None)]


def payload(spark):
    rows = [(i, source, datetime(2024, 1, 1), body) for i, (source, body, _, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "line_id long, source string, fetched_at timestamp, body string")


def test_six_decimals_count(spark):
    value = spark.createDataFrame([(0.004999,), (0.000001,)], "x double").agg(F.sum(to_units(F.col("x"))).alias("u"))
    assert value.select(round_units(F.col("u"))).first()[0] == 0.01


def test_letters_of_any_script_stay_in_names():
    assert standard_name(" Größe é! ") == "größe_é"


def test_hot_keys_are_split(spark):
    tables = [spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet") for name in ("carts", "users", "products")]
    carts, users, products = tables
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    with scoped_conf(spark, small):
        for report in (quality.orphan_carts(carts, users),
                       customers.customer_lifetime_value(carts, users, products),
                       sales.cart_revenue(carts, users, products)):
            report.collect()
            split = "skew=true" in report._jdf.queryExecution().executedPlan().toString()
            assert split, report.columns
