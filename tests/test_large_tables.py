"""Work on large tables: keys that hold a large share of all rows, shared steps, sizes of files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.session import scoped_conf
from cartwright.sources.staged import read_raw_csv, write_csv
from cartwright.sources.tables import distinct_rows, join_spread, store_distinct
from tests.conftest import sf_dir

SHUFFLED = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_key_go_to_many_tasks(spark):
    rows = spark.range(1000).select(F.lit(1).alias("item"), "id").union(spark.range(2).select(F.lit(None), "id"))
    names = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "item int, name string")
    with scoped_conf(spark, SHUFFLED):
        joined = join_spread(rows, names, "item", "left")
        assert joined.select(F.spark_partition_id()).where("item = 1").distinct().count() > 2
        assert joined.groupBy("name").count().orderBy("name").collect() == [(None, 2), ("a", 1000), ("b", 1000)]


def test_reports_spread_frequent_items(spark):
    with scoped_conf(spark, SHUFFLED):
        for report in (jobs.cart_revenue, jobs.product_pair_affinity, jobs.customer_first_cart_value):
            assert "_way" in plan(report(spark, sf_dir("sf0.001"))), report.__name__


def test_stored_distinct_rows_are_not_compared_again(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (1, None), (1, "a")], "id int, name string")
    store_distinct(rows, f"{scratch_dir}/t")
    stored = spark.read.parquet(f"{scratch_dir}/t")
    assert stored.count() == 2
    assert "Exchange" not in plan(distinct_rows(stored))
    assert distinct_rows(stored.select("id")).count() == 1


def test_csv_files_are_compressed(spark, scratch_dir):
    df = spark.range(20_000).select(F.lit("the same words in each row").alias("text"))
    assert write_csv(df, f"{scratch_dir}/t") == read_raw_csv(spark, f"{scratch_dir}/t").count() == 20_000
    assert sum(p.stat().st_size for p in Path(scratch_dir, "t").iterdir()) < 50_000
