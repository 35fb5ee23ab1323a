"""Session helpers: shared folder, scoped settings, lineage cutting and input spreading."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwright.session import cut_lineage, scoped_conf, shared_dir
from cartwright.sources.tables import spread


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_scoped_conf_restores_previous_values(spark):
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key, None)
    with scoped_conf(spark, {key: "false"}):
        assert spark.conf.get(key) == "false"
    assert spark.conf.get(key, None) == before


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(1000).withColumn("sq", F.col("id") * F.col("id")).where("id % 3 = 0")
    cut = cut_lineage(df)
    assert sorted(r.id for r in cut.collect()) == sorted(r.id for r in df.collect())
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_spread_follows_its_parameter(spark):
    rows = spark.range(0, 100, numPartitions=1)
    assert spread(rows).rdd.getNumPartitions() == 1
    assert spread(rows, 5).rdd.getNumPartitions() == 5
    assert sorted(r.id for r in spread(rows, 5).collect()) == list(range(100))
