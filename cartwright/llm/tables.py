"""Reading the corpus tables and writing steps that are read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.session import join_path, run_folder

# Rows without an id sort before every other row.
NO_ID = -(1 << 63)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, which also cuts its lineage."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_width(spark: SparkSession) -> int:
    """Number of shards for a hand-keyed shuffle: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_order(column: str = "doc_id"):
    """A non-null sort key for an integer id column."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))
