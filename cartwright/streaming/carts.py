"""Streaming jobs over the cart landing feed.

The feed is read in landing order. Each job processes whatever has landed, keeps its progress
and state in a checkpoint below the shared folder, and writes to exactly-once sinks (Spark's
file sink log, or batch-keyed folders rewritten on retry), so a stop and restart neither loses
nor repeats rows. Results are the same however the feed is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import cart_time
from cartwright.session import join_path
from cartwright.streaming.runner import latest_snapshot, run_until_caught_up, snapshot_writer

ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def valid_cart(carts: DataFrame) -> DataFrame:
    """Add ``_valid``: customer, time and lines present, time ISO-shaped, every line complete."""
    complete_lines = F.forall("products", lambda line: line["productId"].isNotNull() & line["quantity"].isNotNull())
    valid = (F.col("userId").isNotNull() & F.col("date").isNotNull() & F.col("products").isNotNull()
             & F.col("date").rlike(ISO_PREFIX) & complete_lines & cart_time(F.col("date")).isNotNull())
    return carts.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def ingest_carts(stream: DataFrame, out: str) -> None:
    """Append each distinct valid cart row once to ``out/carts``; invalid rows to ``out/quarantine``."""
    checked = valid_cart(stream)
    good = checked.where("_valid").drop("_valid").dropDuplicates().select(
        "id", "userId", cart_time(F.col("date")).alias("cart_time"), "products", "__v",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
    run_until_caught_up(good.writeStream.format("parquet").option("path", join_path(out, "carts")),
                        join_path(out, "_checkpoints", "carts"), "cart_ingest")
    bad = checked.where(~F.col("_valid")).drop("_valid")
    run_until_caught_up(bad.writeStream.format("parquet").option("path", join_path(out, "quarantine")),
                        join_path(out, "_checkpoints", "quarantine"), "cart_quarantine")


def dedup_carts(stream: DataFrame, out: str) -> None:
    """Append the first arrival of every distinct cart row to ``out/carts``."""
    run_until_caught_up(stream.dropDuplicates().writeStream.format("parquet").option("path", join_path(out, "carts")),
                        join_path(out, "_checkpoints", "dedup"), "cart_dedup")


def hourly_cart_counts(stream: DataFrame, out: str) -> None:
    """Carts and units per event hour (distinct rows), kept current as late carts arrive."""
    units = F.aggregate("products", F.lit(0).cast("bigint"),
                        lambda acc, line: acc + F.coalesce(line["quantity"], F.lit(0).cast("bigint")))
    hours = stream.dropDuplicates().select(
        F.date_trunc("hour", cart_time(F.col("date"))).cast("timestamp_ntz").alias("event_hour"),
        F.coalesce(units, F.lit(0).cast("bigint")).alias("_units"),
    ).where(F.col("event_hour").isNotNull())
    counts = hours.groupBy("event_hour").agg(F.count(F.lit(1)).alias("carts"), F.sum("_units").alias("units"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(join_path(out, "hourly")))
    run_until_caught_up(writer, join_path(out, "_checkpoints", "hourly"), "hourly_cart_counts")


def quality_monitor(stream: DataFrame, users: DataFrame, products: DataFrame, out: str) -> None:
    """Per landing hour: arrivals and missing or unknown customers, dates, lines and items.

    Every arriving row counts. Customers and catalog ids are static lookups joined to each
    micro-batch; lines are expanded with their position so row-level counts stay per row.
    """
    user_ids = users.select(F.col("id").alias("_user")).where("_user IS NOT NULL").distinct()
    product_ids = products.select(F.col("id").alias("_product")).where("_product IS NOT NULL").distinct()
    rows = stream.select(
        F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz").alias("landing_hour"),
        "userId", "date", "products",
    ).join(user_ids, F.col("userId") == F.col("_user"), "left")
    lines = rows.select("*", F.posexplode_outer("products").alias("_pos", "_line")).join(
        product_ids, F.col("_line.productId") == F.col("_product"), "left")
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    counts = lines.groupBy("landing_hour").agg(
        F.count_if(first).alias("rows"),
        F.count_if(first & F.col("userId").isNull()).alias("null_user"),
        F.count_if(first & F.col("userId").isNotNull() & F.col("_user").isNull()).alias("unknown_user"),
        F.count_if(first & F.col("date").isNull()).alias("null_date"),
        F.count_if(first & (F.col("products").isNull() | (F.size("products") == 0))).alias("empty_carts"),
        F.count_if(F.col("_pos").isNotNull() & F.col("_product").isNull()).alias("unknown_lines"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(join_path(out, "quality")))
    run_until_caught_up(writer, join_path(out, "_checkpoints", "quality"), "cart_quality_monitor")


def running_product_units(stream: DataFrame, out: str) -> None:
    """Running units and distinct carts per item (distinct rows), as two small running results."""
    distinct_rows = stream.dropDuplicates()
    lines = distinct_rows.select("id", F.explode("products").alias("_line")).select(
        "id", F.col("_line.productId").alias("product_id"), F.col("_line.quantity").alias("quantity"),
    ).where(F.col("product_id").isNotNull())
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    run_until_caught_up(units.writeStream.outputMode("complete").foreachBatch(snapshot_writer(join_path(out, "units"))),
                        join_path(out, "_checkpoints", "units"), "product_units")
    carts = stream.select("id", F.explode("products").alias("_line")).select(
        "id", F.col("_line.productId").alias("product_id")).where(F.col("product_id").isNotNull())
    per_cart = carts.dropDuplicates(["product_id", "id"]).groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    run_until_caught_up(per_cart.writeStream.outputMode("complete").foreachBatch(snapshot_writer(join_path(out, "carts"))),
                        join_path(out, "_checkpoints", "carts"), "product_carts")


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "carts"))


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(spark, join_path(out, "hourly"))


def read_quality(spark: SparkSession, out: str) -> DataFrame:
    return latest_snapshot(spark, join_path(out, "quality"))


def read_product_units(spark: SparkSession, out: str) -> DataFrame:
    units = latest_snapshot(spark, join_path(out, "units"))
    carts = latest_snapshot(spark, join_path(out, "carts"))
    return units.join(carts, "product_id").select("product_id", "units", "carts")
