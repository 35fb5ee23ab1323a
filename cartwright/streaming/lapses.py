"""Alerts for customers who stop buying, from the cart feed as it lands.

The stream's state holds when each cart first landed, so repeated and re-sent carts are told from
purchases. Per batch a customer's new purchases are first reduced to one row for each slice of time that is
shorter than the silence that counts; no customer has many of these, however busy. They are joined to what the last
batch stored about the customer: the last purchase, the number of purchases, and whether an alert was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.session import join_path
from cartwright.streaming.runner import run_until_caught_up

SILENT_HOURS = 90 * 24


def first_landings(carts: DataFrame) -> DataFrame:
    """Carts that landed in a batch: userId, landed_at, and bought_at where the cart is new.

    A cart is new in the batch that has its first landing.
    """
    rows = carts.select("userId", "id", F.col("fetched_at").cast("timestamp_ntz").alias("at"),
                        F.current_timestamp().alias("batch"))
    seen = rows.groupBy("userId", "id").agg(F.min(F.struct("at", "batch")).alias("first"), F.max("at").alias("landed_at"))
    new = F.col("userId").isNotNull() & (F.col("first.batch") == F.current_timestamp())
    return seen.select("userId", "landed_at", F.when(new, F.col("first.at")).alias("bought_at"))


def customers_after(before: DataFrame | None, landed: DataFrame, hours: int) -> DataFrame:
    """Purchases of each customer in order, with those after which the customer lapsed.

    Rows are userid, first_at, last_at, purchases (up to last_at), alerted (an earlier batch gave the alert),
    lapsed and latest (the customer's last row).
    """
    clock = landed.agg(F.max("landed_at")).first()[0]
    slices = F.floor(F.unix_seconds(F.col("bought_at").cast("timestamp")) / (hours * 3600 / 2))
    rows = landed.where("bought_at IS NOT NULL").groupBy(F.col("userId").alias("userid"), slices.alias("_slice")).agg(
        F.min("bought_at").alias("first_at"), F.max("bought_at").alias("last_at"), F.count(F.lit(1)).alias("purchases"),
        F.lit(False).alias("alerted")).drop("_slice")
    if before is not None:
        rows = before.unionByName(rows)
    order = Window.partitionBy("userid").orderBy("first_at", "last_at")
    due = F.col("last_at") + F.make_dt_interval(hours=F.lit(hours))
    following = F.lead("first_at").over(order)
    reached = F.coalesce(following, F.lit(clock).cast("timestamp_ntz")) >= due
    return rows.select("userid", "first_at", "last_at", F.sum("purchases").over(order).alias("purchases"), "alerted",
                       (~F.col("alerted") & F.coalesce(reached, F.lit(False))).alias("lapsed"),
                       following.isNull().alias("latest"), due.alias("alert_at"))


def lapsed_customers(carts: DataFrame, out: str, hours: int = SILENT_HOURS) -> None:
    """Write an alert to ``out/alerts`` once a customer has bought nothing for ``hours``.

    Time is that of the feed, which must come in landing order: an alert is given as soon as any cart lands
    that late. A batch that is tried again writes the same files again.
    """
    def watch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession

        def folder(name: str, n: int) -> str:
            return join_path(out, name, f"batch={n:012d}")

        batch.write.mode("overwrite").parquet(folder("landed", number))
        before = spark.read.parquet(folder("customers", number - 1)) if number else None
        customers_after(before, spark.read.parquet(folder("landed", number)), hours).write.mode("overwrite").parquet(
            folder("steps", number))
        steps = spark.read.parquet(folder("steps", number))
        steps.where("lapsed").select("userid", F.col("last_at").alias("last_purchase_at"), "alert_at", "purchases").write.mode(
            "overwrite").parquet(folder("alerts", number))
        steps.where("latest").select("userid", F.col("last_at").alias("first_at"), "last_at", "purchases",
                                     (F.col("alerted") | F.col("lapsed")).alias("alerted")).write.mode(
            "overwrite").parquet(folder("customers", number))

    run_until_caught_up(first_landings(carts).writeStream.outputMode("update").foreachBatch(watch),
                        join_path(out, "_checkpoints", "lapses"), "lapsed_customers")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "alerts")).drop("batch")
