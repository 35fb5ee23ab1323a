"""Shopping sessions: carts that a customer makes in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import cart_day, cart_time


def shopping_sessions(carts: DataFrame, gap: str = "INTERVAL '24' HOUR") -> DataFrame:
    """Sessions of each customer, with their first and last time, distinct carts and distinct items.

    A cart belongs to the session of the one before if it comes at most ``gap`` later (a day at least).
    All carts that a customer makes on one day are then in one session, so sessions are put together from
    one row for each customer and day, and no task has to go through all carts of a busy account.
    """
    rows = carts.select("id", "userId", cart_time(F.col("date")).alias("_at"), cart_day(F.col("date")).alias("_day"),
                        "products").where("userId IS NOT NULL AND _at IS NOT NULL")
    days = rows.groupBy("userId", "_day").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    order = Window.partitionBy("userId").orderBy("_day")
    begins = F.col("_first") > F.lag("_last").over(order) + F.expr(gap)
    started = days.withColumn("_begin", F.when(F.coalesce(begins, F.lit(True)), F.col("_first"))).withColumn(
        "session_start", F.last("_begin", ignorenulls=True).over(order))
    # Carts find their session whole; only then are they opened into lines.
    bought = rows.select("userId", "_day", "id", F.col("products.productId").alias("_items")).join(
        started.select("userId", "_day", "session_start"), ["userId", "_day"])
    counts = bought.select("userId", "session_start", "id", F.explode_outer("_items").alias("_item")).groupBy(
        "userId", "session_start").agg(F.count_distinct("id").alias("carts"), F.count_distinct("_item").alias("items"))
    ends = started.groupBy("userId", "session_start").agg(F.max("_last").alias("session_end"))
    return ends.join(counts, ["userId", "session_start"]).select(
        F.col("userId").alias("userid"), "session_start", "session_end", "carts", "items")
