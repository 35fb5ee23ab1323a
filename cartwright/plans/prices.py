"""Price history from the raw feed, and sales at the prices that held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import cart_day, cart_time, round_units, to_units
from cartwright.sources.payloads import decode_payload_lines
from cartwright.sources.tables import cart_lines, cart_rows


def price_changes(prices: DataFrame, *within: str) -> DataFrame:
    """The rows whose price differs from the one before, among those with equal ``within``."""
    before = F.lag("price").over(Window.partitionBy(*within).orderBy("valid_from"))
    return prices.withColumn("_before", before).where("_before IS NULL OR _before <> price").drop("_before")


def product_price_history(lines: DataFrame) -> DataFrame:
    """Every price of each catalog item with the time span in which it held; the last span is open.

    Unchanged prices are dropped within each item and month first, so that an item delivered very
    often has only its changes ordered in one task.
    """
    decoded = decode_payload_lines(lines.where("source = 'products'")).select(
        F.col("products_record.id").alias("product_id"), F.col("products_record.price").alias("price"),
        F.col("fetched_at").alias("valid_from"), "line_id").where("product_id IS NOT NULL AND price IS NOT NULL")
    prices = decoded.groupBy("product_id", "valid_from").agg(F.max_by("price", "line_id").alias("price"))
    monthly = price_changes(prices.withColumn("_month", F.date_trunc("month", "valid_from")), "product_id", "_month")
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return price_changes(monthly, "product_id").select(
        "product_id", "price", "valid_from", following.alias("valid_to"))


def revenue_at_sale_prices(carts: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue at the prices that held when carts were made, and at the latest prices.

    ``history`` is a written price history. Most lines fall into an item's last span. For the others,
    closed spans are listed under each month they touch, so a line meets only those of its own month.
    """
    lines = cart_lines(cart_rows(carts).select(
        "products", cart_time(F.col("date")).alias("_time"),
        F.trunc(cart_day(F.col("date")), "month").alias("month")).where("month IS NOT NULL"), "month", "_time")
    latest = history.where("valid_to IS NULL").select(
        F.col("product_id").alias("productId"), F.col("valid_from").alias("_since"),
        to_units(F.col("price")).alias("_latest"))
    closed = history.where("valid_to IS NOT NULL").select(
        F.col("product_id").alias("productId"), "valid_from", "valid_to", to_units(F.col("price")).alias("_then"),
        F.explode(F.expr("sequence(trunc(valid_from, 'month'), trunc(valid_to, 'month'), interval 1 month)"))
        .alias("month"))
    priced = lines.join(latest, "productId", "left")
    early = F.col("_time") < F.col("_since")
    spans = closed.withColumnsRenamed({"productId": "_item", "month": "_span_month"})
    met = priced.join(spans, early & (F.col("productId") == F.col("_item")) & (F.col("month") == F.col("_span_month"))
                      & (F.col("_time") >= F.col("valid_from")) & (F.col("_time") < F.col("valid_to")), "left")
    price = F.when(early, F.col("_then")).when(F.col("_time").isNotNull(), F.col("_latest"))
    sold = met.select("month", "quantity", "_latest", price.alias("_price"))
    counts = F.col("_price").isNotNull() & F.col("quantity").isNotNull()

    def revenue(column: str):
        return round_units(F.coalesce(F.sum(F.when(counts, F.col("quantity") * F.col(column))), F.lit(0)))

    return sold.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(counts).alias("priced_lines"),
        revenue("_price").alias("sale_revenue"), revenue("_latest").alias("latest_revenue"))
