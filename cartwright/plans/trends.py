"""Sales over time: price mix, seasons, and a customer's first cart against the later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import UNITS, cart_day, cart_time, to_units
from cartwright.plans.sales import price_groups
from cartwright.session import cut_lineage
from cartwright.sources.tables import cart_rows, catalog, join_spread


def monthly_units(carts: DataFrame) -> DataFrame:
    """Units per cart month and item; positive_units leaves out quantities of 0 and less.

    Carts without lines keep their month, with a null item.
    """
    month = F.trunc(cart_day(F.col("date")), "month")
    lines = cart_rows(carts).select(month.alias("month"), F.explode_outer("products").alias("_line")).where(
        "month IS NOT NULL")
    quantity = F.col("_line.quantity")
    return lines.groupBy("month", F.col("_line.productId").alias("productId")).agg(
        F.sum(quantity).alias("units"), F.sum(F.when(quantity > 0, quantity)).alias("positive_units"))


def category_price_index(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Mean catalog price of the units sold per category and month.

    Every sold unit weighs the same; lines without a price or a positive quantity are left out.
    """
    prices = catalog(products).where("price IS NOT NULL").groupBy(
        F.col("id").alias("productId"), "category", to_units(F.col("price")).alias("_price")).agg(
        F.count(F.lit(1)).alias("_rows"))
    sold = monthly_units(carts).where("positive_units > 0").join(prices, "productId")
    units = F.col("positive_units") * F.col("_rows")
    return sold.groupBy("category", "month").agg(
        F.sum(units).alias("units"), F.sum(units * F.col("_price")).alias("_value")).select(
        "category", "month", "units",
        (F.col("_value").cast("double") / F.lit(float(UNITS)) / F.col("units")).alias("mean_price"))


def category_seasonality(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's mean units per calendar month, and as a ratio to its average month.

    The period runs from the first to the last month with a cart; months without sales count as 0.
    """
    sold = cut_lineage(monthly_units(carts))
    items = catalog(products).groupBy(F.col("id").alias("productId"), "category").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_month = sold.join(items, "productId").groupBy("category", F.month("month").alias("month")).agg(
        F.coalesce(F.sum(F.col("units") * F.col("_rows")), F.lit(0)).alias("units"))
    # At most twelve entries for each category.
    seasons = per_month.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("_units"),
        F.sum("units").alias("_total"))
    period = sold.agg(F.expr("transform(sequence(min(month), max(month), interval 1 month), m -> month(m))")).scalar()
    rows = seasons.withColumn("_period", period).select(
        "*", F.explode(F.array_distinct("_period")).alias("month"))
    times = F.size(F.filter("_period", lambda m: m == F.col("month")))
    mean = F.coalesce(F.try_element_at("_units", F.col("month")), F.lit(0)) / times
    average = F.nullif(F.col("_total") / F.size("_period"), F.lit(0.0))
    return rows.select("category", "month", mean.alias("mean_units"), (mean / average).alias("seasonal_index"))


def customer_first_cart_value(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Value of each customer's first cart, and number and mean value of the later ones.

    Of the versions of a cart only the last landed counts, so a re-sent cart is no later cart. Versions
    that tie in everything but their lines count with the greatest value.
    """
    order = [F.desc_nulls_last(c) for c in ("fetched_at", "__v", "userId", "_time")]
    versions = Window.partitionBy("id")
    # Versions that tie are told apart by a number; both windows use one sort.
    latest = carts.select("id", "fetched_at", "__v", "userId", cart_time(F.col("date")).alias("_time"), "products").withColumn(
        "_list", F.row_number().over(versions.orderBy(*order, F.xxhash64("products")))).withColumn(
        "_rank", F.rank().over(versions.orderBy(*order))).where("_rank = 1 AND userId IS NOT NULL AND _time IS NOT NULL")
    lines = latest.select(
        "id", "userId", "_time", "_list", F.explode_outer("products").alias("_line")).select(
        "id", "userId", "_time", "_list", "_line.productId", "_line.quantity")
    per_list = join_spread(lines, price_groups(products), "productId", "left").groupBy("userId", "_time", "id", "_list").agg(
        F.sum(F.col("quantity") * F.col("_price_units") * F.col("_rows")).alias("_value"))
    per_cart = per_list.groupBy("userId", "_time", "id").agg(F.coalesce(F.max("_value"), F.lit(0)).alias("_value"))
    found = per_cart.groupBy("userId").agg(
        F.min(F.struct("_time", "id", "_value")).alias("_first"),
        (F.count(F.lit(1)) - 1).alias("later_carts"), F.sum("_value").alias("_sum"))
    scale = F.lit(float(UNITS))
    later = (F.col("_sum") - F.col("_first._value")).cast("double") / scale
    return found.select(
        F.col("userId").alias("userid"), F.col("_first.id").alias("first_cart_id"),
        (F.col("_first._value").cast("double") / scale).alias("first_cart_value"), "later_carts",
        F.when(F.col("later_carts") > 0, later / F.col("later_carts")).alias("later_mean_value"))
