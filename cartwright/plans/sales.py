"""Sales reports: cart lines priced at the current catalog price.

A line is one element of a cart's ``products`` list. Lines join every distinct catalog row with
``id = productId``; a line's revenue is quantity times price (null when either is null) and sums
ignore nulls. The catalog side is first reduced to one row per product id (or per id and the
reported attribute), so the join never multiplies lines and its build side stays catalog-sized;
Spark broadcasts it when its measured size allows and otherwise shuffles both sides, splitting
hot products with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import (
    UNITS, cart_day, half_up_quotient, line_count, round_ratio, round_units, size_bucket, to_units,
)
from cartwright.session import cut_lineage
from cartwright.sources.tables import cart_lines, cart_rows, catalog, customers, exists_in, join_spread, known_ids


def product_price_units(products: DataFrame, *by: str) -> DataFrame:
    """Per catalog id (and ``by`` columns): the summed price units and the number of rows."""
    return catalog(products).groupBy(F.col("id").alias("productId"), *by).agg(
        F.sum(to_units(F.col("price"))).alias("_price_units"),
        F.count(F.lit(1)).alias("_product_rows"),
    )


def line_revenue_units(rows: DataFrame, products: DataFrame, *keep: str) -> DataFrame:
    """Revenue units of the lines of ``rows`` with a known product, per ``keep`` columns and product.

    Quantities are summed per (``keep``, productId) before the catalog join, so many lines of a
    popular product (or of one very active customer) reach the join as one partial row per task;
    quantity times price distributes over that sum, so the revenue stays exact.
    """
    lines = cart_lines(rows, *keep).groupBy(*keep, "productId").agg(F.sum("quantity").alias("quantity"))
    joined = lines.join(price_groups(products), "productId")
    return joined.select(
        *keep, (F.col("quantity") * F.col("_price_units") * F.col("_rows")).alias("_revenue_units"))


def price_groups(products: DataFrame, *by: str) -> DataFrame:
    """Catalog rows per (id, price) and ``by`` columns. Joins on the id alone then shuffle both sides, which lets
    adaptive execution split a hot product; grouped by id only, this side would be in place."""
    return catalog(products).groupBy(
        F.col("id").alias("productId"), to_units(F.col("price")).alias("_price_units"), *by,
    ).agg(F.count(F.lit(1)).alias("_rows"))


def sales_per(rows: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """Carts, lines, units and revenue units of ``rows`` per ``key``.

    An item reaches the catalog join with one row for each value of ``key``, however many carts hold it.
    """
    sold = F.aggregate("products", F.lit(0).cast("bigint"),
                       lambda total, line: total + F.coalesce(line["quantity"], F.lit(0).cast("bigint")))
    counts = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_carts"), F.sum(line_count(F.col("products"))).alias("_lines"), F.sum(sold).alias("_sold"))
    revenue = line_revenue_units(rows, products, key)
    return counts.unionByName(revenue, allowMissingColumns=True).groupBy(key).agg(
        F.sum("_carts").alias("_carts"), F.sum("_lines").alias("_lines"),
        F.coalesce(F.sum("_sold"), F.lit(0)).alias("_sold"),
        F.coalesce(F.sum("_revenue_units"), F.lit(0)).alias("_revenue_units"))


def popular_products(carts: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The k catalog items found in the most carts, with units and distinct customers.

    Lines are aggregated per product id before the catalog join, so the shuffle carries one
    partial row per product and task instead of every line.
    """
    per_product = cart_lines(cart_rows(carts), "id").groupBy("productId").agg(
        F.count_distinct("id").alias("times_in_cart"),
        F.sum("quantity").alias("_units"),
    )
    items = catalog(products).groupBy("id", "title", "category", "price").agg(
        F.count(F.lit(1)).alias("_rows"))
    joined = per_product.join(items, per_product["productId"] == items["id"])
    order = [F.desc("times_in_cart"), F.desc_nulls_last("total_quantity"), F.asc("product_id"),
             F.asc_nulls_last("price"), F.asc_nulls_last("title")]
    top = joined.select(
        F.col("productId").alias("product_id"), "title", "category", "price", "times_in_cart",
        (F.col("_units") * F.col("_rows")).alias("total_quantity")).orderBy(*order).limit(k)
    # Customers are counted for these items alone; repeated rows don't matter for that.
    buyers = cart_lines(carts, "userId").join(F.broadcast(top), F.col("productId") == F.col("product_id"))
    return buyers.groupBy(*top.columns).agg(F.count_distinct("userId").alias("unique_customers")).orderBy(*order)


def cart_revenue(carts: DataFrame, users: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k carts of known customers with the highest value at current catalog prices.

    Only lines whose customer and product are both known count. Each line's value is rounded
    to cents before the cart's values are summed. Lines are added up per cart before they meet the
    customers, and distinct items are counted for the k carts alone.
    """
    rows = cart_rows(carts).where(F.col("userId").isNotNull()).withColumn(
        "cart_date", cart_day(F.col("date")))
    lines = cart_lines(rows, "id", "userId", "cart_date")
    line_cents = half_up_quotient(F.col("quantity") * F.col("_price_units"), F.lit(UNITS // 100))
    priced = join_spread(lines, price_groups(products), "productId").groupBy("id", "userId", "cart_date").agg(
        F.sum(F.col("quantity") * F.col("_rows")).alias("_units"), F.sum(line_cents * F.col("_rows")).alias("_cents"))
    names = customer_name_groups(users)
    joined = priced.join(names, priced["userId"] == names["_uid"])
    per_cart = joined.groupBy(F.col("id").alias("cart_id"), "customer_name", "cart_date").agg(
        F.sum(F.col("_units") * F.col("_rows_u")).alias("total_items"),
        F.sum(F.col("_cents") * F.col("_rows_u")).alias("_cents"),
    )
    order = [F.desc_nulls_last("cart_value"), F.asc("cart_id"), F.asc_nulls_last("customer_name"),
             F.asc_nulls_last("cart_date")]
    top = per_cart.select("cart_id", "customer_name", "cart_date", "total_items",
                          round_ratio(F.col("_cents"), F.lit(100)).alias("cart_value")).orderBy(*order).limit(k)
    # Repeated rows don't matter for distinct items, so the carts are taken as they landed.
    sold = carts.select("id", "userId", cart_day(F.col("date")).alias("_day"), "products").join(
        F.broadcast(top), (F.col("id") == F.col("cart_id")) & F.col("_day").eqNullSafe(F.col("cart_date")))
    items = exists_in(cart_lines(sold, "userId", *top.columns).distinct(), "productId", known_ids(products), "left_semi")
    people = customers(users).select(F.col("id").alias("userId"), F.col("customer_name").alias("_name"))
    return items.join(people, "userId").where(F.col("_name").eqNullSafe(F.col("customer_name"))).groupBy(
        *top.columns).agg(F.count_distinct("productId").alias("unique_products")).select(
        "cart_id", "customer_name", "cart_date", "unique_products", "total_items", "cart_value").orderBy(*order)


def customer_name_groups(users: DataFrame) -> DataFrame:
    """Distinct customer rows grouped by (id, customer name) with the group's row count."""
    return customers(users).groupBy(F.col("id").alias("_uid"), "customer_name").agg(
        F.count(F.lit(1)).alias("_rows_u"))


def category_revenue(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, carts and units per product category, with each category's revenue share."""
    lines = cart_lines(cart_rows(carts), "id")
    per_cart_product = lines.groupBy("id", "productId").agg(F.sum("quantity").alias("_qty"))
    prices = product_price_units(products, "category")
    joined = per_cart_product.join(prices, "productId")
    per_category = joined.groupBy("category").agg(
        F.count_distinct("id").alias("carts"),
        F.sum(F.col("_qty") * F.col("_product_rows")).alias("units"),
        F.sum(F.col("_qty") * F.col("_price_units")).alias("_revenue_units"),
    )
    total = per_category.agg(F.sum("_revenue_units")).scalar()
    return per_category.select(
        "category", "carts", "units",
        round_units(F.col("_revenue_units")).alias("revenue"),
        round_ratio(F.col("_revenue_units") * 100, total).alias("share_pct"),
    )


def top_products_by_category(carts: DataFrame, products: DataFrame, per_category: int = 3) -> DataFrame:
    """The best-selling items by units within each category (ties by id).

    The per-category ranking keeps only the top rows of each category in every task before the
    shuffle (Spark's window group limit), so a large category never moves whole.
    """
    units = cart_lines(cart_rows(carts)).groupBy("productId").agg(F.sum("quantity").alias("units"))
    pairs = catalog(products).select(F.col("id").alias("productId"), "category").distinct()
    ranked = units.join(pairs, "productId").withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("category").orderBy(F.desc_nulls_last("units"), F.asc("productId"))))
    return ranked.where(F.col("rank") <= per_category).select(
        "category", F.col("rank").cast("int").alias("rank"), F.col("productId").alias("product_id"),
        "units")


def unknown_product_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines naming items missing from the catalog, per missing item id.

    Lines are counted per item before the catalog is asked, so a popular item joins as one row.
    """
    per_item = cart_lines(cart_rows(carts), "id").groupBy(F.col("productId").alias("product_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("id").alias("cart_count"),
        F.sum("quantity").alias("total_quantity"),
    )
    return exists_in(per_item, "product_id", known_ids(products), "left_anti")


def cart_size_value(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Mean cart value and mean units per line-count bucket."""
    rows = cart_rows(carts).withColumn("cart_size", size_bucket(line_count(F.col("products"))))
    return sales_per(rows, products, "cart_size").select(
        "cart_size", F.col("_carts").alias("cart_count"),
        round_units(F.col("_revenue_units"), F.col("_carts")).alias("avg_cart_value"),
        round_ratio(F.col("_sold"), F.col("_carts")).alias("avg_units"),
    )


def rolling_7day_revenue(carts: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue at current prices and its trailing seven-day total.

    Each day's revenue is sent to the ``days`` days it counts toward and summed there: a fixed
    fan-out of seven, with no global window.
    """
    rows = cart_rows(carts).withColumn("cart_date", cart_day(F.col("date"))).where(
        F.col("cart_date").isNotNull())
    daily = cut_lineage(sales_per(rows, products, "cart_date").select(
        "cart_date", F.col("_revenue_units").cast("decimal(38,0)").alias("_units")))
    spread = daily.select(
        "cart_date", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset"),
        F.col("_units").alias("_window_units"),
    ).select(F.date_add("cart_date", F.col("_offset")).alias("cart_date"), "_window_units")
    window = spread.groupBy("cart_date").agg(F.sum("_window_units").alias("_window_units"))
    return daily.join(window, "cart_date").select(
        "cart_date",
        round_units(F.col("_units")).alias("day_revenue"),
        round_units(F.col("_window_units")).alias("revenue_7d"),
    )
