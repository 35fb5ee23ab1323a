"""Customer reports: geography, shopping behaviour and lifetime value.

Carts are joined to customers by ``userId = users.id``. Every distinct users row with that id
joins, so an id delivered twice with different content multiplies the cart's contribution, as a
SQL join would. To keep the join cheap and immune to a customer holding a large share of all
carts, carts are first aggregated per customer id (Spark combines partial aggregates before the
shuffle), and only then joined to the customer rows, with each customer group's row count as a
multiplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day, line_count, round_ratio, round_units
from cartwright.plans.sales import sales_per
from cartwright.sources.tables import cart_rows, customers


def users_by_city(users: DataFrame) -> DataFrame:
    """Customers per city with each city's share of customers that have a city."""
    with_city = customers(users).where(F.col("address_city").isNotNull())
    total = with_city.agg(F.count(F.lit(1))).scalar()
    return with_city.groupBy("address_city").agg(F.count(F.lit(1)).alias("user_count")).select(
        "address_city", "user_count",
        round_ratio(F.col("user_count") * 100, total).alias("percentage"),
    ).orderBy(F.desc("user_count"), F.asc("address_city"))


def zip_prefix_counts(users: DataFrame, k: int = 10) -> DataFrame:
    """The k most common (five-character zip prefix, city) pairs."""
    known = customers(users).where(F.col("address_zipcode").isNotNull() & F.col("address_city").isNotNull())
    return known.groupBy(F.substring("address_zipcode", 1, 5).alias("zip_prefix"), "address_city").agg(
        F.count(F.lit(1)).alias("user_count"),
    ).orderBy(F.desc("user_count"), F.asc("zip_prefix"), F.asc("address_city")).limit(k)


def _carts_per_customer(carts: DataFrame) -> DataFrame:
    rows = cart_rows(carts).where(F.col("userId").isNotNull())
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("_carts"),
        F.sum(line_count(F.col("products"))).alias("_lines"),
        F.count_distinct(cart_day(F.col("date"))).alias("_days"),
    )


def _customer_groups(users: DataFrame, *keys: str) -> DataFrame:
    """Distinct customer rows grouped by id and ``keys``, with the group's row count."""
    return customers(users).groupBy("id", *keys).agg(F.count(F.lit(1)).alias("_rows"))


def customer_behavior(carts: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most cart lines, with carts, shopping days and ratios."""
    per_user = _carts_per_customer(carts)
    groups = _customer_groups(users, "customer_name", "address_city")
    joined = per_user.join(groups, per_user["userId"] == groups["id"])
    total_carts = F.col("_carts") * F.col("_rows")
    total_items = F.col("_lines") * F.col("_rows")
    out = joined.select(
        F.col("userId").alias("userid"), "customer_name", "address_city",
        total_carts.alias("total_carts"),
        total_items.alias("total_items"),
        F.col("_days").alias("shopping_days"),
    ).withColumns({
        "avg_items_per_cart": round_ratio(F.col("total_items"), F.col("total_carts")),
        "carts_per_day": round_ratio(F.col("total_carts"), F.col("shopping_days")),
    })
    return out.orderBy(
        F.desc_nulls_last("total_items"), F.desc_nulls_last("total_carts"), F.asc("userid"),
        F.asc_nulls_last("customer_name"), F.asc_nulls_last("address_city"),
    ).limit(k)


def customer_item_totals(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and cart lines for every customer with carts, most lines first (no limit)."""
    per_user = _carts_per_customer(carts)
    groups = _customer_groups(users, "customer_name")
    joined = per_user.join(groups, per_user["userId"] == groups["id"])
    return joined.select(
        F.col("userId").alias("userid"), "customer_name",
        (F.col("_carts") * F.col("_rows")).alias("total_orders"),
        (F.col("_lines") * F.col("_rows")).alias("total_items_purchased"),
    ).orderBy(F.desc_nulls_last("total_items_purchased"), F.asc("userid"),
              F.asc_nulls_last("customer_name"))


def customer_lifetime_value(carts: DataFrame, users: DataFrame, products: DataFrame,
                            k: int = 25) -> DataFrame:
    """The k customers with the highest lifetime value at current catalog prices.

    Orders and items count every joined cart (empty carts and unknown products included);
    revenue sums quantity times price over lines whose product is known, and customers whose
    revenue is not positive are left out.
    """
    rows = cart_rows(carts).where(F.col("userId").isNotNull())
    groups = _customer_groups(users, "customer_name", "address_city")
    joined = sales_per(rows, products, "userId").join(groups, F.col("userId") == groups["id"])
    orders = F.col("_carts") * F.col("_rows")
    items = F.col("_lines") * F.col("_rows")
    value = F.col("_revenue_units") * F.col("_rows")
    return joined.where(value > 0).select(
        F.col("userId").alias("userid"), "customer_name", "address_city",
        orders.alias("total_orders"),
        items.alias("total_items_purchased"),
        round_units(value).alias("lifetime_value"),
        round_units(value, orders).alias("avg_order_value"),
        round_ratio(items, orders).alias("avg_items_per_order"),
    ).orderBy(F.desc("lifetime_value"), F.asc("userid"), F.asc_nulls_last("customer_name"),
              F.asc_nulls_last("address_city")).limit(k)


def customers_without_carts(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Distinct customer ids that no cart points at."""
    buyers = carts.select(F.col("userId").alias("_buyer")).where(F.col("_buyer").isNotNull()).distinct()
    ids = users.select("id").where(F.col("id").isNotNull()).distinct()
    return ids.join(buyers, ids["id"] == buyers["_buyer"], "left_anti")
