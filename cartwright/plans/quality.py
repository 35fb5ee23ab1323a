"""Headline metrics, data quality checks and load verification.

Each check is one aggregate per table; the label rows are then produced from those few values
with a fixed ``stack``, so each table is scanned once however many metrics it feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day, line_count, round_units, to_units
from cartwright.functions.exact import half_up_quotient
from cartwright.sources.tables import cart_rows, distinct_rows, exists_in, known_ids


def _labelled(values: DataFrame, group_name: str, label_name: str, value_name: str,
              rows: list[tuple[str, str, str]]) -> DataFrame:
    """Turn the single row ``values`` into one output row per (group, label, column)."""
    cells = [F.struct(F.lit(group).alias(group_name), F.lit(label).alias(label_name),
                      F.col(column).alias(value_name))
             for group, label, column in rows]
    return values.select(F.inline(F.array(*cells)))


def executive_summary(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Eight headline metrics as text: counts, category breadth, prices and ratings."""
    items = distinct_rows(products)
    n_users = distinct_rows(users).agg(F.count(F.lit(1))).scalar()
    n_carts = distinct_rows(carts).agg(F.count(F.lit(1))).scalar()
    rate = F.col("rating.rate")
    stats = items.agg(
        F.count(F.lit(1)).alias("_products"),
        F.count_distinct("category").alias("_categories"),
        F.max("price").alias("_max_price"),
        F.sum(to_units(F.col("price"))).alias("_price_units"),
        F.count("price").alias("_priced"),
        F.sum(to_units(rate)).alias("_rate_units"),
        F.count(rate).alias("_rated"),
        F.count_if(rate >= 4).alias("_four_plus"),
    )
    per_category = half_up_quotient(F.col("_products") * 10, F.col("_categories")) / F.lit(10)
    values = stats.select(
        F.col("_products").cast("string").alias("products"),
        n_users.cast("string").alias("users"),
        n_carts.cast("string").alias("carts"),
        per_category.cast("decimal(38,1)").cast("string").alias("per_category"),
        F.concat(F.lit("$"), F.col("_max_price").cast("decimal(38,2)").cast("string")).alias("max_price"),
        F.concat(F.lit("$"), round_units(F.col("_price_units"), F.col("_priced"))
                 .cast("decimal(38,2)").cast("string")).alias("avg_price"),
        round_units(F.col("_rate_units"), F.col("_rated")).cast("decimal(38,2)").cast("string")
        .alias("avg_rating"),
        F.col("_four_plus").cast("string").alias("four_plus"),
    )
    return _labelled(values, "metric_type", "metric", "value", [
        ("BUSINESS_METRICS", "Total Products", "products"),
        ("BUSINESS_METRICS", "Total Customers", "users"),
        ("BUSINESS_METRICS", "Total Carts", "carts"),
        ("BUSINESS_METRICS", "Avg Products per Category", "per_category"),
        ("REVENUE_METRICS", "Highest Product Price", "max_price"),
        ("REVENUE_METRICS", "Average Product Price", "avg_price"),
        ("QUALITY_METRICS", "Average Product Rating", "avg_rating"),
        ("QUALITY_METRICS", "Products with 4+ Stars", "four_plus"),
    ]).orderBy("metric_type", "metric")


def data_quality_report(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Eight data quality checks as text: totals, missing values, invalid values, orphans."""
    items = distinct_rows(products)
    people = distinct_rows(users)
    rows = distinct_rows(carts)
    rate = F.col("rating.rate")
    product_stats = items.agg(
        F.count(F.lit(1)).alias("_products"),
        F.count_if(F.col("price").isNull()).alias("_missing_prices"),
        F.count_if((rate < 0) | (rate > 5)).alias("_invalid_ratings"),
    )
    user_stats = people.agg(
        F.count(F.lit(1)).alias("_users"),
        F.count_if(F.col("email").isNull()).alias("_missing_emails"),
        F.count_if(~F.col("email").like("%@%.%")).alias("_invalid_emails"),
    )
    n_carts = rows.agg(F.count(F.lit(1))).scalar()
    orphans = exists_in(rows, "userId", known_ids(people), "left_anti").agg(F.count(F.lit(1))).scalar()
    user_values = user_stats.select(F.struct(*user_stats.columns).alias("_users")).scalar()
    values = product_stats.select(
        *[F.col(c).cast("string").alias(c) for c in product_stats.columns],
        *[user_values.getField(c).cast("string").alias(c) for c in user_stats.columns],
        n_carts.cast("string").alias("_carts"),
        orphans.cast("string").alias("_orphans"),
    )
    return _labelled(values, "table_name", "check_type", "result", [
        ("Products", "Total Records", "_products"),
        ("Products", "Missing Prices", "_missing_prices"),
        ("Products", "Invalid Ratings", "_invalid_ratings"),
        ("Users", "Total Records", "_users"),
        ("Users", "Missing Emails", "_missing_emails"),
        ("Users", "Invalid Emails", "_invalid_emails"),
        ("Carts", "Total Records", "_carts"),
        ("Carts", "Orphaned Carts", "_orphans"),
    ]).orderBy("table_name", "check_type")


def table_row_counts(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Row count of each of the three shop tables (rows repeated in every column count once)."""
    parts = [distinct_rows(df).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("products", products), ("users", users), ("carts", carts))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_carts(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Cart rows whose customer does not exist (a null customer included)."""
    rows = cart_rows(carts)
    orphans = exists_in(rows, "userId", known_ids(users), "left_anti")
    return orphans.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("userid"),
        cart_day(F.col("date")).alias("cart_date"),
        line_count(F.col("products")).alias("line_count"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
    )


def duplicate_delivery_report(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats, distinct ids and ids with conflicting rows.

    Rows are first collapsed to (id, row) counts with one shuffle; every figure then follows from
    that table, so each input is shuffled once.
    """
    def report(name: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = per_row.groupBy("id").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        return per_id.agg(
            F.sum("_rows").alias("rows"),
            F.sum("_versions").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count_if(F.col("_versions") >= 2).alias("conflicting_ids"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
            .cast("bigint").alias("exact_repeats"),
            "distinct_ids", "conflicting_ids",
        )

    out = report("products", products)
    out = out.unionByName(report("users", users))
    return out.unionByName(report("carts", carts))


# Load verification over the typed tables.

def load_summary(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Row count and first and last load time of each loaded table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.min("created_at").alias("first_loaded"),
                    F.max("created_at").alias("last_loaded"))
             .select(F.lit(name).alias("table_name"), "row_count", "first_loaded", "last_loaded")
             for name, df in (("PRODUCTS", products), ("USERS", users), ("CARTS", carts))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_issues(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Counts of missing or non-positive prices, emails without '@' and carts without customer."""
    bad_prices = products.agg(
        F.count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("issue_count"))
    bad_emails = users.agg(
        F.count_if(F.col("email").isNull() | ~F.col("email").contains("@")).alias("issue_count"))
    orphans = exists_in(carts, "userid", known_ids(users), "left_anti").agg(
        F.count(F.lit(1)).alias("issue_count"))
    named = [df.select(F.lit(label).alias("check_name"), "issue_count") for label, df in (
        ("Products with missing prices", bad_prices),
        ("Users with invalid emails", bad_emails),
        ("Carts with missing user references", orphans),
    )]
    return named[0].unionByName(named[1]).unionByName(named[2])


def audit_keys(products: DataFrame, users: DataFrame, carts: DataFrame) -> DataFrame:
    """Values breaking a unique key (with their row count) and cart customers that do not exist."""
    def repeats(table: str, df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
            F.col(key).cast("string").alias("key_value"), "occurrences")

    parts = [repeats("products", products, "id"), repeats("users", users, "id"),
             repeats("users", users, "email"), repeats("users", users, "username"),
             repeats("carts", carts, "id")]
    missing = exists_in(carts.where(F.col("userid").isNotNull()), "userid", known_ids(users), "left_anti")
    parts.append(missing.groupBy("userid").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("carts").alias("table_name"), F.lit("userid").alias("key_name"),
        F.col("userid").cast("string").alias("key_value"), "occurrences"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
