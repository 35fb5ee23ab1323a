"""Cart reports: sizes, calendar activity, retention and landing delays.

Carts rows repeated in every column count once; re-sent versions of a cart differ and all
count. A cart's day is the calendar date written in its ISO time (zone ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day, cart_time, line_count, round_ratio, size_bucket
from cartwright.sources.tables import cart_rows


def cart_size_distribution(carts: DataFrame) -> DataFrame:
    """Carts per line-count bucket and each bucket's share of all carts.

    Empty carts and null line lists fall to the '6+ items' bucket; buckets sort by their least
    line count, so that bucket comes first when it holds empty carts.
    """
    rows = cart_rows(carts).withColumn("_lines", line_count(F.col("products")))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.groupBy(size_bucket(F.col("_lines")).alias("cart_size")).agg(
        F.count(F.lit(1)).alias("cart_count"),
        F.min("_lines").alias("_floor"),
    ).select(
        "cart_size", "cart_count", round_ratio(F.col("cart_count") * 100, total).alias("percentage"),
        "_floor",
    ).orderBy(F.asc_nulls_last("_floor")).drop("_floor")


def daily_activity(carts: DataFrame) -> DataFrame:
    """Carts, distinct customers and lines per cart day (one null-day row for undated carts)."""
    rows = cart_rows(carts).withColumn("shopping_date", cart_day(F.col("date")))
    return rows.groupBy("shopping_date").agg(
        F.count(F.lit(1)).alias("total_carts"),
        F.count_distinct("userId").alias("unique_customers"),
        F.sum(line_count(F.col("products"))).alias("total_items"),
    ).select(
        "shopping_date", F.dayname("shopping_date").alias("day_of_week"), "total_carts",
        "unique_customers", "total_items",
    ).orderBy(F.asc_nulls_last("shopping_date"))


def monthly_trends(carts: DataFrame) -> DataFrame:
    """Carts, distinct customers and mean lines per cart per calendar month."""
    rows = cart_rows(carts).withColumns({
        "_day": cart_day(F.col("date")),
        "_lines": line_count(F.col("products")),
    })
    return rows.groupBy(
        F.year("_day").alias("year"), F.month("_day").alias("month"),
        F.monthname("_day").alias("month_name"),
    ).agg(
        F.count(F.lit(1)).alias("total_carts"),
        F.count_distinct("userId").alias("unique_customers"),
        round_ratio(F.sum("_lines"), F.count("_lines")).alias("avg_items_per_cart"),
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def weekday_hour_activity(carts: DataFrame) -> DataFrame:
    """Carts and distinct customers per (weekday, hour of day) of the written cart time."""
    rows = cart_rows(carts).withColumn("_time", cart_time(F.col("date"))).where(F.col("_time").isNotNull())
    return rows.groupBy(
        F.dayname("_time").alias("day_of_week"), F.hour("_time").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_distinct("userId").alias("customers"),
    )


def monthly_cohort_retention(carts: DataFrame) -> DataFrame:
    """Active customers in each month after their first-purchase month, as a cohort share.

    Only distinct (customer, month) pairs matter, so repeated rows need no separate removal.
    """
    rows = carts.select(
        "userId", F.trunc(cart_day(F.col("date")), "month").alias("_month"),
    ).where(F.col("userId").isNotNull() & F.col("_month").isNotNull())
    active = rows.distinct()
    cohorts = active.groupBy("userId").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "userId").select(
        "cohort_month",
        F.months_between("_month", "cohort_month").cast("int").alias("month_offset"),
    ).groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def repeat_customer_rate_monthly(carts: DataFrame) -> DataFrame:
    """Per month: buying customers and those with two or more distinct carts that month.

    Counts distinct cart ids, so repeated rows need no separate removal.
    """
    rows = carts.select(
        "userId", "id", F.trunc(cart_day(F.col("date")), "month").alias("month"),
    ).where(F.col("userId").isNotNull() & F.col("month").isNotNull())
    per_customer = rows.groupBy("month", "userId").agg(F.count_distinct("id").alias("_carts"))
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_carts") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def late_arrival_profile(carts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landing day: carts landed, carts landing more than a day late, and the worst delay."""
    fetched = F.col("fetched_at").cast("timestamp_ntz")
    delay_micros = F.timestamp_diff("MICROSECOND", cart_time(F.col("date")), fetched)
    rows = cart_rows(carts).select(
        F.to_date(fetched).alias("landing_date"),
        (delay_micros / F.lit(3_600_000_000.0)).alias("_delay"),
    )
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("_delay") > late_hours).alias("late_carts"),
        F.max("_delay").alias("max_delay_hours"),
    )


def approx_daily_distinct_customers(carts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers per cart day with HyperLogLog++ sketches.

    Each day keeps a sketch of fixed size whatever its number of carts; repeated rows land on
    the same registers and never raise the estimate.
    """
    rows = carts.select("userId", cart_day(F.col("date")).alias("cart_date")).where(
        F.col("userId").isNotNull() & F.col("cart_date").isNotNull())
    return rows.groupBy("cart_date").agg(
        F.approx_count_distinct("userId", relative_error).cast("double").alias("customers_estimate"))
