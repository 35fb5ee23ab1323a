"""What customers buy next: frequent sequences of shopping days."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day
from cartwright.session import cut_lineage
from cartwright.sources.tables import cart_lines


def shopping_histories(carts: DataFrame) -> DataFrame:
    """Each customer's shopping days in order, each the set of items bought: userId, history."""
    lines = cart_lines(carts.withColumn("_day", cart_day(F.col("date"))), "userId", "_day").where(
        "userId IS NOT NULL AND _day IS NOT NULL AND productId IS NOT NULL")
    days = lines.select("userId", "_day", "productId").distinct().groupBy("userId", "_day").agg(
        F.array_sort(F.collect_list("productId")).alias("items"))
    return days.groupBy("userId").agg(F.array_sort(F.collect_list(F.struct("_day", "items"))).alias("_days")).select(
        "userId", F.col("_days.items").alias("history"))


def next_purchase_patterns(carts: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more item sets that at least ``min_share`` of the customers follow.

    A customer follows a pattern if its sets are contained, in order, in those of different days. Returns
    pattern, customers, support (their share of all customers with a history) and confidence (their share
    of those who follow the pattern up to its last step). Patterns can have any length.
    """
    histories = cut_lineage(shopping_histories(carts).select("history"))
    total = histories.count()
    # Slightly less than asked, as the product with the total is rounded up; exact below.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="history")
    found = cut_lineage(search.findFrequentSequentialPatterns(histories)).select(
        F.transform("sequence", lambda items: F.array_sort(items)).alias("pattern"), F.col("freq").alias("customers"))
    steps = F.size("pattern")
    earlier = found.select(F.col("pattern").alias("_earlier"), F.col("customers").alias("_customers"))
    longer = found.where(steps > 1).withColumn("_earlier", F.slice("pattern", 1, steps - 1))
    return longer.join(earlier, "_earlier").where(F.col("customers") >= min_share * total - 1e-6).select(
        "pattern", "customers", (F.col("customers") / total).alias("support"),
        (F.col("customers") / F.col("_customers")).alias("confidence"))
