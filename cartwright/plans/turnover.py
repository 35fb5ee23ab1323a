"""Customers kept, lost and gained from month to month, from stored daily summaries.

A summary is a theta sketch of the customers with a cart on that day. Its size has a fixed limit however
many customers there are, and sketches can be united, intersected and subtracted. So questions about any
span of days are answered from the summaries, and the cart history is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day

SIZE = 14  # a sketch keeps up to 2**SIZE customers' hashes, 128 KB; its error is then below 1%


def daily_customers(carts: DataFrame) -> DataFrame:
    """One summary per cart day: day, customers (a sketch)."""
    days = carts.select(cart_day(F.col("date")).alias("day"), "userId").where("day IS NOT NULL AND userId IS NOT NULL")
    return days.groupBy("day").agg(F.theta_sketch_agg("userId", SIZE).alias("customers"))


def customer_turnover(summaries: DataFrame) -> DataFrame:
    """Per month after the first: customers active in it, kept from the month before, lost and gained.

    Months without carts have rows too. All numbers are estimates.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.theta_union_agg("customers", SIZE).alias("_now"))
    span = months.agg(F.min("month").alias("_first"), F.max("month").alias("_last")).where("_first < _last").select(
        F.explode(F.sequence(F.add_months("_first", 1), "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("_now").alias("_before"))
    pairs = span.join(months, "month", "left").join(before, "month", "left")

    def estimate(sketch, otherwise=0.0):
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(otherwise).cast("double")
                          if isinstance(otherwise, float) else otherwise)

    now, past = estimate("_now"), estimate("_before")
    return pairs.select(
        "month", now.alias("active"), estimate(F.theta_intersection("_now", "_before")).alias("kept"),
        estimate(F.theta_difference("_before", "_now"), past).alias("lost"),
        estimate(F.theta_difference("_now", "_before"), now).alias("gained"))
