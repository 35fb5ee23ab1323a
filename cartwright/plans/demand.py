"""Daily demand for each item over the next four weeks, for restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import cart_day
from cartwright.session import cut_lineage
from cartwright.sources.tables import cart_lines, cart_rows

DAYS = 28  # forecast ahead, tested on and averaged over
PROFILE_DAYS = 56  # from which the weekdays' shares are taken


def daily_units(carts: DataFrame) -> DataFrame:
    """Units sold of each item on each day that has any: product_id, day, units."""
    lines = cart_lines(cart_rows(carts).withColumn("day", cart_day(F.col("date"))), "day").where(
        "day IS NOT NULL AND productId IS NOT NULL AND quantity > 0")
    return lines.groupBy(F.col("productId").alias("product_id"), "day").agg(F.sum("quantity").alias("units"))


def forecast_from(sold: DataFrame, begin) -> DataFrame:
    """Expected units of each item for DAYS days from ``begin`` on, learned from the days before it.

    An item's mean over the last DAYS days is shared out over the week as the whole shop's sales are; single
    items sell too little to show a week of their own. Items that sold only earlier are expected to sell none.
    """
    past = sold.where(F.col("day") < F.lit(begin))
    recent = F.when(F.col("day") >= F.date_sub(F.lit(begin), DAYS), F.col("units"))
    levels = past.groupBy("product_id").agg((F.coalesce(F.sum(recent), F.lit(0)) / DAYS).alias("_level"))
    week = past.where(F.col("day") >= F.date_sub(F.lit(begin), PROFILE_DAYS)).groupBy(
        F.weekday("day").alias("_weekday")).agg(F.sum("units").alias("_units"))
    total = week.agg(F.coalesce(F.sum("_units"), F.lit(0))).scalar()
    days = past.sparkSession.range(DAYS).select(F.date_add(F.lit(begin), F.col("id").cast("int")).alias("day"))
    profile = days.join(week, F.weekday("day") == F.col("_weekday"), "left").select(
        "day", F.when(total > 0, 7 * F.coalesce("_units", F.lit(0)) / total).otherwise(1.0).alias("_factor"))
    # A row for each item and day is the result itself; the days are 28 rows.
    return levels.select("*", F.explode(F.sequence(F.lit(begin), F.date_add(F.lit(begin), DAYS - 1))).alias("day")).join(
        F.broadcast(profile), "day").select("product_id", "day", (F.col("_level") * F.col("_factor")).alias("forecast_units"))


def forecast_item_demand(carts: DataFrame) -> DataFrame:
    """Forecast units for each item and day: the last four weeks with hindsight, and the next four.

    The last DAYS days with carts are forecast from the days before them, and stand beside what was
    sold (actual_units), so that the forecasts can be judged; actual_units is null for days to come. Items
    first sold in those weeks are left out.
    """
    sold = cut_lineage(daily_units(carts))
    last = carts.agg(F.max(cart_day(F.col("date")))).first()[0]
    empty = sold.limit(0).select("product_id", "day", F.lit(0.0).alias("forecast_units"), F.col("units").alias("actual_units"))
    if last is None:
        return empty
    first, after = (sold.sparkSession.range(1).select(F.date_add(F.lit(last), n)).first()[0] for n in (1 - DAYS, 1))
    tested = forecast_from(sold, first)
    known = sold.where(F.col("day") < F.lit(first)).select("product_id").distinct()
    ahead = forecast_from(sold, after).join(known, "product_id", "left_semi")
    past = tested.join(sold, ["product_id", "day"], "left").select(
        "product_id", "day", "forecast_units", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
    return past.unionByName(ahead.withColumn("actual_units", F.lit(None).cast("bigint")))
