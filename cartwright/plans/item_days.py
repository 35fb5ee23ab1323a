"""Daily sales per item, kept current from newly landed carts alone.

A run stores what each newly landed cart adds to its items' day, and by how much that changes the totals.
A cart that is sent again replaces its older version, so what an earlier run stored for it is taken off. The
carts of earlier runs are never read again, and the totals are the sum of all changes. A run's folders are:

    carts/run=N     id, sales_date, product_id, units; a cart that adds nothing has one row without an item
    changes/run=N   sales_date, product_id, carts, units
    done/run=N      the landing time that the run reached, written last
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwright.functions import cart_day
from cartwright.session import join_path
from cartwright.sources.tables import distinct_rows


def landed_at() -> Column:
    return F.col("fetched_at").cast("timestamp_ntz")


def item_days(carts: DataFrame) -> DataFrame:
    """What the latest version of each cart adds: id, sales_date, product_id, units."""
    latest = Window.partitionBy("id").orderBy(F.desc("fetched_at"), F.desc_nulls_last("__v"))
    current = distinct_rows(carts).withColumn("_rank", F.rank().over(latest)).where("_rank = 1")
    dated = current.withColumn("sales_date", cart_day(F.col("date")))
    items = F.when(F.col("sales_date").isNotNull(), F.filter("products", lambda line: line["productId"].isNotNull()))
    lines = dated.select("id", "sales_date", F.explode_outer(items).alias("_line"))
    return lines.groupBy("id", "sales_date", F.col("_line.productId").alias("product_id")).agg(
        F.coalesce(F.sum("_line.quantity"), F.lit(0)).cast("bigint").alias("units"))


def last_run(spark: SparkSession, folder: str) -> tuple[int, datetime | None]:
    """Number of the last finished run and the landing time that it reached."""
    try:
        done = spark.read.schema("reached timestamp_ntz, run int").json(join_path(folder, "done"))
    except AnalysisException:
        return 0, None
    last = done.orderBy(F.desc("run")).first()
    return (last["run"], last["reached"]) if last else (0, None)


def after(since: datetime | None) -> Column:
    return F.lit(True) if since is None else landed_at() > at(since)


def at(moment: datetime) -> Column:
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def add_landed(carts: DataFrame, folder: str, until: datetime) -> None:
    """One run: bring the totals in ``folder`` up to the carts that landed by ``until``.

    Carts must land in the order of fetched_at. A run that stopped is redone in full; one whose time has
    been reached already changes nothing.
    """
    spark = carts.sparkSession
    done, since = last_run(spark, folder)
    if since is not None and until <= since:
        return
    run = f"run={done + 1}"
    item_days(carts.where(after(since) & (landed_at() <= at(until)))).write.mode("overwrite").parquet(
        join_path(folder, "carts", run))
    added = spark.read.parquet(join_path(folder, "carts", run))
    changes = added.withColumn("carts", F.lit(1))
    if done:
        earlier = spark.read.parquet(join_path(folder, "carts")).where(F.col("run") <= done)
        resent = earlier.join(added.select("id").distinct(), "id", "left_semi").withColumn(
            "_last", F.max("run").over(Window.partitionBy("id"))).where("run = _last")
        changes = changes.unionByName(resent.select(
            "id", "sales_date", "product_id", (-F.col("units")).alias("units"), F.lit(-1).alias("carts")))
    changes.where("product_id IS NOT NULL").groupBy("sales_date", "product_id").agg(
        F.sum("carts").alias("carts"), F.sum("units").alias("units")).where("carts != 0 OR units != 0").write.mode(
        "overwrite").parquet(join_path(folder, "changes", run))
    spark.range(1).select(at(until).alias("reached")).coalesce(1).write.mode("overwrite").json(
        join_path(folder, "done", run))


def catch_up(carts: DataFrame, folder: str, days: int) -> None:
    """Runs of up to ``days`` landing days each, until all that has landed is in the totals."""
    _, since = last_run(carts.sparkSession, folder)
    first, last = carts.where(after(since)).agg(F.min(landed_at()), F.max(landed_at())).first()
    while first is not None and first <= last:
        until = min(datetime(first.year, first.month, first.day) + timedelta(days=days, microseconds=-1), last)
        add_landed(carts, folder, until)
        first = until + timedelta(microseconds=1)


def item_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Carts and units of each item and day with sales: sales_date, product_id, carts, units."""
    changes = spark.read.schema("sales_date date, product_id bigint, carts bigint, units bigint").parquet(
        join_path(folder, "changes", "*"))
    return changes.groupBy("sales_date", "product_id").agg(
        F.sum("carts").alias("carts"), F.sum("units").alias("units")).where("carts > 0")
