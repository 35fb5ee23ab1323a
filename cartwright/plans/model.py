"""A star model of the shop for reporting tools: items, customers, days and sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions import cart_day
from cartwright.session import join_path
from cartwright.sources.publish import table_replace
from cartwright.sources.tables import cart_rows, catalog, customers

UNKNOWN = -1


def one_per_id(df: DataFrame) -> DataFrame:
    """One row for each id, and one with id -1 and nulls for everything unknown."""
    known = df.where(F.col("id").isNotNull() & (F.col("id") != UNKNOWN)).dropDuplicates(["id"])
    blank = df.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == "id" else None).cast(f.dataType).alias(f.name) for f in df.schema])
    return known.unionByName(blank)


def build_sales_model(spark: SparkSession, carts: DataFrame, products: DataFrame, users: DataFrame,
                      root: str) -> DataFrame:
    """Write the tables items, customers, days and sales of database ``shop``; returns the sales.

    Sales hold the lines of each cart's last landed version. Keys without a catalog item or customer
    are -1. The customer table has no passwords.
    """
    def write(name: str, df: DataFrame, comment: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(table_replace(spark, df, name, comment, join_path(root, "model")))

    items = write("items", one_per_id(catalog(products)), "Catalog items, one row each")
    people = write("customers", one_per_id(customers(users)), "Customers, one row each")

    newest = F.rank().over(Window.partitionBy("id").orderBy(F.desc("fetched_at"), F.desc_nulls_last("__v")))
    lines = cart_rows(carts).withColumn("_rank", newest).where("_rank = 1").select(
        F.col("id").alias("cart_id"), "userId", cart_day(F.col("date")).alias("cart_date"),
        F.posexplode("products").alias("_at", "_line"))
    # Read back from their files, the tables don't come sorted into place by id, so hot keys can be split.
    sales = lines.join(people.select(F.col("id").alias("_customer")), F.col("userId") == F.col("_customer"), "left").join(
        items.select(F.col("id").alias("_item")), F.col("_line.productId") == F.col("_item"), "left").select(
        "cart_id", (F.col("_at") + 1).alias("line_no"), "cart_date",
        F.coalesce("_customer", F.lit(UNKNOWN).cast("long")).alias("customer_key"),
        F.coalesce("_item", F.lit(UNKNOWN).cast("long")).alias("product_key"), "_line.quantity")
    sales = write("sales", sales, "Cart lines of the last landed version of each cart")
    days = sales.agg(F.min("cart_date").alias("a"), F.max("cart_date").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day")).select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"), F.dayofweek("day").alias("weekday"))
    write("days", days, "Every calendar day from the first to the last sale")
    return sales
