"""The landed shop tables and the report inputs derived from them.

Landed tables are Parquet, one folder or file per table, named after the table. Reports read
them through the functions below, which fix the shared input rules: rows repeated in every
column are delivered more than once by the API and count once; rows that only share an id are
distinct records (for example a re-sent cart with one more line) and all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import customer_name, to_units
from cartwright.session import join_path

SHOP_TABLES = ("products", "users", "carts", "payload_lines", "staged_records")

# Column metadata of stored distinct rows: all columns that the table had then.
DISTINCT_COLUMNS = "distinct_columns"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table: ``<data_dir>/<name>.parquet``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated in every column kept once (nulls compare equal).

    A whole table that ``store_distinct`` wrote is taken as it is.
    """
    stored = all(field.metadata.get(DISTINCT_COLUMNS) == df.columns for field in df.schema.fields)
    return df if stored else df.dropDuplicates()


def store_distinct(df: DataFrame, path: str) -> None:
    """Write the distinct rows of a table, so that many reports can share the work of finding them."""
    mark = {DISTINCT_COLUMNS: df.columns}
    distinct_rows(df).select(*[F.col(f"`{c}`").alias(c, metadata=mark) for c in df.columns]).write.parquet(path)


def catalog(products: DataFrame) -> DataFrame:
    """Distinct catalog records with the rating opened: rating_rate, rating_count."""
    return distinct_rows(products).select(
        "id", "title", "price", "description", "category", "image",
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
    )


def customers(users: DataFrame) -> DataFrame:
    """Distinct customer records with the fields reports read (never the password)."""
    return distinct_rows(users).select(
        "id", "email", "username",
        F.col("address.city").alias("address_city"),
        F.col("address.zipcode").alias("address_zipcode"),
        customer_name(F.col("name.firstname"), F.col("name.lastname")).alias("customer_name"),
    )


def cart_rows(carts: DataFrame) -> DataFrame:
    """Distinct cart rows (re-sent versions of a cart differ and all stay)."""
    return distinct_rows(carts)


def cart_lines(carts: DataFrame, *keep: str) -> DataFrame:
    """One row per cart line with the cart's ``keep`` columns; empty and null lists emit none."""
    return carts.select(*keep, F.inline("products"))


def price_lookup(products: DataFrame) -> DataFrame:
    """Distinct catalog records reduced to (productId, price units, category) for line joins."""
    return catalog(products).select(
        F.col("id").alias("productId"),
        to_units(F.col("price")).alias("price_units"),
        "category",
    )


def known_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """The non-null values of an id column, for existence checks.

    Repeats stay: they don't matter there, and a join with an aggregated side can't split a hot key.
    """
    return df.select(F.col(column).alias("_known_id")).where(F.col("_known_id").isNotNull())


def exists_in(df: DataFrame, key: Column | str, ids: DataFrame, how: str) -> DataFrame:
    """Semi (``how='left_semi'``) or anti (``how='left_anti'``) join of df on key against ids."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.join(ids, key_col == ids["_known_id"], how)


def join_spread(df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", ways: int = 16) -> DataFrame:
    """Join ``df`` to the much smaller ``lookup`` on ``key``, with the rows of each key dealt out to ``ways`` tasks.

    A few items and customers hold a large share of all lines. Lookup rows are sent once for each way.
    """
    sent = lookup.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    dealt = df.withColumn("_way", F.pmod(F.xxhash64(*df.columns), F.lit(ways)).cast("int"))
    return dealt.join(sent, [key, "_way"], how).drop("_way")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows out to ``partitions`` tasks before costly parsing; by default leave them as they are.

    Worth its shuffle only for a landed table that came as one unsplittable file.
    """
    return df if partitions is None else df.repartition(partitions)
