"""Cleaning raw datasets: column names, exact repeats and empty rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standard_name(name: str) -> str:
    """Strip, lowercase, spaces to '_', then drop every character but letters, digits and '_'."""
    return re.sub(r"[^\w]", "", name.strip().lower().replace(" ", "_"))


def standard_names(columns: list[str]) -> list[str]:
    """Every name by ``standard_name``; an empty or colliding one is an error."""
    names = [standard_name(c) for c in columns]
    empty = [c for c, n in zip(columns, names) if not n]
    if empty:
        raise ValueError(f"column names become empty when standardized: {empty}")
    seen: dict[str, str] = {}
    for original, new in zip(columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return names


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by ``standard_names``."""
    return df.toDF(*standard_names(df.columns))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (nulls equal)."""
    return df.dropDuplicates()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose columns are all null."""
    return df.na.drop(how="all")


def clean_dataset(df: DataFrame) -> DataFrame:
    """Standardize names, drop exact repeats, then drop all-null rows. Values never change."""
    return drop_empty_rows(drop_repeated_rows(standardize_columns(df)))


def cleaning_stats(name: str, raw: DataFrame, cleaned_columns: list[str]) -> DataFrame:
    """One row of counts for a dataset: rows in, repeats removed, empty removed, rows out.

    Counted in one aggregation over the distinct rows (with their copy counts), so the raw data
    is shuffled once.
    """
    renamed = standardize_columns(raw)
    all_null = F.lit(True)
    for c in renamed.columns:
        all_null = all_null & F.col(f"`{c}`").isNull()
    per_row = renamed.groupBy(*[F.col(f"`{c}`") for c in renamed.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))
    stats = per_row.agg(
        F.sum("_copies").alias("rows_in"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(all_null).alias("empty_removed"),
    )
    return stats.select(
        F.lit(name).alias("dataset"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("repeats_removed"),
        F.col("empty_removed").cast("bigint").alias("empty_removed"),
        (F.col("_distinct") - F.col("empty_removed")).cast("bigint").alias("rows_out"),
        F.lit(",".join(cleaned_columns)).alias("column_names"),
    )
