"""Upserting landed records into a current table by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_id(df: DataFrame, id_col: str = "id", order: tuple[str, ...] = ("fetched_at", "__v")) -> DataFrame:
    """One row per id: the greatest by ``order`` (nulls lowest), remaining ties by full row.

    A max over a struct is an ordinary aggregate with partial results per task, so an id with
    very many versions is reduced before the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in order]
    ranked = F.struct(*[F.col(f"`{c}`") for c in order], *[F.col(f"`{c}`") for c in rest])
    latest = df.groupBy(F.col(f"`{id_col}`").alias("_merge_id")).agg(F.max(ranked).alias("_row"))
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in df.columns])


def merge_by_id(current: DataFrame | None, batch: DataFrame, id_col: str = "id",
                order: tuple[str, ...] = ("fetched_at", "__v")) -> DataFrame:
    """The current table after upserting ``batch``: new ids inserted, older versions replaced.

    Only ids present in the batch are re-decided: the rest of the current table passes through
    an anti join untouched, and the touched ids (current and incoming versions together) keep
    their latest row. Merging is idempotent and order-insensitive: merging a batch twice, or the
    same rows split differently into batches, gives the same table.
    """
    incoming = latest_by_id(batch, id_col, order)
    if current is None:
        return incoming
    touched = incoming.select(F.col(f"`{id_col}`").alias("_touched"))
    key = F.col(f"`{id_col}`")
    untouched = current.join(touched, key == F.col("_touched"), "left_anti")
    revisited = current.join(touched, key == F.col("_touched"), "left_semi")
    return untouched.unionByName(latest_by_id(revisited.unionByName(incoming), id_col, order))
