"""Customer accounts that seem to belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.graph import connected_components
from cartwright.session import cut_lineage

PARTS = 64  # an email or username on very many accounts is dealt out over this many groups


def duplicate_customer_accounts(users: DataFrame) -> DataFrame:
    """Groups of two or more accounts connected by a shared email or a shared username.

    Both compare without case and outer spaces; blank ones link nothing. Each account is linked to the
    least account of its part of those with the same value, and these to the least of all parts.
    """
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("value"))
                       for c in ("email", "username")])
    keyed = users.select("id", F.inline(values)).where(F.col("value").rlike(r"\S")).distinct().withColumn(
        "_part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    near = cut_lineage(keyed.groupBy("kind", "value", "_part").agg(F.min("id").alias("_near")))
    root = near.groupBy("kind", "value").agg(F.min("_near").alias("_root"))
    edges = keyed.join(near, ["kind", "value", "_part"]).select(F.col("id").alias("src"), F.col("_near").alias("dst"))
    edges = edges.unionByName(near.join(root, ["kind", "value"]).select(
        F.col("_near").alias("src"), F.col("_root").alias("dst")))
    members = cut_lineage(connected_components(users.select(F.col("id").alias("node")).distinct(), edges))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    return members.join(sizes, "component").select(
        F.col("node").alias("userid"), F.col("component").alias("group_id"), "accounts")
