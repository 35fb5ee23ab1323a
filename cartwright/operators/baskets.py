"""Market-basket mining over carts: co-occurring pairs and association rules.

A basket is the set of items (or categories) over all rows of one cart id. Pair counting works
on distinct baskets: identical baskets are first counted once with their multiplicity, and only
items that can reach the minimum count (the Apriori property) take part, so the pair expansion
runs once per distinct pruned basket rather than once per cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.tables import join_spread


def basket_sets(pairs: DataFrame, basket: str, item: str) -> DataFrame:
    """(basket, item) rows -> one row per basket with its sorted, distinct ``items`` array.

    The per-basket set is bounded by the number of distinct items, however many rows the basket
    had; rows are de-duplicated before they are gathered.
    """
    distinct = pairs.where(F.col(item).isNotNull()).select(basket, item).distinct()
    return distinct.groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items"))


def weighted_pair_counts(baskets: DataFrame) -> DataFrame:
    """Pair counts from baskets: (a, b, pair_count), a < b, baskets counted once each."""
    distinct = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("_weight"))
    # Each item is paired with those behind it, a row at a time, so a large basket is no large value.
    rest = distinct.select("_weight", "items", F.posexplode("items").alias("_at", "a"))
    pairs = rest.select("_weight", "a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.sum("_weight").alias("pair_count"))


def pair_affinity(pairs: DataFrame, basket: str, item: str, min_count: int) -> DataFrame:
    """Support, confidence and lift of item pairs found together in at least ``min_count`` baskets."""
    baskets = basket_sets(pairs, basket, item).where(F.size("items") > 0)
    n = baskets.agg(F.count(F.lit(1))).scalar()
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets"))
    frequent = counts.where(F.col("baskets") >= min_count)
    frequent_items = frequent.select(F.col("item").alias(item))
    pruned = join_spread(pairs, frequent_items, item, "left_semi")
    pair_counts = weighted_pair_counts(basket_sets(pruned, basket, item).where(F.size("items") >= 2))
    kept = pair_counts.where(F.col("pair_count") >= min_count)
    ca = frequent.select(F.col("item").alias("a"), F.col("baskets").alias("count_a"))
    cb = frequent.select(F.col("item").alias("b"), F.col("baskets").alias("count_b"))
    out = kept.join(ca, "a").join(cb, "b")
    return out.select(
        "a", "b", "pair_count", "count_a", "count_b",
        (F.col("pair_count") / F.col("count_a")).alias("confidence_ab"),
        (F.col("pair_count") * n / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Frequent itemsets at any size and their single-consequent rules, with FP-growth.

    ``baskets`` has one non-empty ``items`` array of distinct values per basket. Spark's
    FP-growth (parallel FP-growth) finds every set whose support reaches ``min_support`` and the
    rules X -> y whose confidence reaches ``min_confidence``.
    """
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
