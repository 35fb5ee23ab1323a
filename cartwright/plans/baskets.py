"""Basket reports: what is bought together, at item and category level.

Baskets pool the lines of all rows of one cart id. Lines are reduced to distinct (cart id, item)
pairs before anything is gathered, so a cart delivered many times never grows its basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.baskets import association_rules, basket_sets, pair_affinity, weighted_pair_counts
from cartwright.operators.graph import connected_components, influence
from cartwright.operators.sketches import heavy_hitters
from cartwright.session import cut_lineage
from cartwright.sources.tables import cart_lines, catalog


def _cart_items(carts: DataFrame) -> DataFrame:
    """Distinct (cart id, item) pairs. Repeated deliveries of a row add no new pair, so the
    landed rows are used as they are, without a separate shuffle to remove repeats."""
    return cart_lines(carts, "id").where(F.col("productId").isNotNull()).select("id", "productId").distinct()


def _cart_categories(carts: DataFrame, products: DataFrame) -> DataFrame:
    categories = catalog(products).where(F.col("category").isNotNull()).select(
        F.col("id").alias("productId"), "category").distinct()
    return _cart_items(carts).join(categories, "productId").select("id", "category").distinct()


def cross_category_pairs(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Carts holding items of both of two categories, per unordered category pair."""
    baskets = basket_sets(_cart_categories(carts, products), "id", "category").where(F.size("items") >= 2)
    return weighted_pair_counts(baskets).select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("pair_count").alias("carts"))


def product_pair_affinity(carts: DataFrame, min_carts: int = 10) -> DataFrame:
    """Item pairs bought together in at least ``min_carts`` carts, with confidence and lift."""
    affinity = pair_affinity(_cart_items(carts), "id", "productId", min_carts)
    return affinity.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"),
        F.col("pair_count").alias("pair_carts"), F.col("count_a").alias("carts_a"),
        F.col("count_b").alias("carts_b"), "confidence_ab", "lift")


def category_association_rules(carts: DataFrame, products: DataFrame, min_support: float = 0.01,
                               min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y between categories bought together, from frequent category sets."""
    baskets = basket_sets(_cart_categories(carts, products), "id", "category").where(F.size("items") > 0)
    return association_rules(baskets.select("items"), min_support, min_confidence)


def copurchase_components(carts: DataFrame) -> DataFrame:
    """Connected components of the co-purchase graph, labelled by their least item id.

    Items sharing a cart are connected through the cart's least item (a star per cart), which
    keeps the same components as linking every pair while emitting one edge per line.
    """
    items = _cart_items(carts)
    least = items.groupBy("id").agg(F.min("productId").alias("_least"))
    edges = items.join(least, "id").where(F.col("productId") != F.col("_least")).select(
        F.col("productId").alias("src"), F.col("_least").alias("dst"))
    nodes = items.select(F.col("productId").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    return labels.select(F.col("node").alias("product_id"), "component")


def approx_top_products(carts: DataFrame, min_share: float = 0.005, error_share: float = 0.001) -> DataFrame:
    """Items whose units reach ``min_share`` of all units, from fixed-size per-task summaries.

    Reads every landed row as it arrived; only positive quantities count as units.
    """
    lines = cart_lines(carts).where(F.col("quantity") > 0)
    hitters = heavy_hitters(lines, "productId", "quantity", min_share, error_share)
    return hitters.select(F.col("productId").alias("product_id"), F.col("estimate").alias("units_estimate"))


def influential_items(carts: DataFrame) -> DataFrame:
    """Influence of each item in the co-purchase graph, and with how many others it was bought.

    Items are linked by the number of carts that hold both, and influence passes along these links.
    """
    items = _cart_items(carts)
    pairs = weighted_pair_counts(basket_sets(items, "id", "productId").where(F.size("items") >= 2))
    links = cut_lineage(pairs.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                                       F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
                                     .alias("_link"), F.col("pair_count").alias("weight")).select("_link.*", "weight"))
    nodes = cut_lineage(items.select(F.col("productId").alias("node")).distinct())
    degrees = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("linked_items"))
    return influence(nodes, links).join(degrees, "node", "left").select(
        F.col("node").alias("product_id"), F.coalesce("linked_items", F.lit(0)).cast("bigint").alias("linked_items"),
        "influence")
