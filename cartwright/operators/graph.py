"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): every round is one aggregation and one join over the edge
list, never a gathered neighbour list, and the edge set converges to one star per component
centred on its least node in O(log^2 n) rounds. Each round's edges are checkpointed into the
shared folder, so the lineage stays one round deep and a lost executor redoes only that round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.session import cut_lineage

TASK_EDGES = 1_000_000


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (src, dst) with src > dst, without self loops or repeats."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _least(edges: DataFrame) -> DataFrame:
    """The least neighbour ``_m`` of each src, and its number of edges."""
    return edges.groupBy("src").agg(F.min("dst").alias("_m"), F.count(F.lit(1)).alias("_edges"))


def _beside_least(edges: DataFrame, least: DataFrame, crowded: bool, task_edges: int) -> DataFrame:
    """Edges with the ``_m`` of their src.

    The centre of a giant component has an edge to each of its nodes. Where ``crowded`` says that a node can have
    more than ``task_edges``, the edges of such nodes are dealt over as many tasks as they fill. The list of these
    nodes can be sent everywhere: it has at most one for every ``task_edges`` edges.
    """
    if not crowded:
        return edges.join(least.select("src", "_m"), "src")
    parts = F.ceil(F.col("_edges") / task_edges).cast("int")
    centres = least.where(F.col("_edges") > task_edges).select("src", parts.alias("_parts"))
    dealt = edges.join(F.broadcast(centres), "src", "left").select(
        "src", "dst", F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"))
    spread = least.select("src", "_m", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    return dealt.join(spread, ["src", "_part"]).select("src", "dst", "_m")


def _large_star(edges: DataFrame, crowded: bool = False, task_edges: int = TASK_EDGES) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's closed neighbourhood."""
    both = _both_ways(edges)
    linked = _beside_least(both, _least(both), crowded, task_edges).where(F.col("dst") > F.col("src"))
    return _normalized(linked.select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst")))


def _small_star(edges: DataFrame, crowded: bool = False, task_edges: int = TASK_EDGES) -> DataFrame:
    """Link u and each of its smaller neighbours to the least of them."""
    least = _least(edges)
    to_least = _beside_least(edges, least, crowded, task_edges).select(
        F.col("dst").alias("src"), F.col("_m").alias("dst"))
    self_link = least.select(F.col("src"), F.col("_m").alias("dst"))
    return _normalized(to_least.unionByName(self_link))


def _checksum(edges: DataFrame) -> tuple:
    """Row count and order-free hashes of a distinct edge list, to tell whether a round changed it."""
    code = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(code % (1 << 31))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Label each node with the least node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` columns of the same type.
    Returns (node, component). Nodes without edges are their own component. Rounds go on until
    one leaves the edges unchanged. No task gets more than about ``task_edges`` edges of one node.
    """
    current = cut_lineage(_normalized(edges))
    seen, found = None, _checksum(current)
    while found[0] and found != seen:
        crowded = found[0] > task_edges
        current = cut_lineage(_small_star(_large_star(current, crowded, task_edges), crowded, task_edges))
        seen, found = found, _checksum(current)
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["src"], "left").select(
        "node", F.least(F.coalesce(F.col("component"), F.col("node")), F.col("node")).alias("component"))


def influence(nodes: DataFrame, links: DataFrame, follow: float = 0.85, precision: float = 1e-5,
              steps: int = 3) -> DataFrame:
    """Influence of each node, passed on along weighted links: node, influence; they sum to 1.

    ``links`` has src, dst and weight, in both directions. A node passes the share ``follow`` of its influence
    on to its neighbours in proportion to the weights; what is left, and all of nodes without links, goes to
    every node alike. Passes go on until none of them changes a node by more than ``precision`` of its
    influence, which is looked at every ``steps`` passes. The ranks are written after each pass, which reads them
    three times. The links stay in place by src, so that a pass moves only the ranks.
    """
    total = nodes.count()
    sums = links.groupBy("src").agg(F.sum("weight").alias("_sum"))
    width = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = links.join(sums, "src").select("src", "dst", (F.col("weight") / F.col("_sum")).alias("share")).repartition(
        width, "src").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = cut_lineage(nodes.join(sums.select(F.col("src").alias("node"), F.lit(True).alias("_linked")), "node", "left")
                        .select("node", F.coalesce("_linked", F.lit(False)).alias("linked"),
                                F.lit(1.0 / max(total, 1)).alias("influence")))
    change = 1.0 if total else 0.0
    while change > precision:
        for _ in range(steps):
            before = ranks.withColumnRenamed("influence", "_before")
            kept = ranks.where("linked").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).scalar()
            got = shares.join(ranks, shares["src"] == ranks["node"]).groupBy("dst").agg(
                F.sum(F.col("influence") * F.col("share")).alias("_got"))
            latest = cut_lineage(before.join(got, before["node"] == got["dst"], "left").select(
                "node", "linked", "_before", ((1 - follow * kept) / total + follow * F.coalesce("_got", F.lit(0.0)))
                .alias("influence")))
            ranks = latest.drop("_before")
        change = latest.agg(F.max(F.abs(F.col("influence") / F.col("_before") - 1))).first()[0]
    shares.unpersist()
    return ranks.select("node", "influence")
