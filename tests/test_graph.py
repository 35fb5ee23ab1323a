"""Connected components against a direct search, and the passes of influence."""

from __future__ import annotations

import random

import pytest

from cartwright.operators import graph
from cartwright.operators.graph import connected_components
from cartwright.session import cut_lineage


def least_reachable(nodes, edges):
    near = {n: {n} for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


@pytest.mark.parametrize("task_edges", [3, 1_000_000])
def test_components_with_a_crowded_centre(spark, task_edges):
    pick = random.Random(5)
    nodes = list(range(-20, 160))
    centre = [(60, n) for n in range(40, 90)] + [(89, 60), (40, 60)]
    chain = [(n, n + 1) for n in range(90, 110)]
    edges = centre + chain + [(pick.randrange(110, 160), pick.randrange(110, 160)) for _ in range(30)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"), task_edges)
    assert sorted(map(tuple, got.collect())) == sorted(least_reachable(nodes, edges).items())


def test_components_without_edges(spark):
    nodes = spark.createDataFrame([(3,), (1,)], "node long")
    got = connected_components(nodes, spark.createDataFrame([], "src long, dst long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (3, 3)]


def test_influence_reads_the_links_once_per_pass(spark, monkeypatch):
    joins = []

    def counted(df):
        joins.append(df._jdf.queryExecution().analyzed().toString().count("Join "))
        return cut_lineage(df)

    monkeypatch.setattr(graph, "cut_lineage", counted)
    ring = [(n, (n + step) % 9, 1 + n % 2) for n in range(9) for step in (1, 8)]
    found = graph.influence(spark.range(10).toDF("node"), spark.createDataFrame(ring, "src long, dst long, weight long"))
    assert abs(sum(r.influence for r in found.collect()) - 1) < 1e-9
    assert max(joins) <= 3
