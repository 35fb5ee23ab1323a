"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cartwright import jobs
from tests.conftest import sf_dir


def _carts(scale: str) -> list[dict]:
    rows = pq.read_table(f"{sf_dir(scale)}/carts.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = repr(sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _products(scale: str) -> list[dict]:
    return pq.read_table(f"{sf_dir(scale)}/products.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copurchase_components_match_union_find(spark, scale):
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    baskets = defaultdict(set)
    for cart in _carts(scale):
        for line in cart["products"] or []:
            if line["productId"] is not None:
                baskets[cart["id"]].add(line["productId"])
    for items in baskets.values():
        for item in items:
            parent.setdefault(item, item)
        items = sorted(items)
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {node: min(group) for group in members.values() for node in group}
    actual = {r.product_id: r.component for r in jobs.copurchase_components(spark, sf_dir(scale)).collect()}
    assert actual == expected


def test_category_association_rules_match_enumeration(spark):
    scale = "sf0.001"
    categories = defaultdict(set)
    for p in _products(scale):
        if p["category"] is not None:
            categories[p["id"]].add(p["category"])
    baskets = defaultdict(set)
    for cart in _carts(scale):
        for line in cart["products"] or []:
            baskets[cart["id"]] |= categories.get(line["productId"], set())
    baskets = [frozenset(b) for b in baskets.values() if b]
    n = len(baskets)
    support = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for subset in itertools.combinations(sorted(b), size):
                support[frozenset(subset)] += 1
    frequent = {s: c for s, c in support.items() if c >= math.ceil(0.01 * n)}
    expected = {}
    for itemset, count in frequent.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            x = itemset - {y}
            confidence = count / frequent[x]
            if confidence >= 0.3:
                expected[(tuple(sorted(x)), y)] = (count / n, confidence, confidence / (frequent[frozenset([y])] / n))
    rows = jobs.category_association_rules(spark, sf_dir(scale)).collect()
    actual = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in rows}
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert actual[key] == pytest.approx(values, rel=1e-9)


def test_approx_top_products_error_bounds(spark):
    scale = "sf0.01"
    units = Counter()
    rows = pq.read_table(f"{sf_dir(scale)}/carts.parquet").to_pylist()
    for cart in rows:
        for line in cart["products"] or []:
            if line["quantity"] is not None and line["quantity"] > 0 and line["productId"] is not None:
                units[line["productId"]] += line["quantity"]
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, sf_dir(scale)).collect()}
    for item, exact in units.items():
        if exact >= 0.01 * total:
            assert item in got
        if exact < 0.0025 * total:
            assert item not in got
    for item, estimate in got.items():
        assert abs(estimate - units[item]) <= 0.001 * total


def test_approx_daily_distinct_customers_within_five_percent(spark):
    scale = "sf0.01"
    exact = defaultdict(set)
    for cart in pq.read_table(f"{sf_dir(scale)}/carts.parquet").to_pylist():
        if cart["userId"] is not None and cart["date"] is not None:
            exact[cart["date"][:10]].add(cart["userId"])
    rows = jobs.approx_daily_distinct_customers(spark, sf_dir(scale)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        true = len(exact[r.cart_date.isoformat()])
        assert abs(r.customers_estimate - true) <= 0.05 * true


def test_approx_price_percentiles_rank_bounds(spark):
    scale = "sf0.01"
    seen, prices = set(), defaultdict(list)
    for p in _products(scale):
        key = repr(sorted(p.items()))
        if key in seen or p["price"] is None:
            continue
        seen.add(key)
        prices[p["category"]].append(p["price"])
    rows = jobs.approx_price_percentiles_by_category(spark, sf_dir(scale)).collect()
    assert {r.category for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r.category])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_kmeans_assigns_every_buying_customer_once(spark):
    rows = jobs.customer_segments_kmeans(spark, sf_dir("sf0.01")).collect()
    ids = [r.userid for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    users = {u["id"] for u in pq.read_table(f"{sf_dir('sf0.01')}/users.parquet").to_pylist()}
    buyers = {c["userId"] for c in _carts("sf0.01") if c["userId"] in users}
    assert set(ids) == buyers
