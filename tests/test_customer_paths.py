"""Sessions, turnover, buying patterns, influence and feed comparison against direct versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from cartwright import jobs
from cartwright.plans import baskets, demand, reconcile, sequences, sessions, turnover
from cartwright.schemas import LANDED_CARTS
from cartwright.sources.tables import read_table
from tests.conftest import sf_dir

LANDED = datetime(2020, 3, 3)


def cart_table(spark, rows):
    """Carts (id, customer, date, items), made up for the test."""
    return spark.createDataFrame([(i, user, day, items and [(item, 1) for item in items], 0, LANDED)
                                  for i, user, day, items in rows], LANDED_CARTS)


def test_sessions_end_after_a_day_without_carts(spark):
    carts = cart_table(spark, [
        (1, 5, "2020-01-01T10:00:00.000Z", [1, 2]), (2, 5, "2020-01-02T10:00:00Z", [2, None]), (2, 5, "2020-01-02T10:00:00Z", []),
        (3, 5, "2020-01-03T10:00:01Z", None), (4, 6, "2020-01-01T00:00:00Z", [7]), (5, 6, "2020-01-01T23:59:59Z", [8]),
        (6, None, "2020-01-01T00:00:00Z", [1]), (7, 6, None, [1])])
    got = sorted(map(tuple, sessions.shopping_sessions(carts).collect()))
    assert got == [
        (5, datetime(2020, 1, 1, 10), datetime(2020, 1, 2, 10), 2, 2),
        (5, datetime(2020, 1, 3, 10, 0, 1), datetime(2020, 1, 3, 10, 0, 1), 1, 0),
        (6, datetime(2020, 1, 1), datetime(2020, 1, 1, 23, 59, 59), 2, 2)]
    assert sessions.shopping_sessions(carts.limit(0)).count() == 0


def test_turnover_is_near_the_exact_numbers(spark):
    months = defaultdict(set)
    for row in read_table(spark, sf_dir("sf0.01"), "carts").where("userId IS NOT NULL AND date IS NOT NULL").collect():
        months[row.date[:7]].add(row.userId)
    rows = jobs.customer_turnover(spark, sf_dir("sf0.01")).orderBy("month").collect()
    assert [f"{r.month:%Y-%m}" for r in rows] == sorted(months)[1:]
    for row, (before, now) in zip(rows, zip(sorted(months), sorted(months)[1:])):
        before, now = months[before], months[now]
        exact = [len(now), len(now & before), len(before - now), len(now - before)]
        assert np.allclose([row.active, row.kept, row.lost, row.gained], exact, atol=0.05 * len(now | before))


def test_months_without_carts_lose_everyone(spark):
    carts = cart_table(spark, [(1, 1, "2020-01-31T10:00:00Z", []), (2, 2, "2020-01-01T10:00:00Z", []),
                               (3, 2, "2020-03-01T10:00:00Z", []), (4, None, "2020-05-01T10:00:00Z", [])])
    got = turnover.customer_turnover(turnover.daily_customers(carts)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(date(2020, 2, 1), 0, 0, 2, 0), (date(2020, 3, 1), 1, 0, 0, 1)]
    assert turnover.customer_turnover(turnover.daily_customers(carts.limit(0))).count() == 0


def test_next_purchase_patterns_by_trying_all_sequences(spark):
    rows, days = [], [[1, 2], [3], [1], [2, 3], [1, 3], [2]]
    for user in range(7):
        for day in range(3 + user % 2):
            rows.append((len(rows), user, f"2020-01-{day + 1:02d}T10:00:00Z", days[(user * 2 + day) % 6]))
    rows += [(100, 0, "2020-01-01T12:00:00Z", [1]), (101, 9, "2020-01-01T12:00:00Z", []), (102, None, "2020-01-01T12:00:00Z", [1])]
    histories = defaultdict(lambda: defaultdict(set))
    for _, user, day, items in rows:
        if user is not None and items:
            histories[user][day[:10]].update(items)
    histories = [[h[day] for day in sorted(h)] for h in histories.values()]
    sets = [c for n in (1, 2, 3) for c in combinations((1, 2, 3), n)]

    def followers(pattern):
        def follows(history):
            at = 0
            for day in history:
                at += at < len(pattern) and set(pattern[at]) <= day
            return at == len(pattern)
        return sum(map(follows, histories))

    want, level = {}, [(s,) for s in sets]
    while level:
        level = [p for p in level if followers(p) >= 3]
        want |= {p: (followers(p), followers(p[:-1])) for p in level if len(p) > 1}
        level = [(*p, s) for p in level for s in sets]
    got = sequences.next_purchase_patterns(cart_table(spark, rows), 3 / 7).collect()
    assert {tuple(map(tuple, r.pattern)): r.customers for r in got} == {p: n for p, (n, _) in want.items()} != {}
    for r in got:
        n, before = want[tuple(map(tuple, r.pattern))]
        assert (r.support, r.confidence) == (pytest.approx(n / 7), pytest.approx(n / before))


def test_influence_solves_its_equation(spark):
    held = defaultdict(set)
    for row in read_table(spark, sf_dir("sf0.001"), "carts").collect():
        held[row.id].update(line.productId for line in row.products or [] if line.productId is not None)
    held[-1] = {-5}  # an item that is only bought alone
    items = sorted(set().union(*held.values()))
    at, weights = {item: i for i, item in enumerate(items)}, Counter()
    for cart in held.values():
        weights.update((at[a], at[b]) for a in cart for b in cart if a != b)
    size, passing = len(items), np.zeros((len(items), len(items)))
    for (a, b), n in weights.items():
        passing[a, b] = n
    sums = passing.sum(0)
    passing = np.where(sums > 0, passing / np.where(sums > 0, sums, 1), 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * passing, np.full(size, 0.15 / size))
    carts = cart_table(spark, [(i, 1, None, sorted(cart)) for i, cart in held.items()])
    got = {r.product_id: (r.linked_items, r.influence) for r in baskets.influential_items(carts).collect()}
    assert {item: links for item, (links, _) in got.items()} == {item: sum(a == at[item] for a, _ in weights) for item in items}
    assert np.allclose([got[item][1] for item in items], exact, rtol=1e-3, atol=0)
    assert baskets.influential_items(carts.limit(0)).count() == 0


def test_feed_and_tables_are_compared_by_record(spark):
    table = spark.createDataFrame([(1, "a", 1.5, LANDED), (1, "a", 2.0, LANDED), (2, None, 1.0, LANDED), (3, "c", None, LANDED),
                                   (4, "d", 4.0, LANDED)], "id long, title string, price double, fetched_at timestamp")
    fed = spark.createDataFrame([(1, (1, "a", 2.0)), (2, (2, None, None)), (4, (4, "D", 4.5)), (5, (5, "e", 1.0))],
                                "id long, _record struct<id: long, title: string, price: double>")
    got = reconcile.compare_with_feed(table, fed, "products").orderBy("id").collect()
    assert [tuple(r) for r in got] == [("products", 2, "different", ["price"]), ("products", 3, "only_table", None),
                                       ("products", 4, "different", ["price", "title"]), ("products", 5, "only_feed", None)]


def test_newest_valid_record_of_the_feed_counts(spark):
    # Made-up feed lines: an older and a newer version, a partial one and one that is no JSON.
    user = '{"id": 3, "email": "%s", "username": "u", "password": "p", "phone": "1", "__v": 0, "address": null, "name": null}'
    lines = spark.createDataFrame([
        (1, "users", datetime(2020, 1, 1), user % "old"), (2, "users", datetime(2020, 1, 2), user % "new"),
        (3, "users", datetime(2020, 1, 3), user.replace('"id": 3', '"id": "3"') % "text id"),
        (4, "users", datetime(2020, 1, 4), user % "cut" + "{")], "line_id long, source string, fetched_at timestamp, body string")
    records = reconcile.newest_records(reconcile.decode_payload_lines(lines), "users").collect()
    assert [(r.id, r["_record"].email) for r in records] == [(3, "new")]


def test_demand_is_forecast_from_the_weeks_before(spark):
    start, rows = date(2020, 1, 6), []
    for day in range(84):  # item 1 sells on Mondays, item 2 sold once long ago, item 3 is new
        items = [1] * (day % 7 == 0) + [2] * (day == 1) + [3] * (day > 70)
        rows.append((day, 1, f"{start + timedelta(days=day)}T10:00:00Z", items))
    got = {(r.product_id, r.day): r for r in demand.forecast_item_demand(cart_table(spark, rows)).collect()}
    assert {item for item, _ in got} == {1, 2} and len(got) == 2 * 56
    for (item, day), row in got.items():
        past, monday = day < start + timedelta(days=84), day.weekday() == 0
        assert row.actual_units == (int(item == 1 and monday) if past else None)
        if past:  # of the shop's nine sales before, eight were on Mondays and one on a Tuesday
            assert row.forecast_units == pytest.approx((item == 1) * {0: 8 / 9, 1: 1 / 9}.get(day.weekday(), 0))
    assert demand.forecast_item_demand(cart_table(spark, rows).limit(0)).count() == 0


def test_demand_forecasts_are_about_as_good_as_recent_means(spark):
    carts = read_table(spark, sf_dir("sf0.01"), "carts")
    rows = [r for r in demand.forecast_item_demand(carts).collect() if r.actual_units is not None]
    first, recent = min(r.day for r in rows), Counter()
    for r in demand.daily_units(carts).collect():
        recent[r.product_id] += r.units if first - timedelta(days=28) <= r.day < first else 0
    plain = sum((recent[r.product_id] / 28 - r.actual_units) ** 2 for r in rows)
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in rows) < 1.1 * plain
