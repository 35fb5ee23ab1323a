"""Properties over generated shops: partitioning never changes results, revenue adds up."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwright.plans import customers, sales
from cartwright.schemas import LANDED_CARTS, PRODUCT_RECORD, USER_RECORD

PRICES = st.integers(min_value=1, max_value=50_000).map(lambda cents: cents / 100)
LINES = st.lists(st.tuples(st.integers(1, 8), st.integers(1, 5)), max_size=6)
CARTS = st.lists(st.tuples(st.integers(1, 5), LINES), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, prices, carts):
    products = spark.createDataFrame(
        [(i + 1, f"item {i + 1}", p, None, f"c{i % 3}", None, (4.0, 10)) for i, p in enumerate(prices)],
        PRODUCT_RECORD)
    users = spark.createDataFrame(
        [(u, f"u{u}@shop.test", f"u{u}", "x", None, 0, (("0", "0"), "Avon", "Mill Rd", 1, "01234"), ("A", f"B{u}"))
         for u in range(1, 6)], USER_RECORD)
    landed = datetime(2020, 1, 1)
    cart_rows = spark.createDataFrame(
        [(i + 1, user, f"2020-01-{1 + i % 28:02d}T10:00:00Z", lines, 0, landed) for i, (user, lines) in enumerate(carts)],
        LANDED_CARTS)
    return products, users, cart_rows


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(prices=st.lists(PRICES, min_size=8, max_size=8), carts=CARTS)
def test_results_do_not_depend_on_partitioning(spark, prices, carts):
    products, users, cart_rows = _frames(spark, prices, carts)
    one = sales.category_revenue(cart_rows.repartition(1), products.repartition(1))
    many = sales.category_revenue(cart_rows.repartition(7), products.repartition(5))
    assert _sorted(one) == _sorted(many)
    one = customers.customer_behavior(cart_rows.repartition(1), users.repartition(1), k=100)
    many = customers.customer_behavior(cart_rows.repartition(6), users.repartition(3), k=100)
    assert _sorted(one) == _sorted(many)


@SETTINGS
@given(prices=st.lists(PRICES, min_size=8, max_size=8), carts=CARTS)
def test_cart_and_customer_revenue_add_up(spark, prices, carts):
    products, users, cart_rows = _frames(spark, prices, carts)
    per_cart = sum(r.cart_value for r in sales.cart_revenue(cart_rows, users, products, k=10_000).collect())
    per_customer = sum(r.lifetime_value for r in customers.customer_lifetime_value(
        cart_rows, users, products, k=10_000).collect())
    assert round(per_cart, 2) == round(per_customer, 2)
