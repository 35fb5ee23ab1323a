"""Hand-built shop data with every edge the reports must handle; results checked in order.

The six items, four customers and five carts are made up for the test. They cover each
price-band edge, the 100-review edge, a half-cent average (12.495), null, zero and out-of-range
ratings, a null category and surname, a repeated product in a cart, an unknown product, an
empty cart, a cart whose customer does not exist, and a customer without carts.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cartwright.plans import carts as cart_reports
from cartwright.plans import customers, quality, sales
from cartwright.schemas import LANDED_CARTS, PRODUCT_RECORD, USER_RECORD


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame([
        (1, "Canvas bag", 24.99, None, "bags", None, (3.90, 120)),
        (2, "Tee", 25.00, None, "apparel", None, (4.10, 100)),
        (3, "Jacket", 50.00, None, "apparel", None, (4.00, 99)),
        (4, "Ring", 200.00, None, "jewelry", None, (None, 400)),
        (5, "Drive", 100.00, None, None, None, (5.50, None)),
        (6, "Sample", 0.00, None, "bags", None, (0.00, 150)),
    ], PRODUCT_RECORD)

    def user(i, email, first, last, city, zipcode):
        return (i, email, f"u{i}", "x", None, 0, (("0", "0"), city, "Mill Rd", 7, zipcode), (first, last))
    users = spark.createDataFrame([
        user(1, "ann@example.com", "Ann", "Lee", "Avon", "01234-1111"),
        user(2, "bo@example", "Bo", None, "Avon", "01234-2222"),
        user(3, "cy.example.com", "Cy", "Ray", "Bath", None),
        user(4, "di@example.com", "Di", "Fox", None, "99999"),
    ], USER_RECORD)
    landed = datetime(2020, 3, 3, 0, 0, 0)
    carts = spark.createDataFrame([
        (1, 1, "2020-03-02T00:00:00.000Z", [(1, 4), (2, 1), (1, 1)], 0, landed),
        (2, 1, "2020-03-02T23:59:59.000Z", [(3, 2), (99, 5)], 0, landed),
        (3, 2, "2020-01-02T00:00:00.000Z", [(4, 1)], 0, landed),
        (4, 3, "2020-03-01T00:00:00.000Z", [], 0, landed),
        (5, 9, "2020-03-01T00:00:00.000Z", [(2, 3)], 0, landed),
    ], LANDED_CARTS)
    return products, users, carts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_geography(shop):
    _, users, _ = shop
    assert rows(customers.users_by_city(users)) == [("Avon", 2, 66.67), ("Bath", 1, 33.33)]
    assert rows(customers.zip_prefix_counts(users)) == [("01234", "Avon", 2)]


def test_cart_reports(shop):
    products, users, carts = shop
    assert rows(cart_reports.cart_size_distribution(carts)) == [
        ("6+ items", 1, 20.0), ("1 item", 2, 40.0), ("2 items", 1, 20.0), ("3 items", 1, 20.0)]
    assert [(r.product_id, r.times_in_cart, r.total_quantity, r.unique_customers)
            for r in sales.popular_products(carts, products).collect()] == [
        (2, 2, 4, 2), (1, 1, 5, 1), (3, 1, 2, 1), (4, 1, 1, 1)]
    assert rows(customers.customer_behavior(carts, users)) == [
        (1, "Ann Lee", "Avon", 2, 5, 1, 2.5, 2.0),
        (2, None, "Avon", 1, 1, 1, 1.0, 1.0),
        (3, "Cy Ray", "Bath", 1, 0, 1, 0.0, 1.0),
    ]
    assert rows(sales.cart_revenue(carts, users, products)) == [
        (3, None, date(2020, 1, 2), 1, 1, 200.0),
        (1, "Ann Lee", date(2020, 3, 2), 2, 6, 149.95),
        (2, "Ann Lee", date(2020, 3, 2), 1, 2, 100.0),
    ]
    assert rows(customers.customer_lifetime_value(carts, users, products)) == [
        (1, "Ann Lee", "Avon", 2, 5, 249.95, 124.98, 2.5),
        (2, None, "Avon", 1, 1, 200.0, 200.0, 1.0),
    ]
    assert rows(cart_reports.daily_activity(carts)) == [
        (date(2020, 1, 2), "Thu", 1, 1, 1), (date(2020, 3, 1), "Sun", 2, 2, 1), (date(2020, 3, 2), "Mon", 2, 1, 5)]
    assert rows(cart_reports.monthly_trends(carts)) == [(2020, 1, "Jan", 1, 1, 1.0), (2020, 3, "Mar", 4, 3, 1.5)]


def test_text_reports(shop):
    products, users, carts = shop
    summary = {r.metric: r.value for r in quality.executive_summary(products, users, carts).collect()}
    assert summary == {
        "Avg Products per Category": "2.0", "Total Carts": "5", "Total Customers": "4", "Total Products": "6",
        "Average Product Rating": "3.50", "Products with 4+ Stars": "3", "Average Product Price": "$66.67",
        "Highest Product Price": "$200.00",
    }
    checks = {(r.table_name, r.check_type): r.result for r in quality.data_quality_report(products, users, carts).collect()}
    assert checks == {
        ("Products", "Total Records"): "6", ("Products", "Missing Prices"): "0", ("Products", "Invalid Ratings"): "1",
        ("Users", "Total Records"): "4", ("Users", "Missing Emails"): "0", ("Users", "Invalid Emails"): "2",
        ("Carts", "Total Records"): "5", ("Carts", "Orphaned Carts"): "1",
    }


def test_load_issues_on_typed_tables(spark, shop):
    from pyspark.sql import functions as F
    products, users, carts = shop
    typed_products = products.select("id", F.col("price").cast("decimal(10,2)").alias("price"))
    typed_carts = carts.select("id", F.col("userId").alias("userid"))
    issues = {r.check_name: r.issue_count for r in quality.load_issues(typed_products, users, typed_carts).collect()}
    assert issues == {"Products with missing prices": 1, "Users with invalid emails": 1,
                      "Carts with missing user references": 1}
