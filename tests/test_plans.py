"""Physical plans: no per-row Python, no cartesian products, top-k as one ordered take."""

from __future__ import annotations

import pytest

from cartwright import jobs
from tests.conftest import sf_dir

REPORTS = [
    "category_performance", "category_overview", "most_expensive_products", "best_rated_products",
    "price_distribution", "price_rating_correlation", "price_band_satisfaction", "rating_distribution_by_category",
    "approx_price_percentiles_by_category", "users_by_city", "zip_prefix_counts", "customer_behavior",
    "customer_item_totals", "customer_lifetime_value", "customers_without_carts", "cart_size_distribution",
    "daily_activity", "monthly_trends", "weekday_hour_activity", "monthly_cohort_retention",
    "repeat_customer_rate_monthly", "late_arrival_profile", "popular_products", "cart_revenue", "category_revenue",
    "top_products_by_category", "unknown_product_lines", "cart_size_value", "rolling_7day_revenue",
    "executive_summary", "data_quality_report", "table_row_counts", "orphan_carts", "duplicate_delivery_report",
    "city_market_opportunity", "cross_category_pairs", "product_pair_affinity", "approx_daily_distinct_customers",
    "scan_staged_csv", "payload_field_drift",
]

TOP_K = ["most_expensive_products", "best_rated_products", "zip_prefix_counts", "customer_behavior",
         "customer_lifetime_value", "popular_products", "cart_revenue"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_rows_and_no_cartesian_products(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_one_ordered_take(spark, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))


def test_scans_read_only_the_columns_a_query_needs(spark):
    df = jobs.customers_without_carts(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = sorted(set(part.split("ReadSchema: ")[1].split("\n")[0].split(" ")[0]
                         for part in text.split("FileScan")[1:]))
    assert schemas == ["struct<id:bigint>", "struct<userId:bigint>"]
