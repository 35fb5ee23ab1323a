"""One job per report or pipeline stage, each taking (spark, data_dir).

``data_dir`` holds the landed tables as ``<name>.parquet`` (see ``sources.tables``). Every job
reads whole tables and returns a DataFrame; jobs with side effects (writes, views, streams) do
them below the session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.plans import carts as cart_reports
from cartwright.plans import (
    accounts, baskets, catalog, cube, customers, demand, ingest, item_days, model, prices, quality, recommendations, reconcile,
    sales, segments, sequences, sessions, trends, turnover,
)
from cartwright.schemas import TABLES, TableDef
from cartwright.session import LOAD_PLANNING, cut_lineage, ensure_checkpoint_dir, join_path, run_folder, scoped_conf
from cartwright.sources import payloads, publish
from cartwright.sources import staged as staged_source
from cartwright.sources.staged import write_csv
from cartwright.sources.tables import read_table, store_distinct, table_path
from cartwright.streaming import carts as cart_stream
from cartwright.streaming import lapses
from cartwright.streaming import payloads as payload_stream
from cartwright.streaming import prices as price_stream
from cartwright.streaming import runner


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


# Catalog

def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_performance(*_tables(spark, data_dir, "products"))


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_overview(*_tables(spark, data_dir, "products"))


def most_expensive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.most_expensive_products(*_tables(spark, data_dir, "products"))


def best_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.best_rated_products(*_tables(spark, data_dir, "products"))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_distribution(*_tables(spark, data_dir, "products"))


def product_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.publish_product_summary(spark, *_tables(spark, data_dir, "products"))


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_rating_correlation(*_tables(spark, data_dir, "products"))


def price_band_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_band_satisfaction(*_tables(spark, data_dir, "products"))


def rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.rating_distribution_by_category(*_tables(spark, data_dir, "products"))


def approx_price_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.approx_price_percentiles(*_tables(spark, data_dir, "products"))


# Customers

def users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.users_by_city(*_tables(spark, data_dir, "users"))


def zip_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.zip_prefix_counts(*_tables(spark, data_dir, "users"))


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_behavior(*_tables(spark, data_dir, "carts", "users"))


def customer_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_item_totals(*_tables(spark, data_dir, "carts", "users"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(*_tables(spark, data_dir, "carts", "users", "products"))


def customers_without_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customers_without_carts(*_tables(spark, data_dir, "users", "carts"))


# Carts

def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.cart_size_distribution(*_tables(spark, data_dir, "carts"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.daily_activity(*_tables(spark, data_dir, "carts"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.monthly_trends(*_tables(spark, data_dir, "carts"))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.weekday_hour_activity(*_tables(spark, data_dir, "carts"))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.monthly_cohort_retention(*_tables(spark, data_dir, "carts"))


def repeat_customer_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.repeat_customer_rate_monthly(*_tables(spark, data_dir, "carts"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.late_arrival_profile(*_tables(spark, data_dir, "carts"))


# Sales

def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.popular_products(*_tables(spark, data_dir, "carts", "products"))


def cart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cart_revenue(*_tables(spark, data_dir, "carts", "users", "products"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_revenue(*_tables(spark, data_dir, "carts", "products"))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_category(*_tables(spark, data_dir, "carts", "products"))


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unknown_product_lines(*_tables(spark, data_dir, "carts", "products"))


def cart_size_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cart_size_value(*_tables(spark, data_dir, "carts", "products"))


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.rolling_7day_revenue(*_tables(spark, data_dir, "carts", "products"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_price_index(*_tables(spark, data_dir, "carts", "products"))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_seasonality(*_tables(spark, data_dir, "carts", "products"))


def customer_first_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_first_cart_value(*_tables(spark, data_dir, "carts", "products"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history, written as table ``shop.product_price_history``."""
    history = prices.product_price_history(*_tables(spark, data_dir, "payload_lines"))
    return spark.read.parquet(publish.table_replace(
        spark, history, "product_price_history", "Prices of catalog items over time",
        run_folder(spark, "prices"), cluster_by=("product_id", "valid_from")))


def revenue_at_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.revenue_at_sale_prices(read_table(spark, data_dir, "carts"), product_price_history(spark, data_dir))


# Quality

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.executive_summary(*_tables(spark, data_dir, "products", "users", "carts"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(*_tables(spark, data_dir, "products", "users", "carts"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(*_tables(spark, data_dir, "products", "users", "carts"))


def orphan_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_carts(*_tables(spark, data_dir, "carts", "users"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(*_tables(spark, data_dir, "products", "users", "carts"))


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.duplicate_customer_accounts(*_tables(spark, data_dir, "users"))


# Segments and baskets

def revenue_contribution_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.revenue_contribution_segments(*_tables(spark, data_dir, "carts", "products"))


def clv_quartile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clv_quartile_segments(*_tables(spark, data_dir, "carts", "products"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_scores(*_tables(spark, data_dir, "carts", "products"))


def city_market_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.city_market_opportunity(*_tables(spark, data_dir, "users", "carts", "products"))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments_kmeans(*_tables(spark, data_dir, "carts", "products", "users"))


def cross_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.cross_category_pairs(*_tables(spark, data_dir, "carts", "products"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_affinity(*_tables(spark, data_dir, "carts"))


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.category_association_rules(*_tables(spark, data_dir, "carts", "products"))


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.copurchase_components(*_tables(spark, data_dir, "carts"))


def influential_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.influential_items(*_tables(spark, data_dir, "carts"))


def next_purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.next_purchase_patterns(*_tables(spark, data_dir, "carts"))


def forecast_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.forecast_item_demand(*_tables(spark, data_dir, "carts"))


def recommend_items(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Items for each customer; how well such lists foretell their last carts is written to ``target``."""
    carts, products = _tables(spark, data_dir, "carts", "products")
    recommendations.recommendation_hits(carts, products).write.mode("overwrite").parquet(
        join_path(target or run_folder(spark, "recommendations"), "hits"))
    return recommendations.recommend_items(carts, products)


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.shopping_sessions(*_tables(spark, data_dir, "carts"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.sales_cube(*_tables(spark, data_dir, "carts", "products", "users"))


def customer_turnover(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Customers kept, lost and gained per month, from daily summaries that are stored in ``target``."""
    path = join_path(target or run_folder(spark, "turnover"), "daily_customers")
    turnover.daily_customers(read_table(spark, data_dir, "carts")).write.mode("overwrite").parquet(path)
    return turnover.customer_turnover(spark.read.parquet(path))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.approx_top_products(*_tables(spark, data_dir, "carts"))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_reports.approx_daily_distinct_customers(*_tables(spark, data_dir, "carts"))


# Ingest, load and verification

def _flat(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ingest.flatten_dataset(read_table(spark, data_dir, name))


def _flatten_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    flat = _flat(spark, data_dir, name)
    write_csv(flat, join_path(run_folder(spark, "extract"), "raw", name))
    return flat


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw catalog rows, also written as the raw products CSV dataset."""
    return _flatten_job(spark, data_dir, "products")


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw customer rows, also written as the raw users CSV dataset."""
    return _flatten_job(spark, data_dir, "users")


def flatten_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw cart rows (lines kept whole), also written as the raw carts CSV dataset."""
    return _flatten_job(spark, data_dir, "carts")


def _cleaned(spark: SparkSession, data_dir: str):
    flat = {name: _flat(spark, data_dir, name) for name in ingest.DATASETS}
    return ingest.clean_report(flat)


def clean_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts per dataset; the cleaned datasets are written as ``<name>_clean``."""
    cleaned, stats = _cleaned(spark, data_dir)
    folder = run_folder(spark, "clean")
    for name, df in cleaned.items():
        write_csv(df, join_path(folder, f"{name}_clean"))
    return stats


def stage_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned datasets under ``<prefix>cleaned/`` and return the manifest."""
    cleaned, _ = _cleaned(spark, data_dir)
    return publish.stage_publish(cleaned, run_folder(spark, "stage") + "/")


def clean_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish every staged CSV file, whatever its name and columns."""
    return ingest.clean_csv_folder(read_table(spark, data_dir, "staged_records"), run_folder(spark, "folder") + "/")


def scan_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_source.scan_staged_csv(read_table(spark, data_dir, "staged_records"))


def _load_job(spark: SparkSession, data_dir: str, table: TableDef, loaded_at: datetime | None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    staged = read_table(spark, data_dir, "staged_records")
    with scoped_conf(spark, LOAD_PLANNING):
        loaded = cut_lineage(ingest.staged_load(staged, table, loaded_at or ingest.load_time()))
        ingest.publish_table(spark, loaded, table, run_folder(spark, "load"))
    return ingest.visible(loaded, table)


def load_products(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return _load_job(spark, data_dir, TABLES["products"], loaded_at)


def load_users(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return _load_job(spark, data_dir, TABLES["users"], loaded_at)


def load_carts(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return _load_job(spark, data_dir, TABLES["carts"], loaded_at)


def _loaded_tables(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> list[DataFrame]:
    """The three tables as the typed load accepts them, each materialized once (checkpoint),
    since every verification reads them several times."""
    ensure_checkpoint_dir(spark)
    staged, loaded_at = read_table(spark, data_dir, "staged_records"), loaded_at or ingest.load_time()
    with scoped_conf(spark, LOAD_PLANNING):
        return [cut_lineage(ingest.accepted_rows(ingest.staged_load(staged, TABLES[name], loaded_at), TABLES[name]))
                for name in ingest.DATASETS]


def load_summary(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    return quality.load_summary(*_loaded_tables(spark, data_dir, loaded_at))


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_issues(*_loaded_tables(spark, data_dir))


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_keys(*_loaded_tables(spark, data_dir))


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the loaded tables sorted by their clustering keys; row counts of the rewrites."""
    folder = run_folder(spark, "clustered")
    counts = []
    for name, df in zip(ingest.DATASETS, _loaded_tables(spark, data_dir)):
        path = join_path(folder, name)
        publish.clustered_write(df, list(TABLES[name].cluster_by), path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def csv_interchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat carts exported to CSV and read back with their schema; lines travel as JSON text."""
    flat = _flat(spark, data_dir, "carts")
    path = join_path(run_folder(spark, "interchange"), "carts")
    write_csv(flat, path)
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("userId", T.LongType()),
        T.StructField("date", T.StringType()), T.StructField("products_json", T.StringType()),
        T.StructField("__v", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    ])
    return staged_source.read_csv(spark, path, schema)


def cart_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed carts upserted by id into table ``shop.current_carts``, which starts empty."""
    carts, root = read_table(spark, data_dir, "carts"), run_folder(spark, "merge")
    comment = "Latest landed version of every cart"
    publish.table_replace(spark, carts.limit(0), "current_carts", comment, root)
    return publish.upsert_table(spark, carts, "current_carts", comment, root)


def daily_refresh(spark: SparkSession, data_dir: str, target: str | None = None,
                  loaded_at: datetime | None = None) -> DataFrame:
    """The whole daily refresh; rows per stage and dataset.

    A run into the ``target`` of one that stopped finishes it. By default the target is a new folder.
    """
    landed = {name: read_table(spark, data_dir, name) for name in ingest.DATASETS}
    return ingest.daily_refresh(spark, landed, f"{target or run_folder(spark, 'refresh')}/", loaded_at)


def refresh_item_day_totals(spark: SparkSession, data_dir: str, target: str | None = None, days: int = 90) -> DataFrame:
    """Carts and units of each item and day, from the carts that landed since the last run into ``target``.

    A backlog is taken in runs of ``days`` landing days.
    """
    folder = target or run_folder(spark, "item_days")
    item_days.catch_up(read_table(spark, data_dir, "carts"), folder, days)
    return item_days.item_day_totals(spark, folder)


def build_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star model's tables; returns the sales."""
    return model.build_sales_model(spark, *_tables(spark, data_dir, "carts", "products", "users"),
                                   run_folder(spark, "model"))


REPORTS = (
    category_performance, most_expensive_products, best_rated_products, price_distribution, users_by_city,
    zip_prefix_counts, cart_size_distribution, popular_products, customer_behavior, cart_revenue,
    customer_lifetime_value, daily_activity, monthly_trends, executive_summary, data_quality_report,
)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one table of database ``reports`` for each business report; rows per table.

    All reports count repeated rows once, so these are removed once for all of them.
    """
    root, counts = run_folder(spark, "reports"), []
    landed = join_path(root, "distinct")
    for name in ("products", "users", "carts"):
        store_distinct(read_table(spark, data_dir, name), table_path(landed, name))
    for report in REPORTS:
        name = report.__name__
        location = publish.table_replace(spark, report(spark, landed), name, f"Business report {name}", root, "reports")
        counts.append((name, spark.read.parquet(location).count()))
    return spark.createDataFrame(counts, "report string, row_count long")


def ingest_payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw JSON lines; records per source and quarantined lines are written."""
    ensure_checkpoint_dir(spark)
    decoded = cut_lineage(payloads.decode_payload_lines(read_table(spark, data_dir, "payload_lines")))
    folder = run_folder(spark, "payloads")
    for source in payloads.SOURCES:
        payloads.source_records(decoded, source).write.mode("overwrite").parquet(join_path(folder, "records", source))
    payloads.quarantined(decoded).write.mode("overwrite").parquet(join_path(folder, "quarantine"))
    return payloads.payload_status(decoded)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.field_drift(read_table(spark, data_dir, "payload_lines"))


def reconcile_feed_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are missing in the raw feed or in their table, or differ between them."""
    tables = {name: read_table(spark, data_dir, name) for name in ingest.DATASETS}
    return reconcile.reconcile_feed_with_tables(read_table(spark, data_dir, "payload_lines"), tables)


# Streaming: a job run again with the same target goes on where the last run ended.

def _cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.table_stream(spark, data_dir, "carts")


def stream_cart_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_cart_ingest")
    cart_stream.ingest_carts(_cart_stream(spark, data_dir), out)
    return cart_stream.read_ingested(spark, out)


def stream_dedup_carts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_dedup_carts")
    cart_stream.dedup_carts(_cart_stream(spark, data_dir), out)
    return cart_stream.read_ingested(spark, out)


def stream_hourly_cart_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_hourly_cart_counts")
    cart_stream.hourly_cart_counts(_cart_stream(spark, data_dir), out)
    return cart_stream.read_hourly(spark, out)


def stream_quality_monitor(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_quality_monitor")
    cart_stream.quality_monitor(_cart_stream(spark, data_dir), read_table(spark, data_dir, "users"),
                                read_table(spark, data_dir, "products"), out)
    return cart_stream.read_quality(spark, out)


def stream_running_product_units(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_running_product_units")
    cart_stream.running_product_units(_cart_stream(spark, data_dir), out)
    return cart_stream.read_product_units(spark, out)


def stream_payload_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_payload_ingest")
    payload_stream.ingest_payload_stream(runner.table_stream(spark, data_dir, "payload_lines"), out)
    return payload_stream.read_status(spark, out)


def stream_carts_after_price_delivery(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = target or run_folder(spark, "stream_carts_after_price_delivery")
    lines = runner.table_stream(spark, data_dir, "payload_lines")
    price_stream.carts_after_price_delivery(lines, _cart_stream(spark, data_dir), out)
    return price_stream.read_matches(spark, out)


def stream_lapsed_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """An alert for each customer who buys nothing for 90 days, given as soon as the feed gets that far."""
    out = target or run_folder(spark, "stream_lapsed_customers")
    lapses.lapsed_customers(_cart_stream(spark, data_dir), out)
    return lapses.read_alerts(spark, out)
