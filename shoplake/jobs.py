"""Runnable jobs: each reads the shop's tables from a data folder and returns its result.

Every job takes ``(spark, data_dir, **params)``. Jobs that write (loads,
exports, staged and dimensional tables, streams) write under ``out_dir`` when
given, otherwise under a fresh folder inside the session's shared checkpoint
folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import model
from .functions.calendar import ntz_lit
from .model import Tables
from .operators import constraints, extract, merge, profile, quality, staging
from .plans import attribution, baskets, customers, incremental, inventory, logistics, models, purchases, reconcile, sales, warehouse, web
from .session import checkpointed, fresh_dir
from .sources import csv_files, landing, raw_load, signups, storage
from .sources.table_set import TableSet
from .streaming import clickstream
from .streaming import signups as signup_stream


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in model.LOAD_ORDER}


# Sources and sinks ---------------------------------------------------------------------------

def verify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every raw input in the landing folder; fails naming all missing ones."""
    return landing.verify_sources(spark, data_dir)


def bootstrap_raw_load(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Check all seven tables, then write all of them to the raw layer or none."""
    return raw_load.bootstrap_raw_load(spark, _raw(spark, data_dir), raw_dir or fresh_dir(spark, "raw"))


def repair_raw_load(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Load all seven tables with their faults mended, and return the log of mended values."""
    return raw_load.repair_raw_load(spark, _raw(spark, data_dir), raw_dir or fresh_dir(spark, "raw"))


def load_user_files(spark: SparkSession, data_dir: str, users_path: str | None = None) -> DataFrame:
    """Strict per-file load of the new-user files; clean files are appended to the users table."""
    lines = Tables(spark, data_dir).user_signups
    return signups.load_user_files(lines, users_path or fresh_dir(spark, "users") + "/site_users")


def export_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customer_orders as CSV and read it back with the strict loader."""
    path = out_dir or fresh_dir(spark, "export") + "/customer_orders"
    csv_files.write_csv(Tables(spark, data_dir).customer_orders, path)
    return csv_files.load_csv_table(spark, path, "customer_orders")


# The example query run by ``sql_query`` when no SQL is given: orders per user signed up since a date.
DEFAULT_SQL_QUERY = (
    "SELECT u.id, u.created_at, count(o.order_id) AS orders FROM site_users u "
    "LEFT JOIN customer_orders o ON o.user_id = u.id WHERE u.created_at >= :since GROUP BY u.id, u.created_at"
)

# Reference SQL (DuckDB) for that example.
SQL_QUERY_SQL = (
    "SELECT u.id, u.created_at, count(o.order_id) AS orders FROM site_users u "
    "LEFT JOIN customer_orders o ON o.user_id = u.id WHERE u.created_at >= TIMESTAMP '2019-01-01' GROUP BY u.id, u.created_at"
)


def sql_query(spark: SparkSession, data_dir: str, sql: str | None = None, args: dict | None = None, operational_dir: str | None = None) -> DataFrame:
    """Run parameterised SQL over the raw and the operational layer, registered as temporary views.

    Raw tables go by their own names, and those that the replay has loaded into
    ``operational_dir`` by ``operational_<table>``, with the sale times it filled in
    the stock. Without that folder the operational tables are empty.
    """
    layer = incremental.OperationalLayer(spark, operational_dir or f"{data_dir}/_no_operational_layer")
    for name, df in _raw(spark, data_dir).items():
        df.createOrReplaceTempView(name)
        loaded = layer.inventory() if name == "inventory_items" else layer.read(name, model.SCHEMAS[name])
        loaded.createOrReplaceTempView(f"operational_{name}")
    if sql is None:
        sql = DEFAULT_SQL_QUERY
        args = {"since": "2019-01-01"}
    return spark.sql(sql, args=args or {})


# Extraction and merges ------------------------------------------------------------------------

def user_batch(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    return extract.user_batch(Tables(spark, data_dir).site_users, offset, size)


def orders_for_users(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    t = Tables(spark, data_dir)
    return extract.orders_for_users(t.customer_orders, extract.user_batch(t.site_users, offset, size))


def items_for_orders(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    t = Tables(spark, data_dir)
    page_orders = extract.orders_for_users(t.customer_orders, extract.user_batch(t.site_users, offset, size))
    return extract.items_for_orders(t.order_items, page_orders)


def events_for_users(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    t = Tables(spark, data_dir)
    return extract.events_for_users(t.web_events, extract.user_batch(t.site_users, offset, size))


def inventory_until(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    t = Tables(spark, data_dir)
    if cutoff is None:
        cutoff = extract.latest_signup(extract.user_batch(t.site_users, 0, 5000))
    return extract.inventory_until(t.inventory_items, cutoff)


def extract_cohort(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000) -> DataFrame:
    t = Tables(spark, data_dir)
    page = checkpointed(extract.user_batch(t.site_users, offset, size))
    frames = extract.cohort_frames(t.site_users, t.customer_orders, t.order_items, t.web_events, t.inventory_items, page)
    return extract.cohort_keys(frames)


def insert_inventory_if_absent(spark: SparkSession, data_dir: str, t1=None, t2=None, out_dir: str | None = None) -> DataFrame:
    """Merge the units stocked up to t2 into those stocked up to t1 (default: first page's cutoff and the latest time).

    The stock up to t1 is written first; the merge then appends only new units.
    """
    t = Tables(spark, data_dir)
    inv = t.inventory_items
    if t1 is None:
        t1 = extract.latest_signup(extract.user_batch(t.site_users, 0, 5000))
    if t2 is None:
        t2 = inv.agg(F.max("created_at")).first()[0]
    target = inv.filter(F.col("created_at") <= ntz_lit(t1))
    batch = inv.filter(F.col("created_at") <= ntz_lit(t2))
    path = out_dir or fresh_dir(spark, "stock")
    target.write.parquet(path)
    return merge.append_new_rows(batch, path)


def mark_inventory_sold(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Fill sale times of cleared units from one page's order lines; fails on NULL or repeated unit ids."""
    t = Tables(spark, data_dir)
    page_orders = extract.orders_for_users(t.customer_orders, extract.user_batch(t.site_users, offset, size))
    lines = extract.items_for_orders(t.order_items, page_orders)
    units = t.inventory_items.select("id", F.lit(None).cast("timestamp_ntz").alias("sold_at"))
    return merge.record_sales(units, lines, out_dir or fresh_dir(spark, "sale-times"))


def incremental_load(spark: SparkSession, data_dir: str, pipeline_name: str = "operational_replay", batch_size: int = 5000,
                     target_dir: str | None = None, pages_at_once: int = incremental.PAGES_AT_ONCE) -> DataFrame:
    """Replay the raw tables into an operational layer, some pages of users at once, until a page is empty."""
    target = target_dir or fresh_dir(spark, "operational")
    return incremental.run_to_end(spark, _raw(spark, data_dir), target, pipeline_name, batch_size, pages_at_once)


def reconcile_layers(spark: SparkSession, data_dir: str, batch_size: int = 5000, target_dir: str | None = None) -> DataFrame:
    """Replay the raw tables into an empty operational layer and account for every raw row."""
    target = target_dir or fresh_dir(spark, "operational")
    if storage.has_entries(spark, target):
        raise ValueError(f"the operational layer must be loaded from empty, but {target} holds data")
    raw = _raw(spark, data_dir)
    incremental.run_to_end(spark, raw, target, "reconciliation", batch_size)
    return reconcile.reconcile_layers(raw, incremental.OperationalLayer(spark, target))


def incremental_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the new-user files into the users table; returns every added user."""
    out = out_dir or fresh_dir(spark, "signup-stream")
    t = Tables(spark, data_dir)
    stream = signup_stream.signup_stream(spark, **storage.table_files(spark, data_dir, "user_signups"))
    q = signup_stream.start_signup_stream(stream, t.site_users, out)
    clickstream.run_until_done([q])
    return signup_stream.added_users(spark, out)


# Checks and staging ---------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_primary_key(_raw(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_foreign_keys(_raw(spark, data_dir))


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.field_failures(Tables(spark, data_dir).user_signups)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.deduplicate(Tables(spark, data_dir).web_events, ["id"])


def handle_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.handle_missing_users(Tables(spark, data_dir).site_users)


def convert_user_types(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed lines of the new-user files; lines that do not convert are written to ``rejects_dir`` with their failing columns."""
    good, rejects = staging.convert_user_lines(Tables(spark, data_dir).user_signups, lenient=True)
    rejects.write.parquet(rejects_dir or fresh_dir(spark, "user-rejects"))
    return good


def standardize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    std = staging.standardize_users(Tables(spark, data_dir).site_users)
    return std.select("id", "first_name", "last_name", "email", "gender", "state", "street_address", "postal_code", "city", "country")


def stage_new_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the new-user files into one clean users table, written with its rejects."""
    out = out_dir or fresh_dir(spark, "staged-users")
    users, rejects = staging.stage_users(Tables(spark, data_dir).user_signups)
    users.write.mode("overwrite").parquet(f"{out}/users")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/users")


def user_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each customer's profile and when it held, written with the lines that could not be used."""
    t = Tables(spark, data_dir)
    out = out_dir or fresh_dir(spark, "user-history")
    versions, rejects = staging.user_history(t.site_users, t.user_signups)
    versions.write.parquet(f"{out}/versions")
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/versions")


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_records(_raw(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.duplicate_report(t.web_events, t.order_items)


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_values(_raw(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "validation")
    quality.validation_report(_raw(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Silver, gold, dimensions and facts -----------------------------------------------------------

def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, month=None, key: str | None = None) -> DataFrame:
    path = out_dir or fresh_dir(spark, name)
    if month is None:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    warehouse.write_partitioned(df, path, month, key)
    return spark.read.parquet(path).drop("month")


def enrich_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    df = warehouse.enrich_order_items(t.order_items, t.customer_orders, t.site_users, t.products, t.inventory_items, t.distribution_centers)
    return _written(spark, df, "silver-order-items", out_dir)


def customer_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_features(t.site_users, t.customer_orders, t.order_items, t.web_events, as_of)


def daily_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _written(spark, warehouse.daily_metrics(t.order_items, t.inventory_items), "gold-daily-metrics", out_dir)


def user_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _written(spark, warehouse.user_dimension(Tables(spark, data_dir).site_users), "dim-user", out_dir)


def product_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _written(spark, warehouse.product_dimension(t.products, t.distribution_centers), "dim-product", out_dir)


def distribution_center_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    centres = Tables(spark, data_dir).distribution_centers
    return _written(spark, warehouse.distribution_center_dimension(centres), "dim-centre", out_dir)


def date_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    df = warehouse.date_dimension(t.site_users, t.customer_orders, t.order_items, t.inventory_items, t.web_events)
    return _written(spark, df, "dim-date", out_dir)


def sales_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    df = warehouse.sales_fact(t.order_items, t.inventory_items)
    return _written(spark, df, "fact-sales", out_dir, warehouse.month_of_key("date_key"), "item_id")


def inventory_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = warehouse.inventory_fact(Tables(spark, data_dir).inventory_items)
    return _written(spark, df, "fact-inventory", out_dir, warehouse.month_of_key("stocked_date_key"), "inventory_item_id")


def event_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = warehouse.event_fact(Tables(spark, data_dir).web_events)
    return _written(spark, df, "fact-events", out_dir, warehouse.month_of_key("date_key"), "event_id")


def publish_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all dimensions and facts, publish them as one set, and report how the facts join to the dimensions."""
    return warehouse.publish_warehouse(_raw(spark, data_dir), TableSet(spark, out_dir or fresh_dir(spark, "warehouse")))


# Customer, sales, inventory, logistics and web questions ---------------------------------------

def acquisition_trend(spark, data_dir, grain="month"):
    return customers.acquisition_trend(Tables(spark, data_dir).site_users, grain)


def acquisition_by_source(spark, data_dir):
    return customers.acquisition_by_source(Tables(spark, data_dir).site_users)


def customers_by_geography(spark, data_dir):
    return customers.customers_by_geography(Tables(spark, data_dir).site_users)


def demographic_distribution(spark, data_dir):
    return customers.demographic_distribution(Tables(spark, data_dir).site_users)


def revenue_by_demographic(spark, data_dir):
    t = Tables(spark, data_dir)
    return customers.revenue_by_demographic(t.order_items, t.site_users)


def repeat_buyers(spark, data_dir):
    return customers.repeat_buyers(Tables(spark, data_dir).customer_orders)


def customer_churn(spark, data_dir, as_of=None, window_days=90):
    return customers.customer_churn(Tables(spark, data_dir).customer_orders, as_of, window_days)


def cohort_retention(spark, data_dir):
    return customers.cohort_retention(Tables(spark, data_dir).customer_orders)


def customer_lifetime_value(spark, data_dir, k=100):
    return customers.customer_lifetime_value(Tables(spark, data_dir).order_items, k)


def revenue_by_period(spark, data_dir, grain="month"):
    return sales.revenue_by_period(Tables(spark, data_dir).order_items, grain)


def revenue_contribution(spark, data_dir):
    t = Tables(spark, data_dir)
    return sales.revenue_contribution(t.order_items, t.products)


def order_summary(spark, data_dir):
    t = Tables(spark, data_dir)
    return sales.order_summary(t.customer_orders, t.order_items)


def products_bought_together(spark, data_dir, min_orders=2):
    return baskets.products_bought_together(Tables(spark, data_dir).order_items, min_orders)


def frequent_product_sets(spark, data_dir, min_orders=5):
    return baskets.frequent_product_sets(Tables(spark, data_dir).order_items, min_orders)


def product_velocity(spark, data_dir, as_of=None, window_days=90):
    t = Tables(spark, data_dir)
    return sales.product_velocity(t.products, t.order_items, as_of, window_days)


def return_rates(spark, data_dir):
    t = Tables(spark, data_dir)
    return sales.return_rates(t.order_items, t.products, t.inventory_items)


def inventory_availability(spark, data_dir, as_of=None):
    return inventory.inventory_availability(Tables(spark, data_dir).inventory_items, as_of)


def inventory_aging(spark, data_dir, as_of=None):
    return inventory.inventory_aging(Tables(spark, data_dir).inventory_items, as_of)


def inventory_turnover(spark, data_dir, start=None, end=None):
    return inventory.inventory_turnover(Tables(spark, data_dir).inventory_items, start, end)


def dead_stock(spark, data_dir, as_of=None, days=180):
    return inventory.dead_stock(Tables(spark, data_dir).inventory_items, as_of, days)


def stock_ledger(spark, data_dir):
    return inventory.stock_ledger(Tables(spark, data_dir).inventory_items)


def selling_duration(spark, data_dir):
    return inventory.selling_duration(Tables(spark, data_dir).inventory_items)


def products_without_sales(spark, data_dir, start=None, end=None):
    t = Tables(spark, data_dir)
    return inventory.products_without_sales(t.products, t.order_items, start, end)


def warehouse_utilization(spark, data_dir):
    return inventory.warehouse_utilization(Tables(spark, data_dir).inventory_items)


def distribution_center_performance(spark, data_dir):
    t = Tables(spark, data_dir)
    return logistics.distribution_center_performance(t.order_items, t.inventory_items, t.distribution_centers)


def shipping_delivery_duration(spark, data_dir):
    t = Tables(spark, data_dir)
    return logistics.shipping_delivery_duration(t.order_items, t.inventory_items)


def shipping_distances(spark, data_dir):
    t = Tables(spark, data_dir)
    return logistics.shipping_distances(t.order_items, t.inventory_items, t.site_users, t.distribution_centers)


def customers_by_warehouse(spark, data_dir):
    t = Tables(spark, data_dir)
    return logistics.customers_by_warehouse(t.order_items, t.inventory_items, t.site_users)


def fulfillment_stage_times(spark, data_dir):
    return logistics.fulfillment_stage_times(Tables(spark, data_dir).customer_orders)


def fulfillment_efficiency(spark, data_dir):
    return logistics.fulfillment_efficiency(Tables(spark, data_dir).customer_orders)


def order_completion_rate(spark, data_dir):
    return logistics.order_completion_rate(Tables(spark, data_dir).customer_orders)


def approx_fulfillment_percentiles(spark, data_dir):
    t = Tables(spark, data_dir)
    return logistics.approx_fulfillment_percentiles(t.order_items, t.inventory_items)


def visit_frequency(spark, data_dir):
    return web.visit_frequency(Tables(spark, data_dir).web_events)


def browser_usage(spark, data_dir):
    return web.browser_usage(Tables(spark, data_dir).web_events)


def top_pages(spark, data_dir, k=10):
    return web.top_pages(Tables(spark, data_dir).web_events, k)


def pre_purchase_paths(spark, data_dir, n=3):
    return web.pre_purchase_paths(Tables(spark, data_dir).web_events, n)


def sessions_before_first_purchase(spark, data_dir):
    return web.sessions_before_first_purchase(Tables(spark, data_dir).web_events)


def event_type_frequency(spark, data_dir):
    return web.event_type_frequency(Tables(spark, data_dir).web_events)


def traffic_trend(spark, data_dir, grain="day"):
    return web.traffic_trend(Tables(spark, data_dir).web_events, grain)


def returning_visitors(spark, data_dir, grain="month"):
    return web.returning_visitors(Tables(spark, data_dir).web_events, grain)


def traffic_source_effectiveness(spark, data_dir):
    return web.traffic_source_effectiveness(Tables(spark, data_dir).web_events)


def revenue_attribution(spark, data_dir):
    t = Tables(spark, data_dir)
    return attribution.revenue_attribution(t.customer_orders, t.order_items, t.web_events)


def abandoned_carts(spark, data_dir, days=30):
    """Visits that left a filled cart behind, with the product last viewed and any order within ``days``."""
    t = Tables(spark, data_dir)
    return purchases.abandoned_carts(t.web_events, t.customer_orders, days)


def match_purchases_to_orders(spark, data_dir, minutes=60):
    """Purchase events and orders paired by user and time, and those left without a partner."""
    t = Tables(spark, data_dir)
    return purchases.match_purchases_to_orders(t.web_events, t.customer_orders, minutes)


def conversion_funnel(spark, data_dir, steps=None):
    return web.conversion_funnel(Tables(spark, data_dir).web_events, steps)


def visitor_geography(spark, data_dir):
    return web.visitor_geography(Tables(spark, data_dir).web_events)


def common_journeys(spark, data_dir, k=10, max_len=5):
    return web.common_journeys(Tables(spark, data_dir).web_events, k, max_len)


def approx_daily_visitors(spark, data_dir):
    return web.approx_daily_visitors(Tables(spark, data_dir).web_events)


def live_traffic_counts(spark, data_dir, out_dir=None):
    """Stream web_events through the live traffic counts and return the final counts."""
    out = out_dir or fresh_dir(spark, "live-traffic")
    stream = clickstream.event_stream(spark, **storage.table_files(spark, data_dir, "web_events"))
    clickstream.run_until_done(clickstream.start_traffic_counts(stream, out))
    return clickstream.read_traffic_counts(spark, out)


def live_session_summary(spark, data_dir, out_dir=None):
    out = out_dir or fresh_dir(spark, "live-sessions")
    stream = clickstream.event_stream(spark, **storage.table_files(spark, data_dir, "web_events"))
    clickstream.run_until_done([clickstream.start_session_summary(stream, out)])
    return clickstream.read_session_summary(spark, out)


# Predictive models ----------------------------------------------------------------------------

def customer_segments(spark, data_dir, k=4):
    return models.customer_segments(Tables(spark, data_dir).order_items, k)


def churn_prediction(spark, data_dir):
    t = Tables(spark, data_dir)
    return models.churn_prediction(t.customer_orders, t.order_items, t.web_events, t.site_users)


def marketing_conversion_prediction(spark, data_dir):
    t = Tables(spark, data_dir)
    return models.marketing_conversion_prediction(t.site_users, t.customer_orders, t.web_events)


def purchase_propensity(spark, data_dir):
    return models.purchase_propensity(Tables(spark, data_dir).web_events)


def lifetime_value_prediction(spark, data_dir):
    t = Tables(spark, data_dir)
    return models.lifetime_value_prediction(t.site_users, t.customer_orders, t.order_items, t.web_events)


def product_recommendations(spark, data_dir, k=10):
    t = Tables(spark, data_dir)
    return models.product_recommendations(t.order_items, t.web_events, t.products, k)


def sales_demand_forecast(spark, data_dir, horizon=3):
    t = Tables(spark, data_dir)
    return models.sales_demand_forecast(t.order_items, t.products, horizon)


def inventory_reorder_points(spark, data_dir):
    t = Tables(spark, data_dir)
    return models.inventory_reorder_points(t.inventory_items, t.order_items)


def order_anomaly_scores(spark, data_dir):
    t = Tables(spark, data_dir)
    return models.order_anomaly_scores(t.customer_orders, t.order_items, t.web_events, t.site_users)


# Further data-quality views ---------------------------------------------------------------------

def shared_email_accounts(spark, data_dir):
    """Accounts sharing a normalised e-mail address with another account."""
    return quality.shared_email_accounts(Tables(spark, data_dir).site_users)


def order_line_user_mismatch(spark, data_dir):
    """Order lines whose user differs from their order's user."""
    t = Tables(spark, data_dir)
    return quality.order_line_user_mismatch(t.order_items, t.customer_orders)


def product_copy_drift(spark, data_dir):
    """Stock units whose copied product attributes disagree with the catalogue."""
    t = Tables(spark, data_dir)
    return quality.product_copy_drift(t.inventory_items, t.products)


def profile_tables(spark, data_dir):
    """Every column of the seven raw tables: NULLs, distinct values, the most frequent one, blanks and lengths."""
    return profile.profile_tables(_raw(spark, data_dir))


def late_event_report(spark, data_dir):
    """How late clickstream events arrive relative to earlier-arriving, later-dated events."""
    return web.late_event_report(Tables(spark, data_dir).web_events)
