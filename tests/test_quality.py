"""Checks find seeded defects with exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake import model
from shoplake.operators import constraints, quality


def t(d):
    return dt.datetime(2024, 1, d)


def seeded(spark):
    centres = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0)], model.schema("distribution_centers"))
    products = spark.createDataFrame(
        [(10, None, "c", "n", "b", None, "Women", "s", 1), (11, None, "c", "n", "b", None, "Men", "s", 9), (12, None, "c", "n", "b", None, "Men", "s", None)],
        model.schema("products"),
    )
    users = spark.createDataFrame(
        [(u, None, None, None, age, None, None, None, None, None, "X", None, None, None, t(1)) for u, age in [(1, 30), (2, 5), (3, 101), (3, 40)]],
        model.schema("site_users"),
    )
    inv = spark.createDataFrame(
        [(100, 10, t(2), t(1)) + (None,) * 7 + (1,), (101, 99, t(1), None) + (None,) * 7 + (2,), (102, None, t(1), None) + (None,) * 8],
        model.schema("inventory_items"),
    )
    orders = spark.createDataFrame(
        [(50, 1, "Complete", None, t(1), None, t(2), t(3), 2), (51, 7, "complete ", None, t(3), None, t(2), None, 0),
         (52, None, "Shipped", None, t(1), None, None, t(4), 1)],
        model.schema("customer_orders"),
    )
    items = spark.createDataFrame(
        [(60, 50, 1, 10, 100, "Complete", t(1), t(2), t(3), None, 5.0), (61, 50, 1, 11, 100, "Complete", t(1), t(2), t(3), None, -1.0),
         (62, 53, None, 10, 102, "Returned", t(1), None, None, None, 1.0)],
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string, created_at timestamp_ntz, "
        "shipped_at timestamp_ntz, delivered_at timestamp_ntz, returned_at timestamp_ntz, sale_price double",
    ).withColumn("sale_price", F.col("sale_price").cast("decimal(10,2)"))
    events = spark.createDataFrame(
        [(70, 1, 1, "s", t(1)) + (None,) * 8, (70, 1, 1, "s", t(1)) + (None,) * 8, (71, 42, 1, "s", t(1)) + (None,) * 8, (72, None, 1, "s", t(1)) + (None,) * 8],
        model.schema("web_events"),
    )
    return {"distribution_centers": centres, "products": products, "inventory_items": inv, "site_users": users,
            "customer_orders": orders, "order_items": items, "web_events": events}


def test_keys_and_references(spark):
    tables = seeded(spark)
    pk = {(r["table_name"], r["key_value"], r["occurrences"]) for r in constraints.check_primary_key(tables).collect()}
    assert pk == {("site_users", 3, 2), ("web_events", 70, 2)}
    fk = {(r["relationship"], r["child_id"], r["missing_value"]) for r in constraints.check_foreign_keys(tables).collect()}
    assert fk == {("products.distribution_center_id", 11, 9), ("inventory_items.product_id", 101, 99),
                  ("customer_orders.user_id", 51, 7), ("order_items.order_id", 62, 53), ("web_events.user_id", 71, 42)}


def test_orphans_include_null_mandatory_references(spark):
    got = {(r["relationship"], r["child_id"], r["reason"]) for r in quality.orphan_records(seeded(spark)).collect()}
    assert ("products.distribution_center_id", 12, "null") in got
    assert ("customer_orders.user_id", 52, "null") in got
    assert ("order_items.user_id", 62, "null") in got
    assert ("web_events.user_id", 72, "null") not in got
    assert ("inventory_items.product_distribution_center_id", 102, "null") in got


def test_value_rules(spark):
    got = {(r["table_name"], r["row_id"], r["rule"]) for r in quality.invalid_values(seeded(spark)).collect()}
    assert got == {
        ("site_users", 2, "age_range"), ("site_users", 3, "age_range"),
        ("customer_orders", 51, "unknown_status"), ("customer_orders", 51, "time_order"),
        ("customer_orders", 52, "delivered_not_shipped"), ("customer_orders", 52, "item_count"),
        ("order_items", 61, "negative_price"), ("inventory_items", 100, "sold_before_stocked"),
    }


def test_duplicates_and_report(spark):
    tables = seeded(spark)
    dup = {(r["check_name"], r["key_value"], r["occurrences"]) for r in quality.duplicate_report(tables["web_events"], tables["order_items"]).collect()}
    assert dup == {("web_events.id", 70, 2), ("order_items.inventory_item_id", 100, 2)}
    report = {(r["table_name"], r["check_name"]): (r["rows_checked"], r["violations"]) for r in quality.validation_report(tables).collect()}
    assert len(report) == 27
    assert report[("order_items", "sold_twice")] == (3, 2)
    assert report[("site_users", "duplicate_key")] == (4, 2)
    assert report[("web_events", "duplicate_key")] == (4, 2)
    assert report[("customer_orders", "user_id")] == (3, 2)
    assert report[("web_events", "user_id")] == (4, 1)
    assert report[("customer_orders", "item_count")] == (3, 1)
    assert report[("inventory_items", "sold_before_stocked")] == (3, 1)
