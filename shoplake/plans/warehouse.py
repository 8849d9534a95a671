"""Silver, gold and dimensional tables: enriched lines, daily metrics, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import age_band, calendar_days, date_key, week_start
from ..functions.text import normalized_type
from ..operators.constraints import union_all
from ..sources.table_set import TableSet
from .common import ratio, unique_events


def enrich_order_items(items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
                       inventory: DataFrame, centres: DataFrame) -> DataFrame:
    """One row per order line with its order, user, product and warehouse attributes (left joins)."""
    o = orders.select(F.col("order_id").alias("_oid"), F.col("status").alias("order_status"), F.col("created_at").alias("order_created_at"))
    u = users.select(F.col("id").alias("_uid"), F.col("country").alias("user_country"), F.col("age").alias("user_age"),
                     F.col("traffic_source").alias("user_traffic_source"))
    p = products.select(F.col("id").alias("_pid"), F.col("category").alias("product_category"), F.col("brand").alias("product_brand"),
                        F.col("department").alias("product_department"), F.col("cost").alias("product_cost"))
    v = inventory.select(F.col("id").alias("_vid"), F.col("product_distribution_center_id").alias("distribution_center_id"))
    c = centres.select(F.col("id").alias("_cid"), F.col("name").alias("distribution_center_name"))
    j = (
        items.join(o, items["order_id"] == o["_oid"], "left")
        .join(u, items["user_id"] == u["_uid"], "left")
        .join(p, items["product_id"] == p["_pid"], "left")
        .join(v, items["inventory_item_id"] == v["_vid"], "left")
    )
    j = j.join(c, j["distribution_center_id"] == c["_cid"], "left")
    return j.select(
        F.col("id").alias("item_id"), "order_id", "user_id", "product_id", "inventory_item_id", "sale_price", "created_at", "returned_at",
        "order_status", "order_created_at", "user_country", "user_age", "user_traffic_source", "product_category", "product_brand",
        "product_department", "product_cost", "distribution_center_id", "distribution_center_name",
    )


def daily_metrics(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Orders, lines, buyers, revenue, margin and returns per calendar day (sales by line date, returns by return date)."""
    cost = inventory.select(F.col("id").alias("_vid"), F.col("cost").alias("_unit_cost"))
    lines = items.join(cost, items["inventory_item_id"] == cost["_vid"], "left")
    sales = lines.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("sale_price").alias("_revenue"),
        F.sum(F.col("sale_price") - F.col("_unit_cost")).alias("_margin"),
    )
    returns = items.filter(F.col("returned_at").isNotNull()).groupBy(F.to_date("returned_at").alias("date")).agg(
        F.count(F.lit(1)).alias("returns")
    )
    j = sales.join(returns, "date", "full_outer")
    return j.select(
        "date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce("_margin", F.lit(0)).cast("decimal(21,2)").alias("margin"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
    )


DAILY_METRICS_SQL = """
WITH l AS (SELECT i.*, v.cost AS unit_cost FROM order_items i LEFT JOIN inventory_items v ON i.inventory_item_id = v.id),
s AS (SELECT CAST(created_at AS DATE) AS date, count(DISTINCT order_id) AS orders, count(*) AS units,
             count(DISTINCT user_id) AS buyers, sum(sale_price) AS revenue, sum(sale_price - unit_cost) AS margin
      FROM l WHERE created_at IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(returned_at AS DATE) AS date, count(*) AS returns FROM order_items WHERE returned_at IS NOT NULL GROUP BY 1)
SELECT coalesce(s.date, r.date) AS date, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       coalesce(buyers, 0) AS buyers, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(margin, 0) AS DECIMAL(21,2)) AS margin, coalesce(returns, 0) AS returns
FROM s FULL OUTER JOIN r ON s.date = r.date
"""


def user_dimension(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "age", age_band("age").alias("age_band"),
        "gender", "city", "state", "country", "traffic_source", F.to_date("created_at").alias("signup_date"),
    )


USER_DIMENSION_SQL = """
SELECT id AS user_id, first_name, last_name, email, age,
       CASE WHEN age >= 0 THEN CAST(floor(age / 10) * 10 AS BIGINT) || '-' || CAST(floor(age / 10) * 10 + 9 AS BIGINT) END AS age_band,
       gender, city, state, country, traffic_source, CAST(created_at AS DATE) AS signup_date
FROM site_users
"""


def product_dimension(products: DataFrame, centres: DataFrame) -> DataFrame:
    c = centres.select(F.col("id").alias("_cid"), F.col("name").alias("distribution_center_name"))
    j = products.join(c, products["distribution_center_id"] == c["_cid"], "left")
    margin = F.when(F.col("retail_price") != 0, ratio(F.col("retail_price") - F.col("cost"), "retail_price"))
    return j.select(
        F.col("id").alias("product_id"), "name", "brand", "category", "department", "sku", "retail_price", "cost",
        "distribution_center_id", "distribution_center_name", margin.alias("margin_rate"),
    )


PRODUCT_DIMENSION_SQL = """
SELECT p.id AS product_id, p.name, brand, category, department, sku, retail_price, cost, distribution_center_id,
       d.name AS distribution_center_name,
       CASE WHEN retail_price <> 0 THEN CAST(retail_price - cost AS DOUBLE) / CAST(retail_price AS DOUBLE) END AS margin_rate
FROM products p LEFT JOIN distribution_centers d ON p.distribution_center_id = d.id
"""


def distribution_center_dimension(centres: DataFrame) -> DataFrame:
    """Every distribution centre with its name and place, whether or not it holds stock."""
    return centres.select(F.col("id").alias("distribution_center_id"), "name", "latitude", "longitude")


DISTRIBUTION_CENTER_DIMENSION_SQL = "SELECT id AS distribution_center_id, name, latitude, longitude FROM distribution_centers"


def date_dimension(*dated: DataFrame) -> DataFrame:
    """Every date from the first to the last non-NULL created_at of the given tables, gaps included."""
    bounds = None
    for df in dated:
        b = df.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.to_date(F.min("lo")).alias("lo"), F.to_date(F.max("hi")).alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = ((F.dayofweek("date") + 5) % 7) + 1
    return days.select(
        date_key("date").alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day"), dow.cast("int").alias("day_of_week"),
        week_start("date").alias("week_start"), (dow >= 6).alias("is_weekend"),
    )


def sales_fact(items: DataFrame, inventory: DataFrame) -> DataFrame:
    v = inventory.select(F.col("id").alias("_vid"), F.col("product_distribution_center_id").alias("distribution_center_id"),
                         F.col("cost").alias("unit_cost"))
    j = items.join(v, items["inventory_item_id"] == v["_vid"], "left")
    return j.select(
        F.col("id").alias("item_id"), "order_id", "user_id", "product_id", "inventory_item_id", "sale_price",
        date_key("created_at").alias("date_key"), "distribution_center_id", "unit_cost",
        F.col("returned_at").isNotNull().alias("is_returned"),
    )


SALES_FACT_SQL = """
SELECT i.id AS item_id, order_id, user_id, i.product_id, inventory_item_id, sale_price,
       CAST(strftime(i.created_at, '%Y%m%d') AS INTEGER) AS date_key,
       v.product_distribution_center_id AS distribution_center_id, v.cost AS unit_cost, i.returned_at IS NOT NULL AS is_returned
FROM order_items i LEFT JOIN inventory_items v ON i.inventory_item_id = v.id
"""


def inventory_fact(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        F.col("id").alias("inventory_item_id"), "product_id", F.col("product_distribution_center_id").alias("distribution_center_id"), "cost",
        date_key("created_at").alias("stocked_date_key"), date_key("sold_at").alias("sold_date_key"),
        calendar_days("created_at", "sold_at").alias("days_in_stock"), F.col("sold_at").isNotNull().alias("is_sold"),
    )


INVENTORY_FACT_SQL = """
SELECT id AS inventory_item_id, product_id, product_distribution_center_id AS distribution_center_id, cost,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS stocked_date_key, CAST(strftime(sold_at, '%Y%m%d') AS INTEGER) AS sold_date_key,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(sold_at AS DATE)) AS INTEGER) AS days_in_stock, sold_at IS NOT NULL AS is_sold
FROM inventory_items
"""


def event_fact(events: DataFrame) -> DataFrame:
    e = unique_events(events)
    return e.select(
        F.col("id").alias("event_id"), "user_id", "session_id", "sequence_number", "created_at", "browser", "traffic_source", "uri",
        date_key("created_at").alias("date_key"), normalized_type("event_type").alias("event_type"),
    )


EVENT_FACT_SQL = """
SELECT DISTINCT id AS event_id, user_id, session_id, sequence_number, created_at, browser, traffic_source, uri,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS date_key, lower(trim(event_type)) AS event_type
FROM web_events
"""


def write_partitioned(df: DataFrame, path: str, month, key: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet partitioned by ``month`` (a yyyy-MM column; 'unknown' when NULL).

    Rows are range-partitioned on (month, key): each task writes one or two
    month folders, and a month holding a large share of the rows is split
    across several tasks by the key instead of landing in one.
    """
    tagged = df.withColumn("month", F.coalesce(month, F.lit("unknown")))
    tagged.repartitionByRange("month", key).write.mode(mode).partitionBy("month").parquet(path)


def month_of_key(col: str):
    """yyyy-MM of an integer yyyymmdd date key; NULL for a NULL key."""
    k = F.col(col)
    return F.when(k.isNotNull(), F.format_string("%04d-%02d", (k / 10000).cast("int"), ((k / 100).cast("int") % 100)))


# Each fact's columns that refer to a dimension, with the dimension's table and key.
FACT_KEYS = {
    "sales_fact": {
        "user_id": ("user_dimension", "user_id"),
        "product_id": ("product_dimension", "product_id"),
        "distribution_center_id": ("distribution_center_dimension", "distribution_center_id"),
        "date_key": ("date_dimension", "date_key"),
    },
    "inventory_fact": {
        "product_id": ("product_dimension", "product_id"),
        "distribution_center_id": ("distribution_center_dimension", "distribution_center_id"),
        "stocked_date_key": ("date_dimension", "date_key"),
        "sold_date_key": ("date_dimension", "date_key"),
    },
    "event_fact": {"user_id": ("user_dimension", "user_id"), "date_key": ("date_dimension", "date_key")},
}


def join_report(tables: dict[str, DataFrame]) -> DataFrame:
    """How well facts join to their dimensions: one row per fact column of ``FACT_KEYS``, also over empty tables.

    A fact is read once and shrinks to the counts of its distinct key values before it meets a dimension.
    """
    spark = tables["date_dimension"].sparkSession
    listed = [(fact, column, dimension) for fact, keys in FACT_KEYS.items() for column, (dimension, _) in keys.items()]
    columns = spark.createDataFrame(listed, "fact string, key_column string, dimension string")
    counts = union_all([
        tables[fact]
        .select(F.inline(F.array(*[F.struct(F.lit(c).alias("key_column"), F.lit(d).alias("dimension"), F.col(c).cast("bigint").alias("key")) for c, (d, _) in keys.items()])))
        .groupBy(F.lit(fact).alias("fact"), "key_column", "dimension", "key").agg(F.count("*").alias("rows"))
        for fact, keys in FACT_KEYS.items()
    ])
    held = {dimension: key for keys in FACT_KEYS.values() for dimension, key in keys.values()}
    known = union_all([tables[d].select(F.lit(d).alias("dimension"), F.col(key).cast("bigint").alias("key")) for d, key in held.items()])
    matched = counts.join(known.distinct().withColumn("known", F.lit(True)), ["dimension", "key"], "left")
    sums = matched.groupBy("fact", "key_column").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("rows"))).alias("unmatched_keys"),
    )
    return columns.join(sums, ["fact", "key_column"], "left").fillna(0).select("fact", "key_column", "dimension", "fact_rows", "null_keys", "unmatched_keys")


def publish_warehouse(raw: dict[str, DataFrame], warehouse: TableSet) -> DataFrame:
    """Build the four dimensions and three facts and publish them as one set, in the place of the one before.

    Readers see the old set until all seven tables are written. Facts are
    partitioned by month. Returns :func:`join_report` over the published tables.
    """
    items, stock, events = raw["order_items"], raw["inventory_items"], raw["web_events"]
    dated = [raw[t] for t in ("site_users", "customer_orders", "order_items", "inventory_items", "web_events")]
    change = warehouse.prepare()
    tables = {
        "user_dimension": change.write("user_dimension", user_dimension(raw["site_users"])),
        "product_dimension": change.write("product_dimension", product_dimension(raw["products"], raw["distribution_centers"])),
        "distribution_center_dimension": change.write("distribution_center_dimension", distribution_center_dimension(raw["distribution_centers"])),
        "date_dimension": change.write("date_dimension", date_dimension(*dated)),
    }
    facts = {
        "sales_fact": (sales_fact(items, stock), "date_key", "item_id"),
        "inventory_fact": (inventory_fact(stock), "stocked_date_key", "inventory_item_id"),
        "event_fact": (event_fact(events), "date_key", "event_id"),
    }
    for name, (df, month, key) in facts.items():
        tables[name] = change.write(name, df, lambda rows, path, month=month, key=key: write_partitioned(rows, path, month_of_key(month), key))
    change.publish(replace=True)
    return join_report(tables)


# Reference SQL (DuckDB): the joins of the facts with their dimensions, computed from the raw tables.
PUBLISH_WAREHOUSE_SQL = """
WITH days AS (SELECT min(t) AS lo, max(t) AS hi FROM (
  SELECT created_at AS t FROM site_users UNION ALL SELECT created_at FROM customer_orders UNION ALL SELECT created_at FROM order_items
  UNION ALL SELECT created_at FROM inventory_items UNION ALL SELECT created_at FROM web_events)),
sales AS (SELECT i.user_id, i.product_id, v.product_distribution_center_id AS centre, i.created_at AS day
          FROM order_items i LEFT JOIN inventory_items v ON i.inventory_item_id = v.id),
visits AS (SELECT DISTINCT id, user_id, created_at AS day FROM web_events),
keys AS (
  SELECT 'sales_fact' AS fact, 'user_id' AS key_column, 'user_dimension' AS dimension, user_id IS NULL AS n, user_id IN (SELECT id FROM site_users) AS hit FROM sales
  UNION ALL SELECT 'sales_fact', 'product_id', 'product_dimension', product_id IS NULL, product_id IN (SELECT id FROM products) FROM sales
  UNION ALL SELECT 'sales_fact', 'distribution_center_id', 'distribution_center_dimension', centre IS NULL, centre IN (SELECT id FROM distribution_centers) FROM sales
  UNION ALL SELECT 'sales_fact', 'date_key', 'date_dimension', day IS NULL, day BETWEEN lo AND hi FROM sales, days
  UNION ALL SELECT 'inventory_fact', 'product_id', 'product_dimension', product_id IS NULL, product_id IN (SELECT id FROM products) FROM inventory_items
  UNION ALL SELECT 'inventory_fact', 'distribution_center_id', 'distribution_center_dimension', product_distribution_center_id IS NULL,
                   product_distribution_center_id IN (SELECT id FROM distribution_centers) FROM inventory_items
  UNION ALL SELECT 'inventory_fact', 'stocked_date_key', 'date_dimension', created_at IS NULL, created_at BETWEEN lo AND hi FROM inventory_items, days
  UNION ALL SELECT 'inventory_fact', 'sold_date_key', 'date_dimension', sold_at IS NULL, CAST(sold_at AS DATE) BETWEEN CAST(lo AS DATE) AND CAST(hi AS DATE) FROM inventory_items, days
  UNION ALL SELECT 'event_fact', 'user_id', 'user_dimension', user_id IS NULL, user_id IN (SELECT id FROM site_users) FROM visits
  UNION ALL SELECT 'event_fact', 'date_key', 'date_dimension', day IS NULL, day BETWEEN lo AND hi FROM visits, days)
SELECT fact, key_column, dimension, count(*) AS fact_rows, count(*) FILTER (WHERE n) AS null_keys, count(*) FILTER (WHERE NOT n AND NOT hit) AS unmatched_keys
FROM keys GROUP BY ALL
"""

ENRICH_ORDER_ITEMS_SQL = """
SELECT i.id AS item_id, i.order_id, i.user_id, i.product_id, i.inventory_item_id, i.sale_price, i.created_at, i.returned_at,
       o.status AS order_status, o.created_at AS order_created_at, u.country AS user_country, u.age AS user_age,
       u.traffic_source AS user_traffic_source, p.category AS product_category, p.brand AS product_brand,
       p.department AS product_department, p.cost AS product_cost,
       v.product_distribution_center_id AS distribution_center_id, d.name AS distribution_center_name
FROM order_items i LEFT JOIN customer_orders o ON i.order_id = o.order_id LEFT JOIN site_users u ON i.user_id = u.id
LEFT JOIN products p ON i.product_id = p.id LEFT JOIN inventory_items v ON i.inventory_item_id = v.id
LEFT JOIN distribution_centers d ON v.product_distribution_center_id = d.id
"""

DATE_DIMENSION_SQL = """
WITH t AS (SELECT created_at FROM site_users UNION ALL SELECT created_at FROM customer_orders
           UNION ALL SELECT created_at FROM order_items UNION ALL SELECT created_at FROM inventory_items
           UNION ALL SELECT created_at FROM web_events),
d AS (SELECT CAST(unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM t)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(date_trunc('week', date) AS DATE) AS week_start, isodow(date) >= 6 AS is_weekend
FROM d
"""
