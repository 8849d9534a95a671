"""Sales questions: revenue over time and by catalogue, orders, baskets and velocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import period_start
from .common import period_spine, ratio, scalar, ts_lit


def revenue_by_period(items: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and lines per period, empty periods as 0, with growth on the previous period."""
    dated = items.filter(F.col("created_at").isNotNull()).select(period_start("created_at", grain).alias("period_start"), "sale_price")
    sums = dated.groupBy("period_start").agg(F.sum("sale_price").alias("revenue"), F.count(F.lit(1)).alias("units"))
    spine = period_spine(sums, grain)
    filled = spine.join(sums, "period_start", "left").select(
        "period_start",
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    w = Window.orderBy("period_start")  # one row per calendar period
    return filled.withColumn("growth", ratio("revenue", F.lag("revenue").over(w)) - 1)


def revenue_contribution(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, lines, share and dense rank per product category and per brand, in one pass."""
    cat = products.select(F.col("id").alias("_pid"), "category", "brand")
    lines = items.select("product_id", "sale_price")
    joined = lines.join(cat, lines["product_id"] == cat["_pid"], "left")
    grouped = joined.groupingSets([["category"], ["brand"]], "category", "brand").agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("units"),
        F.grouping_id().alias("_gid"),
    )
    dim = F.when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("brand"))
    tagged = grouped.select(
        dim.alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("category")).otherwise(F.col("brand")).alias("value"),
        "revenue",
        "units",
    )
    per_dim = Window.partitionBy("dimension")  # one row per category or brand
    return tagged.select(
        "dimension", "value", "revenue", "units",
        ratio("revenue", F.sum("revenue").over(per_dim)).alias("share"),
        F.dense_rank().over(per_dim.orderBy(F.desc("revenue"))).cast("int").alias("rank"),
    )


REVENUE_CONTRIBUTION_SQL = """
WITH j AS (SELECT p.category, p.brand, i.sale_price FROM order_items i LEFT JOIN products p ON i.product_id = p.id),
g AS (SELECT 'category' AS dimension, category AS value, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(20,2)) AS revenue,
             count(*) AS units FROM j GROUP BY category
      UNION ALL
      SELECT 'brand', brand, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(20,2)), count(*) FROM j GROUP BY brand)
SELECT dimension, value, revenue, units, CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY dimension) AS share,
       CAST(dense_rank() OVER (PARTITION BY dimension ORDER BY revenue DESC) AS INTEGER) AS rank
FROM g
"""


def order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order count, mean value and lines over orders with lines, and the largest and smallest orders."""
    per_order = items.filter(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_oid")).agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(20,2)").alias("_value"),
        F.count(F.lit(1)).alias("_items"),
    )
    o = orders.select("order_id")
    j = o.join(per_order, o["order_id"] == per_order["_oid"], "left")
    has = F.col("_items").isNotNull()
    largest = F.max_by(F.struct("order_id", "_value"), F.when(has, F.struct(F.col("_value"), -F.col("order_id"))))
    smallest = F.min_by(F.struct("order_id", "_value"), F.when(has, F.struct(F.col("_value"), F.col("order_id"))))
    agg = j.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(has).alias("orders_with_items"),
        F.avg(F.col("_value").cast("double")).alias("mean_order_value"),
        F.avg(F.col("_items").cast("double")).alias("mean_items"),
        largest.alias("_l"),
        smallest.alias("_s"),
    )
    return agg.select(
        "orders", "orders_with_items", "mean_order_value", "mean_items",
        F.col("_l.order_id").alias("largest_order_id"), F.col("_l._value").alias("largest_order_value"),
        F.col("_s.order_id").alias("smallest_order_id"), F.col("_s._value").alias("smallest_order_value"),
    )


ORDER_SUMMARY_SQL = """
WITH v AS (SELECT o.order_id, s.value, s.n FROM customer_orders o LEFT JOIN
             (SELECT order_id, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(20,2)) AS value, count(*) AS n
              FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id) s ON o.order_id = s.order_id)
SELECT count(*) AS orders, count(n) AS orders_with_items, avg(CAST(value AS DOUBLE)) AS mean_order_value,
       avg(CAST(n AS DOUBLE)) AS mean_items,
       (SELECT order_id FROM v WHERE n IS NOT NULL ORDER BY value DESC, order_id LIMIT 1) AS largest_order_id,
       max(value) AS largest_order_value,
       (SELECT order_id FROM v WHERE n IS NOT NULL ORDER BY value, order_id LIMIT 1) AS smallest_order_id,
       min(value) AS smallest_order_value
FROM v
"""


def product_velocity(products: DataFrame, items: DataFrame, as_of=None, window_days: int = 90) -> DataFrame:
    """Lines per product in the trailing window, zeros included, classed fast / normal / slow by quartile.

    The quartiles are taken over the catalogue (one value per product), which
    does not grow with the order volume.
    """
    if as_of is None:
        as_of = scalar(items, F.max("created_at"))
    hi = ts_lit(as_of)
    lo = hi - F.expr(f"INTERVAL {int(window_days)} DAYS")
    sold = items.filter((F.col("created_at") > lo) & (F.col("created_at") <= hi) & F.col("product_id").isNotNull())
    counts = sold.groupBy(F.col("product_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_units"))
    p = products.select(F.col("id").alias("product_id"))
    units = p.join(counts, p["product_id"] == counts["_pid"], "left").select(
        "product_id", F.coalesce("_units", F.lit(0)).cast("bigint").alias("units")
    )
    q = units.agg(F.percentile("units", 0.25).alias("q1"), F.percentile("units", 0.75).alias("q3")).first()
    cls = F.when(F.col("units") >= F.lit(q["q3"]), "fast").when(F.col("units") <= F.lit(q["q1"]), "slow").otherwise("normal")
    return units.select("product_id", "units", cls.alias("velocity_class"))


PRODUCT_VELOCITY_SQL = """
WITH a AS (SELECT max(created_at) AS as_of FROM order_items),
u AS (SELECT p.id AS product_id, CAST(count(i.id) AS BIGINT) AS units FROM products p LEFT JOIN order_items i
        ON i.product_id = p.id AND i.created_at > (SELECT as_of FROM a) - INTERVAL 90 DAY
       AND i.created_at <= (SELECT as_of FROM a) GROUP BY p.id),
q AS (SELECT quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.75) AS q3 FROM u)
SELECT product_id, units, CASE WHEN units >= q3 THEN 'fast' WHEN units <= q1 THEN 'slow' ELSE 'normal' END AS velocity_class
FROM u, q
"""


def return_rates(items: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Returned lines over lines: overall and by product, category, user and warehouse, in one pass."""
    cat = products.select(F.col("id").alias("_pid"), F.col("category").alias("_category"))
    wh = inventory.select(F.col("id").alias("_unit"), F.col("product_distribution_center_id").alias("_wh"))
    lines = items.select("product_id", "user_id", "inventory_item_id", F.col("returned_at").isNotNull().alias("_ret"))
    j = lines.join(cat, lines["product_id"] == cat["_pid"], "left").join(wh, lines["inventory_item_id"] == wh["_unit"], "left")
    j = j.select(
        F.col("product_id").cast("string").alias("product"),
        F.col("_category").alias("category"),
        F.col("user_id").cast("string").alias("user"),
        F.col("_wh").cast("string").alias("warehouse"),
        "_ret",
    )
    dims = ["product", "category", "user", "warehouse"]
    grouped = j.groupingSets([[]] + [[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("items"), F.count_if("_ret").alias("returned"), F.grouping_id().alias("_gid")
    )
    n = len(dims)
    dim = F.when(F.col("_gid") == (1 << n) - 1, F.lit("overall"))
    val = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        dim = dim.when(F.col("_gid") == gid, F.lit(d))
        val = F.when(F.col("_gid") == gid, F.col(d)).otherwise(val)
    return grouped.select(dim.alias("dimension"), val.alias("value"), "items", "returned", ratio("returned", "items").alias("rate"))


REVENUE_BY_PERIOD_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS p, sum(sale_price) AS r, count(*) AS n
           FROM order_items WHERE created_at IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM c), (SELECT max(p) FROM c), INTERVAL 1 MONTH)) AS DATE) AS p),
f AS (SELECT s.p, CAST(coalesce(c.r, 0) AS DECIMAL(20,2)) AS r, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON s.p = c.p)
SELECT p AS period_start, r AS revenue, n AS units,
       CAST(r AS DOUBLE) / nullif(CAST(lag(r) OVER (ORDER BY p) AS DOUBLE), 0) - 1 AS growth
FROM f
"""

RETURN_RATES_SQL = """
WITH j AS (SELECT CAST(i.product_id AS VARCHAR) AS product, p.category, CAST(i.user_id AS VARCHAR) AS "user",
                  CAST(v.product_distribution_center_id AS VARCHAR) AS warehouse, i.returned_at IS NOT NULL AS ret
           FROM order_items i LEFT JOIN products p ON i.product_id = p.id LEFT JOIN inventory_items v ON i.inventory_item_id = v.id)
SELECT 'overall' AS dimension, NULL AS value, count(*) AS items, count(*) FILTER (WHERE ret) AS returned,
       count(*) FILTER (WHERE ret) / count(*) AS rate FROM j
UNION ALL SELECT 'product', product, count(*), count(*) FILTER (WHERE ret), count(*) FILTER (WHERE ret) / count(*) FROM j GROUP BY product
UNION ALL SELECT 'category', category, count(*), count(*) FILTER (WHERE ret), count(*) FILTER (WHERE ret) / count(*) FROM j GROUP BY category
UNION ALL SELECT 'user', "user", count(*), count(*) FILTER (WHERE ret), count(*) FILTER (WHERE ret) / count(*) FROM j GROUP BY "user"
UNION ALL SELECT 'warehouse', warehouse, count(*), count(*) FILTER (WHERE ret), count(*) FILTER (WHERE ret) / count(*) FROM j GROUP BY warehouse
"""
