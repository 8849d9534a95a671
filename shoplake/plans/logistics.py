"""Logistics questions: centre performance, shipping and delivery times, fulfilment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import days_between, hours_between
from ..functions.stats import exact_percentiles
from .common import ratio


def lines_with_centre(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Order lines with ``distribution_center_id``: their unit's centre, NULL for a NULL or unknown unit."""
    wh = inventory.select(F.col("id").alias("_unit"), F.col("product_distribution_center_id").alias("distribution_center_id"))
    return items.join(wh, items["inventory_item_id"] == wh["_unit"], "left").drop("_unit")


def distribution_center_performance(items: DataFrame, inventory: DataFrame, centres: DataFrame) -> DataFrame:
    """Per centre: lines, revenue, mean days to ship and the delivered share of shipped lines."""
    lines = lines_with_centre(items, inventory)
    shipped = F.col("shipped_at").isNotNull()
    per = lines.groupBy("distribution_center_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("sale_price").cast("decimal(20,2)").alias("revenue"),
        F.avg(days_between("created_at", "shipped_at")).alias("mean_days_to_ship"),
        F.count_if(shipped & F.col("delivered_at").isNotNull()).alias("_delivered"),
        F.count_if(shipped).alias("_shipped"),
    )
    names = centres.select(F.col("id").alias("_cid"), "name")
    return per.join(names, per["distribution_center_id"] == names["_cid"], "left").select(
        "distribution_center_id", "name", "units", "revenue", "mean_days_to_ship", ratio("_delivered", "_shipped").alias("delivered_share")
    )


DISTRIBUTION_CENTER_PERFORMANCE_SQL = """
WITH l AS (SELECT i.*, v.product_distribution_center_id AS distribution_center_id FROM order_items i
           LEFT JOIN inventory_items v ON i.inventory_item_id = v.id)
SELECT l.distribution_center_id, d.name, count(*) AS units, CAST(sum(sale_price) AS DECIMAL(20,2)) AS revenue,
       avg((epoch_us(shipped_at) - epoch_us(l.created_at)) / 86400000000.0) AS mean_days_to_ship,
       count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL)
         / nullif(count(*) FILTER (WHERE shipped_at IS NOT NULL), 0) AS delivered_share
FROM l LEFT JOIN distribution_centers d ON l.distribution_center_id = d.id
GROUP BY l.distribution_center_id, d.name
"""


def shipping_delivery_duration(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Hours to ship and to deliver per centre: count, mean, exact median and 90th percentile."""
    lines = lines_with_centre(items, inventory)
    ship = lines.filter(F.col("created_at").isNotNull() & F.col("shipped_at").isNotNull()).select(
        "distribution_center_id", F.lit("to_ship").alias("measure"), hours_between("created_at", "shipped_at").alias("hours")
    )
    deliver = lines.filter(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()).select(
        "distribution_center_id", F.lit("to_deliver").alias("measure"), hours_between("shipped_at", "delivered_at").alias("hours")
    )
    values = ship.unionByName(deliver)
    keys = ["distribution_center_id", "measure"]
    basic = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.avg("hours").alias("mean_hours"))
    pct = exact_percentiles(values, keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    cond = basic["distribution_center_id"].eqNullSafe(pct["distribution_center_id"]) & (basic["measure"] == pct["measure"])
    return basic.join(pct, cond).select(basic["distribution_center_id"], basic["measure"], "lines", "mean_hours", "median_hours", "p90_hours")


SHIPPING_DELIVERY_DURATION_SQL = """
WITH l AS (SELECT i.*, v.product_distribution_center_id AS distribution_center_id FROM order_items i
           LEFT JOIN inventory_items v ON i.inventory_item_id = v.id),
m AS (SELECT distribution_center_id, 'to_ship' AS measure, (epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0 AS h
      FROM l WHERE created_at IS NOT NULL AND shipped_at IS NOT NULL
      UNION ALL
      SELECT distribution_center_id, 'to_deliver', (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0
      FROM l WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL)
SELECT distribution_center_id, measure, count(*) AS lines, avg(h) AS mean_hours,
       quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours
FROM m GROUP BY distribution_center_id, measure
"""


def customers_by_warehouse(items: DataFrame, inventory: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct buyers and lines per (centre, buyer country)."""
    lines = lines_with_centre(items.filter(F.col("user_id").isNotNull()), inventory)
    countries = users.select(F.col("id").alias("_uid"), "country")
    j = lines.join(countries, lines["user_id"] == countries["_uid"], "left")
    return j.groupBy("distribution_center_id", "country").agg(
        F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("units")
    )


CUSTOMERS_BY_WAREHOUSE_SQL = """
SELECT v.product_distribution_center_id AS distribution_center_id, u.country,
       count(DISTINCT i.user_id) AS buyers, count(*) AS units
FROM order_items i LEFT JOIN inventory_items v ON i.inventory_item_id = v.id
LEFT JOIN site_users u ON i.user_id = u.id
WHERE i.user_id IS NOT NULL GROUP BY 1, 2
"""

STAGES = [
    ("ship", "created_at", "shipped_at"),
    ("deliver", "shipped_at", "delivered_at"),
    ("return", "delivered_at", "returned_at"),
    ("end_to_end", "created_at", "delivered_at"),
]


def fulfillment_stage_times(orders: DataFrame) -> DataFrame:
    """Mean and exact median hours of each order stage; the slowest of ship, deliver, return is the bottleneck."""
    parts = None
    for stage, a, b in STAGES:
        part = orders.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.lit(stage).alias("stage"), hours_between(a, b).alias("hours"))
        parts = part if parts is None else parts.unionByName(part)
    basic = parts.groupBy("stage").agg(F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"))
    med = exact_percentiles(parts, ["stage"], "hours", {"median_hours": 0.5})
    stages = orders.sparkSession.createDataFrame([(s,) for s, _, _ in STAGES], "stage string")
    j = stages.join(basic.join(med, "stage"), "stage", "left").fillna(0, subset=["orders"])  # a stage no order has reached keeps its row
    order = F.when(F.col("stage") == "ship", 0).when(F.col("stage") == "deliver", 1).when(F.col("stage") == "return", 2).otherwise(3)
    candidate = F.col("stage") != "end_to_end"
    w = Window.partitionBy(candidate).orderBy(F.desc("mean_hours"), order)  # four rows
    return j.select(
        "stage", "orders", "mean_hours", "median_hours",
        (candidate & (F.row_number().over(w) == 1)).alias("is_bottleneck"),
    )


FULFILLMENT_STAGE_TIMES_SQL = """
WITH s AS (
  SELECT 'ship' AS stage, (epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0 AS h FROM customer_orders WHERE created_at IS NOT NULL AND shipped_at IS NOT NULL
  UNION ALL SELECT 'deliver', (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0 FROM customer_orders WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL
  UNION ALL SELECT 'return', (epoch_us(returned_at) - epoch_us(delivered_at)) / 3600000000.0 FROM customer_orders WHERE delivered_at IS NOT NULL AND returned_at IS NOT NULL
  UNION ALL SELECT 'end_to_end', (epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0 FROM customer_orders WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL),
a AS (SELECT stage, count(*) AS orders, avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours FROM s GROUP BY stage)
SELECT stage, orders, mean_hours, median_hours,
       stage = (SELECT stage FROM a WHERE stage <> 'end_to_end' ORDER BY mean_hours DESC,
                CASE stage WHEN 'ship' THEN 0 WHEN 'deliver' THEN 1 ELSE 2 END LIMIT 1) AS is_bottleneck
FROM a
"""


def fulfillment_efficiency(orders: DataFrame) -> DataFrame:
    """Per order month: share shipped within 48 hours and delivered within 120 hours of shipping."""
    o = orders.filter(F.col("created_at").isNotNull())
    shipped = F.col("shipped_at").isNotNull()
    delivered = shipped & F.col("delivered_at").isNotNull()
    per = o.groupBy(F.trunc(F.to_date("created_at"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(shipped).alias("shipped"),
        F.count_if(shipped & (hours_between("created_at", "shipped_at") <= 48)).alias("shipped_within_2d"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (hours_between("shipped_at", "delivered_at") <= 120)).alias("delivered_within_5d"),
    )
    return per.select(
        "month", "orders", "shipped", "shipped_within_2d", ratio("shipped_within_2d", "shipped").alias("ship_rate"),
        "delivered", "delivered_within_5d", ratio("delivered_within_5d", "delivered").alias("delivery_rate"),
    )


FULFILLMENT_EFFICIENCY_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE shipped_at IS NOT NULL) AS shipped,
  count(*) FILTER (WHERE shipped_at IS NOT NULL AND epoch_us(shipped_at) - epoch_us(created_at) <= 48 * 3600000000) AS shipped_within_2d,
  count(*) FILTER (WHERE shipped_at IS NOT NULL AND epoch_us(shipped_at) - epoch_us(created_at) <= 48 * 3600000000)
    / nullif(count(*) FILTER (WHERE shipped_at IS NOT NULL), 0) AS ship_rate,
  count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL) AS delivered,
  count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL AND epoch_us(delivered_at) - epoch_us(shipped_at) <= 120 * 3600000000) AS delivered_within_5d,
  count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL AND epoch_us(delivered_at) - epoch_us(shipped_at) <= 120 * 3600000000)
    / nullif(count(*) FILTER (WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL), 0) AS delivery_rate
FROM customer_orders WHERE created_at IS NOT NULL GROUP BY 1
"""


def order_completion_rate(orders: DataFrame) -> DataFrame:
    """Per order month: orders delivered and not returned over all orders; status text is not used."""
    o = orders.filter(F.col("created_at").isNotNull())
    per = o.groupBy(F.trunc(F.to_date("created_at"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered_at").isNotNull() & F.col("returned_at").isNull()).alias("completed"),
        F.count_if(F.col("returned_at").isNotNull()).alias("returned"),
    )
    return per.withColumn("completion_rate", ratio("completed", "orders"))


ORDER_COMPLETION_RATE_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE delivered_at IS NOT NULL AND returned_at IS NULL) AS completed,
  count(*) FILTER (WHERE returned_at IS NOT NULL) AS returned,
  count(*) FILTER (WHERE delivered_at IS NOT NULL AND returned_at IS NULL) / count(*) AS completion_rate
FROM customer_orders WHERE created_at IS NOT NULL GROUP BY 1
"""


def approx_fulfillment_percentiles(items: DataFrame, inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order-to-delivery hours per centre.

    ``percentile_approx`` is a mergeable sketch whose rank error is at most
    n / accuracy, well inside the 1% allowed.
    """
    lines = lines_with_centre(items, inventory).filter(F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
    vals = lines.select("distribution_center_id", hours_between("created_at", "delivered_at").alias("h"))
    agg = vals.groupBy("distribution_center_id").agg(
        F.count(F.lit(1)).alias("lines"), F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy).alias("_p")
    )
    return agg.select(
        "distribution_center_id", "lines",
        F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours"), F.col("_p")[2].alias("p99_hours"),
    )


EARTH_RADIUS_KM = 6371.0


def located(df: DataFrame) -> DataFrame:
    """Rows with usable coordinates: neither NULL nor NaN, and within the range of latitudes and longitudes."""
    return df.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere by the haversine formula, from degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def shipping_distances(items: DataFrame, inventory: DataFrame, users: DataFrame, centres: DataFrame) -> DataFrame:
    """Per distribution centre: units shipped to located buyers, their mean distance, and that from the nearest centre.

    Lines are counted per buyer and centre first, so a very active buyer is one
    row for each centre; the nearest centre is searched once per buyer, in an
    array of all centres, of which a shop has few.
    """
    places = located(centres).select(F.col("id").alias("distribution_center_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    every = places.agg(F.collect_list(F.struct("_lat", "_lon"))).scalar()
    nearest = F.array_min(F.transform("_centres", lambda c: great_circle_km(c["_lat"], c["_lon"], F.col("latitude"), F.col("longitude"))))
    buyers = located(users).withColumn("_centres", every).select(F.col("id").alias("user_id"), "latitude", "longitude", nearest.alias("_nearest"))
    units = inventory.select(F.col("id").alias("inventory_item_id"), F.col("product_distribution_center_id").alias("distribution_center_id"))
    shipped = items.select("user_id", "inventory_item_id").join(units, "inventory_item_id").groupBy("user_id", "distribution_center_id").agg(F.count("*").alias("_n"))
    routes = shipped.join(buyers, "user_id").join(places, "distribution_center_id")
    routes = routes.withColumn("_km", great_circle_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")))
    n = F.sum("_n")
    return routes.groupBy("distribution_center_id").agg(
        n.alias("units"),
        (F.sum(F.col("_km") * F.col("_n")) / n).alias("mean_km"),
        F.least(F.sum(F.col("_nearest") * F.col("_n")) / n, F.sum(F.col("_km") * F.col("_n")) / n).alias("mean_nearest_km"),
        F.coalesce(F.sum(F.when(F.col("_km") - F.col("_nearest") <= 0.001, F.col("_n"))), F.lit(0)).alias("nearest_units"),
    )


# Reference SQL (DuckDB).
SHIPPING_DISTANCES_SQL = """
WITH c AS (SELECT id, latitude AS lat, longitude AS lon FROM distribution_centers
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
u AS (SELECT id, latitude AS lat, longitude AS lon FROM site_users WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT u.id AS user_id, c.id AS centre, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(u.lat - c.lat) / 2), 2)
        + cos(radians(c.lat)) * cos(radians(u.lat)) * pow(sin(radians(u.lon - c.lon) / 2), 2)))) AS km FROM u, c),
near AS (SELECT user_id, min(km) AS nearest FROM d GROUP BY user_id)
SELECT v.product_distribution_center_id AS distribution_center_id, count(*) AS units, avg(km) AS mean_km,
       avg(nearest) AS mean_nearest_km, count(*) FILTER (WHERE km - nearest <= 0.001) AS nearest_units
FROM order_items i JOIN inventory_items v ON i.inventory_item_id = v.id
JOIN d ON d.user_id = i.user_id AND d.centre = v.product_distribution_center_id JOIN near n ON n.user_id = i.user_id
GROUP BY 1
"""
