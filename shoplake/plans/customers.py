"""Customer questions: acquisition, geography, demographics, loyalty and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import age_band, calendar_days, days_between, period_start
from .common import period_spine, ratio, scalar, ts_lit


def acquisition_trend(users: DataFrame, grain: str = "month") -> DataFrame:
    """New users per period with a running total and the change on the previous period."""
    dated = users.filter(F.col("created_at").isNotNull()).select(period_start("created_at", grain).alias("period_start"))
    counts = dated.groupBy("period_start").agg(F.count(F.lit(1)).alias("new_users"))
    spine = period_spine(counts, grain)
    w = Window.orderBy("period_start")  # one row per period: bounded by the calendar
    filled = spine.join(counts, "period_start", "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("bigint"))
    return filled.select(
        "period_start",
        "new_users",
        F.sum("new_users").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_users"),
        (F.col("new_users") - F.lag("new_users").over(w)).cast("bigint").alias("change"),
    )


def acquisition_by_source(users: DataFrame) -> DataFrame:
    """Users and share of all users per traffic source as stored, ranked with ties sharing a rank."""
    counts = users.groupBy("traffic_source").agg(F.count(F.lit(1)).alias("users"))
    everyone = Window.partitionBy(F.lit(1))  # over the handful of source groups
    return counts.select(
        "traffic_source",
        "users",
        ratio(F.col("users"), F.sum("users").over(everyone)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("users"))).cast("int").alias("rank"),
    )


ACQUISITION_BY_SOURCE_SQL = """
SELECT traffic_source, count(*) AS users,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM site_users GROUP BY traffic_source
"""


def customers_by_geography(users: DataFrame) -> DataFrame:
    """Users per (country, state, city) with state, country and overall subtotals (a rollup)."""
    rolled = users.rollup("country", "state", "city").agg(
        F.count(F.lit(1)).alias("users"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").when(F.col("_gid") == 3, "country").otherwise("total")
    )
    return rolled.select(level.alias("level"), "country", "state", "city", "users")


CUSTOMERS_BY_GEOGRAPHY_SQL = """
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, city, count(*) AS users
FROM site_users GROUP BY ROLLUP (country, state, city)
"""


def demographic_distribution(users: DataFrame) -> DataFrame:
    """User counts per ten-year age band and, separately, per gender, in one pass (grouping sets)."""
    tagged = users.select(age_band("age").alias("age_band"), "gender")
    grouped = tagged.groupingSets([["age_band"], ["gender"]], "age_band", "gender").agg(
        F.count(F.lit(1)).alias("users"), F.grouping_id().alias("_gid")
    )
    total = Window.partitionBy("_gid")  # two groupings, each a few dozen rows
    return grouped.select(
        F.when(F.col("_gid") == 1, "age_band").otherwise("gender").alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("age_band")).otherwise(F.col("gender")).alias("value"),
        "users",
        ratio(F.col("users"), F.sum("users").over(total)).alias("share"),
    )


DEMOGRAPHIC_DISTRIBUTION_SQL = """
WITH b AS (SELECT CASE WHEN age >= 0 THEN CAST(floor(age / 10) * 10 AS BIGINT) || '-' ||
                  CAST(floor(age / 10) * 10 + 9 AS BIGINT) END AS age_band, gender FROM site_users)
SELECT 'age_band' AS dimension, age_band AS value, count(*) AS users,
       count(*) / (SELECT count(*) FROM site_users) AS share FROM b GROUP BY age_band
UNION ALL
SELECT 'gender', gender, count(*), count(*) / (SELECT count(*) FROM site_users) FROM b GROUP BY gender
"""


def revenue_by_demographic(items: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue and lines by buyer age band and gender, with every subtotal (a cube)."""
    buyers = users.select(F.col("id").alias("_uid"), age_band("age").alias("age_band"), "gender")
    lines = items.filter(F.col("user_id").isNotNull()).select("user_id", "sale_price")
    joined = lines.join(buyers, lines["user_id"] == buyers["_uid"], "inner")
    cubed = joined.cube("age_band", "gender").agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("units"),
        F.grouping("age_band").alias("_ga"),
        F.grouping("gender").alias("_gg"),
    )
    return cubed.select(
        (F.col("_ga") == 0).alias("by_age"), (F.col("_gg") == 0).alias("by_gender"), "age_band", "gender", "revenue", "units"
    )


REVENUE_BY_DEMOGRAPHIC_SQL = """
WITH j AS (SELECT CASE WHEN u.age >= 0 THEN CAST(floor(u.age / 10) * 10 AS BIGINT) || '-' ||
                  CAST(floor(u.age / 10) * 10 + 9 AS BIGINT) END AS age_band, u.gender, i.sale_price
           FROM order_items i JOIN site_users u ON i.user_id = u.id)
SELECT grouping(age_band) = 0 AS by_age, grouping(gender) = 0 AS by_gender, age_band, gender,
       CAST(coalesce(sum(sale_price), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS units
FROM j GROUP BY CUBE (age_band, gender)
"""


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Users with two or more orders, with the time from the first to the second.

    The two earliest orders per user come from a ranked window filtered to
    rank <= 2, which Spark turns into a per-task group limit before the
    shuffle, so a very active account sends only two rows per task.
    """
    valid = orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select("user_id", "order_id", "created_at")
    counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= 2)
    w = Window.partitionBy("user_id").orderBy("created_at", "order_id")
    firsts = valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    pair = firsts.groupBy("user_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("created_at"))).alias("first_order_at"),
        F.max(F.when(F.col("_rn") == 2, F.col("created_at"))).alias("second_order_at"),
    )
    return counts.join(pair, "user_id").select(
        "user_id", "orders", "first_order_at", "second_order_at",
        days_between("first_order_at", "second_order_at").alias("days_to_second"),
    )


REPEAT_BUYERS_SQL = """
WITH o AS (SELECT user_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n
           FROM customer_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT user_id, max(n) AS orders, max(created_at) FILTER (WHERE rn = 1) AS first_order_at,
       max(created_at) FILTER (WHERE rn = 2) AS second_order_at,
       epoch_us(max(created_at) FILTER (WHERE rn = 2)) / 86400000000.0
         - epoch_us(max(created_at) FILTER (WHERE rn = 1)) / 86400000000.0 AS days_to_second
FROM o WHERE n >= 2 GROUP BY user_id
"""


def customer_churn(orders: DataFrame, as_of=None, window_days: int = 90) -> DataFrame:
    """Buyers with no order in the half-open window (as_of - window_days, as_of]."""
    if as_of is None:
        as_of = scalar(orders, F.max("created_at"))
    valid = orders.filter(F.col("user_id").isNotNull() & (F.col("created_at") <= ts_lit(as_of)))
    last = valid.groupBy("user_id").agg(F.max("created_at").alias("last_order_at"))
    edge = ts_lit(as_of) - F.expr(f"INTERVAL {int(window_days)} DAYS")
    return last.select("user_id", "last_order_at", (F.col("last_order_at") <= edge).alias("churned"))


CUSTOMER_CHURN_SQL = """
WITH a AS (SELECT max(created_at) AS as_of FROM customer_orders)
SELECT user_id, max(created_at) AS last_order_at,
       max(created_at) <= (SELECT as_of FROM a) - INTERVAL 90 DAY AS churned
FROM customer_orders WHERE user_id IS NOT NULL AND created_at <= (SELECT as_of FROM a)
GROUP BY user_id
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order month's buyers ordering again k months later, zeros included."""
    valid = orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    active = valid.select("user_id", F.trunc(F.to_date("created_at"), "MM").alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "user_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    retained = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("retained"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = F.lit(scalar(active, F.max("month"))).cast("date")
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("months_since"),
    )
    out = grid.join(retained, ["cohort_month", "months_since"], "left").withColumn("retained", F.coalesce("retained", F.lit(0)).cast("bigint"))
    return out.select("cohort_month", "months_since", "cohort_size", "retained", ratio("retained", "cohort_size").alias("retention"))


def customer_lifetime_value(items: DataFrame, k: int = 100) -> DataFrame:
    """Revenue, orders and mean order value per user; the top k users by revenue (ties by user id)."""
    per_user = items.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
    )
    top = per_user.orderBy(F.desc("revenue"), F.asc("user_id")).limit(k)
    return top.select(
        "user_id", "revenue", "orders", "items",
        ratio("revenue", "orders").alias("mean_order_value"),
        F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("user_id"))).cast("int").alias("rank"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH u AS (SELECT user_id, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(20,2)) AS revenue,
                  count(DISTINCT order_id) AS orders, count(*) AS items
           FROM order_items WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, revenue, orders, items, CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / orders END AS mean_order_value,
       CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank
FROM u ORDER BY revenue DESC, user_id LIMIT 100
"""


def customer_features(users: DataFrame, orders: DataFrame, items: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """One row per user: recency, orders, lines, spend, return share, sessions and tenure as of a time.

    Each fact table is aggregated to one row per user before the joins, so
    the joins move per-user summaries, not raw rows.
    """
    if as_of is None:
        as_of = scalar(orders, F.max("created_at"))
    cut = ts_lit(as_of)
    o = orders.filter(F.col("user_id").isNotNull() & (F.col("created_at") <= cut)).groupBy(F.col("user_id").alias("_uo")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("created_at").alias("last_order_at")
    )
    i = items.filter(F.col("user_id").isNotNull() & (F.col("created_at") <= cut)).groupBy(F.col("user_id").alias("_ui")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("sale_price").alias("_spend"),
        F.count_if(F.col("returned_at").isNotNull()).alias("_returned"),
    )
    e = events.filter(F.col("user_id").isNotNull() & (F.col("created_at") <= cut)).groupBy(F.col("user_id").alias("_ue")).agg(
        F.count_distinct("session_id").alias("sessions")
    )
    base = users.select(F.col("id").alias("user_id"), "created_at")
    j = base.join(o, base["user_id"] == o["_uo"], "left").join(i, base["user_id"] == i["_ui"], "left").join(e, base["user_id"] == e["_ue"], "left")
    return j.select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("_spend", F.lit(0)).cast("decimal(20,2)").alias("spend"),
        ratio("_returned", "items").alias("return_share"),
        "last_order_at",
        calendar_days("last_order_at", cut).cast("int").alias("recency_days"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        calendar_days("created_at", cut).cast("int").alias("tenure_days"),
    )


ACQUISITION_TREND_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS p, count(*) AS n FROM site_users
           WHERE created_at IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM c), (SELECT max(p) FROM c), INTERVAL 1 MONTH)) AS DATE) AS p),
f AS (SELECT s.p, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON s.p = c.p)
SELECT p AS period_start, n AS new_users, sum(n) OVER (ORDER BY p) AS cumulative_users,
       n - lag(n) OVER (ORDER BY p) AS change
FROM f
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM customer_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS c FROM a GROUP BY 1),
sz AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT c, n, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM a)) + 1)) AS k FROM sz),
r AS (SELECT f.c, date_diff('month', f.c, a.m) AS k, count(*) AS ret FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.c AS cohort_month, CAST(g.k AS INTEGER) AS months_since, g.n AS cohort_size, coalesce(r.ret, 0) AS retained,
       coalesce(r.ret, 0) / g.n AS retention
FROM g LEFT JOIN r ON g.c = r.c AND g.k = r.k
"""

CUSTOMER_FEATURES_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM customer_orders),
o AS (SELECT user_id, count(*) AS orders, max(created_at) AS last_order_at FROM customer_orders
      WHERE user_id IS NOT NULL AND created_at <= (SELECT t FROM a) GROUP BY 1),
i AS (SELECT user_id, count(*) AS items, sum(sale_price) AS spend, count(returned_at) AS ret FROM order_items
      WHERE user_id IS NOT NULL AND created_at <= (SELECT t FROM a) GROUP BY 1),
e AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM web_events
      WHERE user_id IS NOT NULL AND created_at <= (SELECT t FROM a) GROUP BY 1)
SELECT u.id AS user_id, coalesce(o.orders, 0) AS orders, coalesce(i.items, 0) AS items,
       CAST(coalesce(i.spend, 0) AS DECIMAL(20,2)) AS spend, i.ret / i.items AS return_share, o.last_order_at,
       CAST(date_diff('day', CAST(o.last_order_at AS DATE), CAST((SELECT t FROM a) AS DATE)) AS INTEGER) AS recency_days,
       coalesce(e.sessions, 0) AS sessions,
       CAST(date_diff('day', CAST(u.created_at AS DATE), CAST((SELECT t FROM a) AS DATE)) AS INTEGER) AS tenure_days
FROM site_users u LEFT JOIN o ON o.user_id = u.id LEFT JOIN i ON i.user_id = u.id LEFT JOIN e ON e.user_id = u.id
"""
