"""Which traffic sources brought an order's buyer: revenue credited to the visits before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visit_sources(events: DataFrame) -> DataFrame:
    """(user_id, at, session_id, source) per visit of a known user: its start and its first event's traffic source."""
    first = F.struct(F.col("sequence_number").isNull(), "sequence_number", "id")
    visits = events.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("created_at").alias("at"), F.min_by(F.struct("traffic_source"), first).alias("source")
    )
    return visits.filter("user_id IS NOT NULL AND at IS NOT NULL").select("user_id", "at", "session_id", "source")


def revenue_attribution(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Order revenue per traffic source, credited to the first visit, the last visit, and all visits in equal shares.

    Visits and orders of a buyer are laid on one time line. Running totals along
    it count the visits before each order and add up the shares of the orders
    after each visit, so orders and visits are never paired. Totals are taken
    per day first and then within a day: a very active account is spread over
    its days.
    """
    paid = items.filter("order_id IS NOT NULL").groupBy(F.col("order_id").alias("_o")).agg(F.sum("sale_price").alias("_paid"))
    bought = orders.join(paid, orders["order_id"] == paid["_o"], "left").select(
        "user_id", F.col("created_at").alias("at"), F.coalesce("_paid", F.lit(0)).cast("decimal(20,2)").alias("revenue")
    )
    visits = visit_sources(events).withColumn("revenue", F.lit(None).cast("decimal(20,2)"))
    line = visits.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    is_visit = F.col("source").isNotNull()
    place = F.struct("at", "session_id")
    days = line.filter("user_id IS NOT NULL AND at IS NOT NULL").groupBy("user_id", "day").agg(
        F.count("source").alias("n"), F.min_by("source", F.when(is_visit, place)).alias("first"), F.max_by("source", F.when(is_visit, place)).alias("last")
    )
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "user_id", "day", F.first("first", ignorenulls=True).over(so_far).alias("first_source"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"), F.last("last", ignorenulls=True).over(earlier).alias("last_earlier"),
    )
    # visits come before orders of the same moment
    in_day = Window.partitionBy("user_id", "day").orderBy("at", ~is_visit, "session_id")
    today = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.withColumn("n_today", F.count("source").over(today)).withColumn("last_today", F.last("source", ignorenulls=True).over(today))
    placed = placed.join(days, ["user_id", "day"], "left").withColumn("n", F.col("n_today") + F.coalesce("n_earlier", F.lit(0)))
    known = F.col("user_id").isNotNull() & F.col("at").isNotNull() & (F.col("n") > 0)
    placed = placed.withColumn("has_visit", known).withColumn("share", F.when(known & ~is_visit, F.col("revenue").cast("double") / F.col("n")))

    later = Window.partitionBy("user_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = placed.filter("share IS NOT NULL").groupBy("user_id", "day").agg(F.sum("share").alias("s"), F.count("share").alias("k"))
    after = days.select("user_id", "day").join(after, ["user_id", "day"], "left").select(
        "user_id", "day", F.coalesce(F.sum("s").over(later), F.lit(0.0)).alias("s_later"), F.coalesce(F.sum("k").over(later), F.lit(0)).alias("k_later")
    )
    rest = in_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    credited = placed.withColumn("s", F.coalesce(F.sum("share").over(rest), F.lit(0.0))).withColumn("k", F.count("share").over(rest))
    credited = credited.filter(is_visit).join(after, ["user_id", "day"]).filter("k + k_later > 0")

    none, zero = F.lit(0).cast("decimal(20,2)"), F.lit(0.0)
    shared = credited.select(F.lit(True).alias("has_visit"), F.col("source.traffic_source").alias("traffic_source"), none.alias("f"), none.alias("l"), (F.col("s") + F.col("s_later")).alias("s"))
    made = placed.filter(~is_visit)
    first = made.filter("has_visit").select("has_visit", "first_source.traffic_source", "revenue", none, zero)
    last = made.filter("has_visit").select("has_visit", F.coalesce("last_today", "last_earlier")["traffic_source"], none, "revenue", zero)
    alone = made.filter("NOT has_visit").select("has_visit", F.lit(None).cast("string"), "revenue", "revenue", F.col("revenue").cast("double"))
    return shared.union(first).union(last).union(alone).groupBy("has_visit", "traffic_source").agg(
        F.sum("f").cast("decimal(20,2)").alias("first_visit_revenue"), F.sum("l").cast("decimal(20,2)").alias("last_visit_revenue"), F.sum("s").alias("shared_revenue")
    )


# Reference SQL (DuckDB): pairs every order with each earlier visit of its buyer.
REVENUE_ATTRIBUTION_SQL = """
WITH e AS (SELECT session_id, traffic_source, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number NULLS LAST, id) AS rn
           FROM web_events WHERE session_id IS NOT NULL),
v AS (SELECT w.session_id, min(user_id) AS u, min(created_at) AS start, any_value(e.traffic_source) AS src
      FROM web_events w JOIN e ON e.session_id = w.session_id AND e.rn = 1 GROUP BY 1),
o AS (SELECT o.order_id, o.user_id, o.created_at, coalesce(sum(i.sale_price), 0) AS rev
      FROM customer_orders o LEFT JOIN order_items i ON i.order_id = o.order_id GROUP BY 1, 2, 3),
j AS (SELECT order_id, rev, src, count(*) OVER (PARTITION BY order_id) AS n,
             row_number() OVER (PARTITION BY order_id ORDER BY start, session_id) AS a,
             row_number() OVER (PARTITION BY order_id ORDER BY start DESC, session_id DESC) AS b
      FROM o JOIN v ON v.u = o.user_id AND v.start <= o.created_at)
SELECT true AS has_visit, src AS traffic_source, sum(CASE WHEN a = 1 THEN rev ELSE 0 END) AS first_visit_revenue,
       sum(CASE WHEN b = 1 THEN rev ELSE 0 END) AS last_visit_revenue, sum(CAST(rev AS DOUBLE) / n) AS shared_revenue
FROM j GROUP BY src
UNION ALL
SELECT false, NULL, sum(rev), sum(rev), CAST(sum(rev) AS DOUBLE) FROM o WHERE order_id NOT IN (SELECT order_id FROM j) HAVING count(*) > 0
"""
