"""What became of carts and purchases on the website, told from the order system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import micros_between
from ..functions.text import normalized_type
from ..operators.ranking import with_neighbours
from .common import unique_events
from .web import event_place

_DAY = 86_400_000_000
_MINUTE = 60_000_000


def abandoned_carts(events: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Visits whose last cart was not followed by a purchase, with the product last viewed and the next order.

    A visit's last cart, last purchase and last product page are aggregates over
    the events' places in the visit. The user's next order within ``days`` is
    the next one in a global order of carts and orders by user and time, so a very
    active account is spread over many tasks.
    """
    kind = normalized_type("event_type")
    e = events.where("session_id IS NOT NULL").select("session_id", "user_id", "created_at", "uri", kind.alias("kind"), event_place().alias("at"))
    visits = e.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.max(F.when(F.col("kind") == "cart", F.struct("at", "created_at"))).alias("cart"),
        F.max(F.when(F.col("kind") == "purchase", F.col("at"))).alias("purchase"),
    )
    left = visits.where("cart IS NOT NULL AND (purchase IS NULL OR purchase < cart.at)")
    left = left.select("session_id", "user_id", F.col("cart.at").alias("cart_at"), F.col("cart.created_at").alias("abandoned_at"))

    product = F.regexp_extract("uri", r"(?s)^/product/([0-9]+)(\?.*)?\z", 1).try_cast("bigint")
    pages = e.select("session_id", "at", product.alias("product_id")).where("product_id IS NOT NULL")
    viewed = pages.join(left.select("session_id", "cart_at"), "session_id").where("at < cart_at")
    viewed = viewed.groupBy("session_id").agg(F.max_by("product_id", "at").alias("product_id"))

    nothing = F.lit(None)
    carts = left.select("user_id", F.col("abandoned_at").alias("time"), "session_id", nothing.cast("bigint").alias("order_id"))
    placed = orders.where("user_id IS NOT NULL AND created_at IS NOT NULL")
    placed = placed.select("user_id", F.col("created_at").alias("time"), nothing.cast("string").alias("session_id"), "order_id")
    line = carts.where("user_id IS NOT NULL AND time IS NOT NULL").unionByName(placed)
    line = line.withColumn("order", F.when(F.col("order_id").isNotNull(), F.struct("user_id", "time", "order_id")))
    line = with_neighbours(line, [F.col("user_id"), F.col("time"), F.col("session_id").isNotNull(), F.col("order_id")], "order")
    soon = (F.col("after.user_id") == F.col("user_id")) & (micros_between("time", "after.time") <= F.lit(days * _DAY))
    followed = line.where(F.col("session_id").isNotNull() & soon).select("session_id", F.col("after.order_id").alias("order_id"))
    return left.join(viewed, "session_id", "left").join(followed, "session_id", "left").select("session_id", "user_id", "abandoned_at", "product_id", "order_id")


def match_purchases_to_orders(events: DataFrame, orders: DataFrame, minutes: int = 60) -> DataFrame:
    """Purchase events paired with the orders they led to, and the orders and purchases without a partner.

    An order and a purchase of one user match when each is the other's nearest in
    time, at most ``minutes`` apart; of equally near ones the earlier counts, then
    the lower id. So of several orders, or purchases, at the same moment only the one with the
    lowest id can match, and both sides are first reduced to one row per user
    and moment. The nearest on either side then come from one global order.
    """
    purchases = unique_events(events.where(normalized_type("event_type") == "purchase"))
    purchases = purchases.select(F.col("id").alias("event_id"), "session_id", "user_id", "created_at")
    none = F.lit(None).cast("bigint")
    both = orders.select("user_id", "created_at", "order_id", none.alias("event_id")).unionByName(purchases.select("user_id", "created_at", none.alias("order_id"), "event_id"))
    both = both.where("user_id IS NOT NULL AND created_at IS NOT NULL")
    moments = both.groupBy("user_id", "created_at").agg(F.min("order_id").alias("order_id"), F.min("event_id").alias("event_id"))

    def nearest(own: str, other: str) -> DataFrame:
        partner = F.when(F.col(other).isNotNull(), F.struct("user_id", "created_at", other))
        near = with_neighbours(moments.withColumn("partner", partner), [F.col("user_id"), F.col("created_at")], "partner")

        def gap(side: str) -> Column:
            apart = F.abs(micros_between("created_at", f"{side}.created_at"))
            return F.when((F.col(f"{side}.user_id") == F.col("user_id")) & (apart <= F.lit(minutes * _MINUTE)), apart)

        earlier = gap("before").isNotNull() & (gap("after").isNull() | (gap("before") <= gap("after")))
        chosen = F.when(F.col("partner").isNotNull(), F.col("partner")).when(earlier, F.col("before")).when(gap("after").isNotNull(), F.col("after"))
        return near.where(F.col(own).isNotNull()).select(own, chosen[other].alias(other)).where(F.col(other).isNotNull())

    matches = nearest("order_id", "event_id").join(nearest("event_id", "order_id"), ["order_id", "event_id"])
    partners = matches.join(purchases.select("event_id", "session_id", F.col("created_at").alias("bought_at")), "event_id")
    outcome = F.when(F.col("event_id").isNotNull(), "matched").otherwise("order_only")
    seconds = micros_between("bought_at", "created_at") / F.lit(1e6)
    ordered = orders.select("order_id", "created_at").join(partners, "order_id", "left").select("order_id", "event_id", outcome.alias("outcome"), "session_id", seconds.alias("seconds"))
    alone = purchases.join(matches, "event_id", "left_anti")
    return ordered.unionByName(alone.select(none.alias("order_id"), "event_id", F.lit("purchase_only").alias("outcome"), "session_id", F.lit(None).cast("double").alias("seconds")))


# Reference SQL (DuckDB): looks at every later order of an abandoned visit's user.
ABANDONED_CARTS_SQL = r"""
WITH e AS (SELECT DISTINCT id, session_id, user_id, created_at, uri, lower(trim(event_type)) AS t, sequence_number FROM web_events WHERE session_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number NULLS LAST, id) AS rn,
             CASE WHEN regexp_matches(uri, '^/product/[0-9]+(\?.*)?$') THEN TRY_CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT) END AS p FROM e),
v AS (SELECT session_id, min(user_id) AS user_id, max(rn) FILTER (WHERE t = 'cart') AS c, max(rn) FILTER (WHERE t = 'purchase') AS b FROM r GROUP BY 1),
a AS (SELECT v.session_id, v.user_id, v.c, r.created_at AS abandoned_at FROM v JOIN r ON r.session_id = v.session_id AND r.rn = v.c WHERE b IS NULL OR b < c)
SELECT session_id, user_id, abandoned_at,
       (SELECT arg_max(p, rn) FROM r WHERE r.session_id = a.session_id AND rn < a.c AND p IS NOT NULL) AS product_id,
       (SELECT arg_min(order_id, (created_at, order_id)) FROM customer_orders o WHERE o.user_id = a.user_id AND o.created_at > a.abandoned_at
        AND o.created_at <= a.abandoned_at + INTERVAL 30 DAY) AS order_id
FROM a
"""

# Reference SQL (DuckDB): ranks every order and purchase of a user that lie within an hour.
MATCH_PURCHASES_TO_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT id, session_id, user_id, created_at FROM web_events WHERE lower(trim(event_type)) = 'purchase'),
c AS (SELECT o.order_id, p.id AS event_id, p.session_id, (epoch_us(o.created_at) - epoch_us(p.created_at)) / 1e6 AS seconds,
             row_number() OVER (PARTITION BY o.order_id ORDER BY abs(epoch_us(o.created_at) - epoch_us(p.created_at)), p.created_at, p.id) AS a,
             row_number() OVER (PARTITION BY p.id ORDER BY abs(epoch_us(o.created_at) - epoch_us(p.created_at)), o.created_at, o.order_id) AS b
      FROM customer_orders o JOIN p ON p.user_id = o.user_id AND abs(epoch_us(o.created_at) - epoch_us(p.created_at)) <= 3600000000),
m AS (SELECT * FROM c WHERE a = 1 AND b = 1)
SELECT order_id, event_id, 'matched' AS outcome, session_id, seconds FROM m
UNION ALL SELECT order_id, NULL, 'order_only', NULL, NULL FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM m)
UNION ALL SELECT NULL, id, 'purchase_only', session_id, NULL FROM p WHERE id NOT IN (SELECT event_id FROM m)
"""
