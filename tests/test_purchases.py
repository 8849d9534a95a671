"""Carts, purchases and orders on small tables, with expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ranking import with_neighbours
from shoplake.plans import purchases

EVENTS = "id long, session_id string, user_id long, sequence_number int, created_at timestamp_ntz, uri string, event_type string"
ORDERS = "order_id long, user_id long, created_at timestamp_ntz"


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """With small partitions left apart, tables of a few rows spread over several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def minute(n):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=n)


def test_neighbours_reach_over_ranges(spark, ranges):
    held = {3, 4, 90, 150}
    rows = [(i, i if i in held else None) for i in range(200)]
    got = with_neighbours(spark.createDataFrame(rows, "k int, v int").repartition(7), [F.col("k")], "v").collect()
    assert {r.k: (r.before, r.after) for r in got} == {
        k: (max((h for h in held if h < k), default=None), min((h for h in held if h > k), default=None)) for k in range(200)
    }


def test_purchases_and_orders_pair_up_when_each_is_the_nearest(spark, ranges):
    bought = [(1, 5, 10), (2, 5, 20), (3, 5, 200), (4, None, 10), (5, 6, 10), (6, 6, 10), (7, 7, None)]
    events = [(i, f"s{i}", u, 1, m and minute(m), "/purchase", " PURCHASE") for i, u, m in bought]
    orders = [(1, 5, minute(15)), (2, 5, minute(21)), (3, 5, minute(261)), (4, 6, minute(10)), (5, 6, minute(10)), (6, None, minute(10)), (7, 7, None)]
    got = purchases.match_purchases_to_orders(spark.createDataFrame([*events, events[0]], EVENTS), spark.createDataFrame(orders, ORDERS)).collect()
    assert {(r.order_id, r.event_id): r.seconds for r in got if r.outcome == "matched"} == {(1, 1): 300, (2, 2): 60, (4, 5): 0}
    assert sorted(r.order_id for r in got if r.outcome == "order_only") == [3, 5, 6, 7]
    assert sorted((r.event_id, r.session_id) for r in got if r.outcome == "purchase_only") == [(3, "s3"), (4, "s4"), (6, "s6"), (7, "s7")]


def test_carts_left_behind(spark, ranges):
    steps = {
        "left": (5, ["/product/7?ref=a", "/product/8x", "/cart"]), "bought": (5, ["/cart", "/purchase"]), "again": (5, ["/product/9", "/cart", "/purchase", "/cart", "/product/3"]),
        "guest": (None, ["/cart"]), "looked": (6, ["/product/1"]), None: (6, ["/cart"]), "late": (6, ["/product/99999999999999999999", "/cart"]),
    }
    events = []
    for s, (user, uris) in steps.items():
        events += [(len(events) + i, s, user, i, minute(i), uri, uri.split("/")[1]) for i, uri in enumerate(uris)]
    orders = [(1, 5, minute(2)), (2, 5, minute(3)), (3, 5, minute(4)), (4, 6, minute(30 * 1440 + 2)), (5, None, minute(5))]
    got = purchases.abandoned_carts(spark.createDataFrame(events, EVENTS), spark.createDataFrame(orders, ORDERS)).collect()
    assert {r.session_id: tuple(r)[1:] for r in got} == {
        "left": (5, minute(2), 7, 2), "again": (5, minute(3), 9, 3), "guest": (None, minute(0), None, None), "late": (6, minute(1), None, None),
    }
    nothing = purchases.abandoned_carts(spark.createDataFrame([], EVENTS), spark.createDataFrame(orders, ORDERS))
    assert nothing.count() == 0
