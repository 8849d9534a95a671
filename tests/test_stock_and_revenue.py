"""Stock and revenue reports on small tables, with expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from shoplake import model
from shoplake.plans import attribution, inventory, logistics


def day(n, hour=0):
    return dt.datetime(2024, 3, n, hour)


def test_stock_ledger_counts_empty_days(spark):
    rows = [(1, 7, day(1), day(4)), (2, 7, day(1), None), (3, 7, day(6), day(2)), (4, 8, day(2), day(2)), (5, 8, None, day(9)), (6, None, day(8), None)]
    rows = [(i, p, a, b, 1 if p else None) for i, p, a, b in rows]
    units = spark.createDataFrame(rows, "id long, product_id long, created_at timestamp_ntz, sold_at timestamp_ntz, product_distribution_center_id long")
    got = {(r.product_id, r.date.day): tuple(r)[3:] for r in inventory.stock_ledger(units).collect()}
    assert got == {
        (7, 1): (2, 0, 2, 0), (7, 2): (0, 1, 1, 0), (7, 4): (0, 1, 0, 2), (7, 6): (1, 0, 1, 0),
        (8, 2): (1, 1, 0, 6), (None, 8): (1, 0, 1, 0),
    }
    assert inventory.stock_ledger(units.limit(0)).count() == 0


def test_revenue_goes_to_the_visits_before_an_order(spark):
    orders = [(1, 5, day(3, 9)), (2, 5, day(5)), (3, 6, day(1)), (4, None, day(2)), (5, 5, None)]
    items = [(1, "10.00"), (1, "20.00"), (2, "9.00"), (3, "4.00"), (4, "1.00"), (5, "2.00"), (2, None)]
    visits = [("a", 5, day(1), "Search"), ("b", 5, day(3, 9), "Email"), ("c", 5, day(4), None), ("d", 5, day(6), "Display"), ("e", 6, day(2), "Email"), (None, 6, day(1), "Email")]
    events = [(i, u, 1, s, t, src) for i, (s, u, t, src) in enumerate(visits)] + [(50, None, 2, "a", day(2), "Facebook")]
    got = attribution.revenue_attribution(
        spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp_ntz"),
        spark.createDataFrame([(o, p and Decimal(p)) for o, p in items], "order_id long, sale_price decimal(10,2)"),
        spark.createDataFrame(events, "id long, user_id long, sequence_number int, session_id string, created_at timestamp_ntz, traffic_source string"),
    )
    assert {(r[0], r[1]): tuple(float(x) for x in r[2:]) for r in got.collect()} == {
        (True, "Search"): (39, 0, 18), (True, "Email"): (0, 30, 18), (True, None): (0, 9, 3), (False, None): (7, 7, 7),
    }


def test_every_order_stage_has_a_row(spark):
    orders = spark.createDataFrame([(1, 2, "Shipped", "F", day(1), None, day(2), None, 1)], model.schema("customer_orders"))
    got = {r.stage: (r.orders, r.mean_hours, r.is_bottleneck) for r in logistics.fulfillment_stage_times(orders).collect()}
    assert got == {"ship": (1, 24.0, True), "deliver": (0, None, False), "return": (0, None, False), "end_to_end": (0, None, False)}
