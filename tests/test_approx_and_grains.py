"""Approximate answers stay within their stated error; period grains match DuckDB's calendar."""

import math

import duckdb
import pytest

from shoplake import jobs
from shoplake.plans import customers, sales

from .helpers import row_set


def test_approx_daily_visitors_within_ten_percent(spark, sf001):
    got = {r["date"]: r for r in jobs.approx_daily_visitors(spark, sf001).collect()}
    exact = duckdb.sql(
        f"SELECT CAST(created_at AS DATE) AS d, count(DISTINCT user_id) AS u, count(DISTINCT session_id) AS s "
        f"FROM read_parquet('{sf001}/web_events.parquet') WHERE created_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, u, s in exact:
        for est, true in ((got[d]["approx_visitors"], u), (got[d]["approx_visits"], s)):
            assert abs(est - true) <= 0.1 * true + 1e-9
            if true < 5:
                assert round(est) == true


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r["distribution_center_id"]: r for r in jobs.approx_fulfillment_percentiles(spark, sf001).collect()}
    vals = duckdb.sql(
        f"SELECT v.product_distribution_center_id AS c, (epoch_us(i.delivered_at) - epoch_us(i.created_at)) / 3600000000.0 AS h "
        f"FROM read_parquet('{sf001}/order_items.parquet') i LEFT JOIN read_parquet('{sf001}/inventory_items.parquet') v "
        f"ON i.inventory_item_id = v.id WHERE i.created_at IS NOT NULL AND i.delivered_at IS NOT NULL"
    ).fetchall()
    groups = {}
    for c, h in vals:
        groups.setdefault(c, []).append(h)
    assert set(got) == set(groups)
    for c, hs in groups.items():
        hs.sort()
        n = len(hs)
        assert got[c]["lines"] == n
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            target = math.ceil(p * n)
            positions = [i + 1 for i, h in enumerate(hs) if h == got[c][col]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


GRAIN_SQL = {
    "week": "CAST(date_trunc('week', {c}) AS DATE)",
    "day": "CAST({c} AS DATE)",
    "year": "CAST(date_trunc('year', {c}) AS DATE)",
}


@pytest.mark.parametrize("grain", ["day", "week"])
def test_acquisition_trend_grains(spark, sf001, grain):
    users = spark.read.parquet(f"{sf001}/site_users.parquet")
    got = row_set(customers.acquisition_trend(users, grain).collect())
    step = "INTERVAL 7 DAY" if grain == "week" else "INTERVAL 1 DAY"
    p = GRAIN_SQL[grain].format(c="created_at")
    sql = f"""
    WITH c AS (SELECT {p} AS p, count(*) AS n FROM read_parquet('{sf001}/site_users.parquet') WHERE created_at IS NOT NULL GROUP BY 1),
    s AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM c), (SELECT max(p) FROM c), {step})) AS DATE) AS p),
    f AS (SELECT s.p, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON s.p = c.p)
    SELECT p, n, sum(n) OVER (ORDER BY p), n - lag(n) OVER (ORDER BY p) FROM f"""
    assert got == row_set(duckdb.sql(sql).fetchall())


@pytest.mark.parametrize("grain", ["week", "year"])
def test_revenue_by_period_grains(spark, sf001, grain):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    got = row_set(sales.revenue_by_period(items, grain).collect())
    step = {"week": "INTERVAL 7 DAY", "year": "INTERVAL 1 YEAR"}[grain]
    p = GRAIN_SQL[grain].format(c="created_at")
    sql = f"""
    WITH c AS (SELECT {p} AS p, sum(sale_price) AS r, count(*) AS n FROM read_parquet('{sf001}/order_items.parquet')
               WHERE created_at IS NOT NULL GROUP BY 1),
    s AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM c), (SELECT max(p) FROM c), {step})) AS DATE) AS p),
    f AS (SELECT s.p, coalesce(c.r, 0) AS r, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON s.p = c.p)
    SELECT p, r, n, CAST(r AS DOUBLE) / nullif(CAST(lag(r) OVER (ORDER BY p) AS DOUBLE), 0) - 1 FROM f"""
    assert got == row_set(duckdb.sql(sql).fetchall())
