"""Physical plans: no cartesian products or row-at-a-time Python, filters reach the scan, columns are pruned."""

import pytest

from shoplake import jobs

ANALYTICS = [
    "acquisition_by_source", "customers_by_geography", "revenue_by_demographic", "repeat_buyers", "customer_churn",
    "customer_lifetime_value", "revenue_contribution", "order_summary", "return_rates", "inventory_availability",
    "dead_stock", "selling_duration", "distribution_center_performance", "shipping_delivery_duration",
    "customers_by_warehouse", "visit_frequency", "browser_usage", "top_pages", "pre_purchase_paths",
    "sessions_before_first_purchase", "traffic_source_effectiveness", "conversion_funnel", "visitor_geography",
    "common_journeys", "check_foreign_keys", "orphan_records", "invalid_values", "customer_features", "daily_metrics",
    "items_for_orders", "events_for_users",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_cartesian_or_python_rows(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_cutoff_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.inventory_until(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), LessThanOrEqual(created_at" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.browser_usage(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "uri" not in scan and "ip_address" not in scan


def test_per_visit_heads_use_a_group_limit(spark, sf001):
    plan = plan_text(jobs.common_journeys(spark, sf001))
    assert "WindowGroupLimit" in plan
