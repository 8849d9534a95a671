"""The page-by-page replay: final tables independent of page size, retries and resumes harmless."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake import model
from shoplake.model import Tables
from shoplake.plans import incremental


@pytest.fixture(scope="module")
def raw(spark, sf001):
    t = Tables(spark, sf001)
    return {n: t[n] for n in model.LOAD_ORDER}


def final_tables(spark, target):
    layer = incremental.OperationalLayer(spark, target)
    out = {}
    for t in ["site_users", "customer_orders", "order_items", "web_events", "products", "distribution_centers"]:
        out[t] = sorted(layer.read(t, model.SCHEMAS[t]).collect())
    out["inventory_items"] = sorted(layer.inventory().collect())
    return out


def test_final_tables_do_not_depend_on_page_size(spark, raw, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    pa = incremental.run_to_end(spark, raw, a, "p", 400).first()
    pb = incremental.run_to_end(spark, raw, b, "p", 5000).first()
    c = os.path.join(scratch, "c")
    assert incremental.run_to_end(spark, raw, c, "p", 400, pages_at_once=1).first() == pa  # page by page, and all pages as one
    assert final_tables(spark, c) == final_tables(spark, a)
    assert pa["last_user_offset"] == pb["last_user_offset"] == raw["site_users"].count()
    assert pa["last_batch_number"] == 3 and pb["last_batch_number"] == 1
    assert final_tables(spark, a) == final_tables(spark, b)
    assert incremental.run_to_end(spark, raw, a, "p", 400).first() == pa  # the empty page changes nothing


def test_replay_moves_users_with_their_rows(spark, raw, scratch):
    target = os.path.join(scratch, "t")
    incremental.run_to_end(spark, raw, target, "p", 5000)
    layer = incremental.OperationalLayer(spark, target)
    users = layer.read("site_users", model.SCHEMAS["site_users"])
    assert users.count() == raw["site_users"].count()
    orders = layer.read("customer_orders", model.SCHEMAS["customer_orders"])
    assert orders.count() == raw["customer_orders"].filter(F.col("user_id").isin([r[0] for r in users.select("id").collect()])).count()
    inv = layer.inventory()
    lines = layer.read("order_items", model.SCHEMAS["order_items"])
    assert lines.join(inv, lines["inventory_item_id"] == inv["id"], "left_anti").filter("inventory_item_id IS NOT NULL").count() == 0
    sold = inv.filter("sold_at IS NOT NULL").count()
    assert 0 < sold <= lines.select("inventory_item_id").distinct().count()


def test_raw_tables_are_read_as_often_for_many_pages_as_for_one(spark, raw, scratch, monkeypatch):
    moved = []
    apply = incremental.apply_page
    monkeypatch.setattr(incremental, "apply_page", lambda layer, raw, users, *args, **more: (moved.append(users.count()), apply(layer, raw, users, *args, **more)))
    assert incremental.run_to_end(spark, raw, scratch, "p", 100).first()["last_batch_number"] == 10
    assert moved == [raw["site_users"].count()]


def test_progress_steps(spark, scratch):
    p = incremental.LoadProgress(spark, scratch)
    assert p.get("x") == {"last_user_offset": 0, "last_batch_number": 0, "last_batch_user_min_created_at": None,
                          "last_batch_user_max_created_at": None, "last_run_at": None, "after": None}
    p.update("x", 5, 1, None, None)
    assert p.get("x")["last_user_offset"] == 0  # unknown name: no row appears
    p.initialize("x")
    p.update("x", 5, 1, None, None)
    assert p.get("x")["last_user_offset"] == 5
    p.reset("x")
    assert p.get("x")["last_batch_number"] == 0


def test_a_target_belongs_to_one_pipeline(spark, scratch):
    progress = incremental.LoadProgress(spark, scratch)
    progress.initialize("nightly")
    progress.initialize("nightly")
    with pytest.raises(ValueError):
        progress.initialize("hourly")


def test_replaying_after_a_reset_keeps_the_tables(spark, raw, scratch):
    incremental.run_to_end(spark, raw, scratch, "p", 700)
    before = final_tables(spark, scratch)
    incremental.LoadProgress(spark, scratch).reset("p")
    again = incremental.run_to_end(spark, raw, scratch, "p", 5000).first()
    assert again["last_batch_number"] == 1 and again["last_user_offset"] == raw["site_users"].count()
    assert final_tables(spark, scratch) == before
