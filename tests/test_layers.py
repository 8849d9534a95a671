"""Layers: creation, strict group loads from CSV, and appends that add everything or nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake import model
from shoplake.sources import csv_files, table_set, tables


def small_tables(spark):
    centres = spark.createDataFrame([(1, "North", 1.0, 2.0)], model.schema("distribution_centers"))
    products = spark.createDataFrame([(10, None, "Tops", "Tee", "B", None, "Women", "S1", 1)], model.schema("products"))
    inv = spark.createDataFrame([(100, 10, dt.datetime(2024, 1, 1)) + (None,) * 9], model.schema("inventory_items"))
    return {"distribution_centers": centres, "products": products, "inventory_items": inv}


def write_files(frames, folder):
    for name, df in frames.items():
        csv_files.write_csv(df, os.path.join(folder, f"{name}.csv"))


def sizes(layer):
    return {t: layer.read(t).count() for t in layer.tables()}


def test_create_layer_is_idempotent(spark, scratch):
    layer = tables.create_layer(spark, scratch)
    assert layer.tables() == sorted([*model.LOAD_ORDER, "load_progress"]) == tables.create_layer(spark, scratch).tables()
    assert layer.read("order_items").columns == model.columns("order_items")
    assert len(os.listdir(f"{scratch}/data")) == 1


def test_load_master_group_from_csv(spark, scratch):
    csv_dir = os.path.join(scratch, "csv")
    frames = small_tables(spark)
    write_files(frames, csv_dir)
    layer = tables.create_layer(spark, os.path.join(scratch, "raw"))
    report = {r["table_name"]: r for r in tables.load_table_group(layer, csv_dir, "master").collect()}
    assert {t: (r["rows_read"], r["bad_rows"], r["loaded"]) for t, r in report.items()} == {t: (1, 0, True) for t in frames}
    assert all(layer.read(t).collect() == df.collect() for t, df in frames.items())
    again = tables.load_table_group(layer, csv_dir, "master").collect()  # every key is there already
    assert all(r["bad_rows"] == 1 and not r["loaded"] for r in again) and sizes(layer)["products"] == 1
    with pytest.raises(FileNotFoundError):
        tables.load_table_group(layer, csv_dir, "transaction")
    with pytest.raises(ValueError):
        tables.load_table_group(layer, csv_dir, ["nope"])


@pytest.mark.parametrize("line,bad", [("11,1.0,Tops,Tee,B,2.0,Men,S2,1", 0), ("11,x,Tops,Tee,B,2.0,Men,S2,1", 1), ("11,1.0,Tops", 1), ("11,1.0,Tops,Tee,B,2.0,Men,S2,7", 1),
                                      ("10,1.0,Tops,Tee,B,2.0,Men,S2,1", 2), ("11,1.0,Tops,Tee,B,2.0,Men," + "S" * 101 + ",1", 1), (",1.0,Tops,Tee,B,2.0,Men,S2,1", 1)])
def test_one_bad_line_keeps_the_whole_group_out(spark, scratch, line, bad):
    csv_dir = os.path.join(scratch, "csv")
    write_files(small_tables(spark), csv_dir)
    with open(os.path.join(csv_dir, "products.csv", "part-more.txt"), "w") as f:
        f.write(",".join(model.columns("products")) + "\n" + line + "\n")
    layer = tables.create_layer(spark, os.path.join(scratch, "raw"))
    report = {r["table_name"]: r for r in tables.load_table_group(layer, csv_dir, "master").collect()}
    assert (report["products"]["rows_read"], report["products"]["bad_rows"]) == (2, bad)
    assert report["inventory_items"]["bad_rows"] == 0  # a faulty product still is a parent
    assert all(r["loaded"] == (not bad) for r in report.values())
    assert sizes(layer)["products"] == (0 if bad else 2) and sizes(layer)["inventory_items"] == (0 if bad else 1)


def test_append_binds_by_name_and_checks_keys_parents_and_lengths(spark, scratch):
    # made-up accounts and e-mail addresses for the test
    layer = tables.create_layer(spark, scratch)
    assert tables.append_users(layer, spark.createDataFrame([(2, "b@x.com"), (1, "a@x.com")], "id bigint, email string")) == 2
    stored = layer.read("site_users")
    assert stored.columns == model.columns("site_users") and stored.filter("first_name IS NULL").count() == 2
    for row in [(1, "known id"), (3, "x" * 256)]:
        with pytest.raises(tables.ConstraintViolation):
            tables.append_users(layer, spark.createDataFrame([(4, "c"), row], "id bigint, email string"))
    assert layer.read("site_users").count() == 2  # nothing written on a violation
    assert tables.append_users(layer, spark.createDataFrame([], "id bigint")) == 0
    orders = spark.createDataFrame([(50, 1), (51, 9)], "order_id bigint, user_id bigint")
    with pytest.raises(tables.ConstraintViolation, match="missing_parents"):
        tables.append_orders(layer, orders)
    assert tables.append_orders(layer, orders.filter(F.col("order_id") == 50)) == 1


def test_a_page_of_users_is_appended_whole_or_not_at_all(spark, scratch):
    layer = tables.create_layer(spark, scratch)
    users = spark.createDataFrame([(1, "F"), (2, "M")], "id bigint, gender string")
    orders = spark.createDataFrame([(50, 1), (51, 2)], "order_id bigint, user_id bigint")
    items = spark.createDataFrame([(7, 50, 1), (8, 51, 2)], "id bigint, order_id bigint, user_id bigint")
    events = spark.createDataFrame([(9, 1, "home"), (10, None, "home")], "id bigint, user_id bigint, event_type string")
    faulty = events.union(events.filter("id = 9")).union(spark.createDataFrame([(11, 3, "e" * 101)], events.schema))
    before = sizes(layer)
    report = {r["table_name"]: tuple(r)[1:] for r in tables.append_user_page(layer, users, orders, items, faulty).collect()}
    assert report["web_events"] == (4, 2, 1, 1, False) and report["site_users"] == (2, 0, 0, 0, False) and sizes(layer) == before
    report = tables.append_user_page(layer, users, orders, items, events).collect()
    assert all(r["appended"] for r in report)
    assert sizes(layer) == before | {"site_users": 2, "customer_orders": 2, "order_items": 2, "web_events": 2}


def test_of_two_writers_one_publishes(spark, scratch):
    held = table_set.TableSet(spark, scratch)
    first, second = held.prepare(), held.prepare()
    first.write("a", spark.range(3))
    second.write("a", spark.range(5))
    assert held.tables() == []  # not visible yet
    first.publish()
    with pytest.raises(table_set.ChangedMeanwhile):
        second.publish()
    assert held.read("a").count() == 3
    other = held.prepare()
    other.write("b", spark.range(2))
    other.publish(replace=True)
    assert held.tables() == ["b"]
