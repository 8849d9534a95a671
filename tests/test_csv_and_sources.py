"""CSV export read back by the strict loader, landing checks and the all-or-nothing raw load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake import model
from shoplake.model import Tables
from shoplake.sources import csv_files, landing, raw_load


def test_export_round_trip_keeps_every_value(spark, scratch):
    rows = [
        (1, 5, 'say "hi"', "a,b", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None, None, None, 2),
        (2, None, "", " padded ", None, None, None, None, None),
        (3, 7, "line\nbreak", "back\\slash", dt.datetime(2020, 2, 29), None, None, None, 0),
    ]
    df = spark.createDataFrame(rows, model.schema("customer_orders"))
    path = os.path.join(scratch, "orders_csv")
    csv_files.write_csv(df, path)
    back = csv_files.load_csv_table(spark, path, "customer_orders")
    assert sorted(back.collect()) == sorted(df.collect())


def test_only_fields_that_need_it_are_quoted(spark, scratch):
    rows = [(1, " padded"), (2, "tab\t"), (3, "plain words"), (4, ""), (5, None), (6, 'a"b'), (7, "x,y")]
    csv_files.write_csv(spark.createDataFrame(rows, "id int, name string").coalesce(1), os.path.join(scratch, "names"))
    (part,) = [f for f in os.listdir(os.path.join(scratch, "names")) if f.startswith("part")]
    with open(os.path.join(scratch, "names", part)) as f:
        assert f.read().splitlines() == ["id,name", '1," padded"', '2,"tab\t"', "3,plain words", '4,""', "5,", '6,"a""b"', '7,"x,y"']


def test_export_round_trip_on_real_orders(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/customer_orders.parquet")
    path = os.path.join(scratch, "orders")
    csv_files.write_csv(orders, path)
    back = csv_files.load_csv_table(spark, path, "customer_orders")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_strict_loader_rejects_bad_fields(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("order_id,user_id,status,gender,created_at,returned_at,shipped_at,delivered_at,num_of_item\n")
        f.write("1,2,Complete,F,2022,,,,7.0\n")
    with pytest.raises(ValueError):
        csv_files.load_csv_table(spark, path, "customer_orders")


@pytest.mark.parametrize("line", ["1,A", "1,A,0.5,0.5,", "1,A,0.5,0.5,more", "1,A,0.5"])
def test_strict_loader_rejects_a_wrong_number_of_fields(spark, scratch, line):
    path = os.path.join(scratch, "centres.csv")
    with open(path, "w") as f:
        f.write("id,name,latitude,longitude\n2,B,1.5,2.5\n" + line + "\n")
    with pytest.raises(ValueError):
        csv_files.load_csv_table(spark, path, "distribution_centers")


def test_landing_reports_every_missing_table(spark, scratch):
    os.makedirs(os.path.join(scratch, "products"))
    spark.range(3).write.parquet(os.path.join(scratch, "products", "part"))
    spark.range(3).write.parquet(os.path.join(scratch, "distribution_centers.parquet"))
    open(os.path.join(scratch, "web_events.parquet"), "w").close()  # an empty file does not count
    spark.range(3).write.csv(os.path.join(scratch, "site_users"))  # nor do files of another kind
    report = {r["table_name"]: (r["files"], r["present"]) for r in landing.source_inventory(spark, scratch).collect()}
    assert report["products"][1] and report["distribution_centers"][1]
    assert report["web_events"] == (0, False)
    with pytest.raises(landing.MissingSourcesError) as err:
        landing.verify_sources(spark, scratch)
    for t in ["web_events", "site_users", "customer_orders", "order_items", "inventory_items"]:
        assert t in str(err.value)


def test_raw_load_writes_nothing_when_a_table_is_dirty(spark, sf001, scratch):
    t = Tables(spark, sf001)
    tables = {n: t[n] for n in model.LOAD_ORDER}
    target = os.path.join(scratch, "raw")
    report = raw_load.bootstrap_raw_load(spark, tables, target).collect()
    assert not any(r["loaded"] for r in report)
    assert not os.path.exists(target) or not os.listdir(target)


def test_raw_load_writes_all_clean_tables_and_refuses_a_second_run(spark, sf001, scratch):
    from shoplake.operators.constraints import bad_row_flags
    from shoplake.session import checkpointed

    t = Tables(spark, sf001)
    tables = {n: t[n] for n in model.LOAD_ORDER}
    # keep only rows that pass, repeatedly, until every table is clean
    for _ in range(4):
        tables = {n: checkpointed(bad_row_flags(n, tables).filter("NOT _bad").drop("_bad")) for n in model.LOAD_ORDER}
    target = os.path.join(scratch, "raw")
    os.mkdir(target)  # an empty folder is an empty layer
    report = raw_load.bootstrap_raw_load(spark, tables, target).collect()
    assert all(r["loaded"] and r["bad_rows"] == 0 for r in report)
    for n in model.LOAD_ORDER:
        assert spark.read.parquet(os.path.join(target, n)).count() == tables[n].count()
    with pytest.raises(raw_load.RawLayerNotEmpty):
        raw_load.bootstrap_raw_load(spark, tables, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_mended_load_keeps_every_key_and_passes_all_checks(spark, data_root, scratch, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    tables = {n: t[n] for n in model.LOAD_ORDER}
    target = os.path.join(scratch, "raw")
    raw_load.repair_raw_load(spark, tables, target)
    mended = {n: spark.read.parquet(os.path.join(target, n)) for n in model.LOAD_ORDER}
    for r in raw_load.raw_load_report(mended).collect():
        assert r.bad_rows == 0 and r.rows_read == tables[r.table_name].select(model.KEYS[r.table_name]).distinct().count()
    assert all(mended[n].schema == tables[n].schema for n in model.LOAD_ORDER)
    with pytest.raises(raw_load.RawLayerNotEmpty):
        raw_load.repair_raw_load(spark, tables, target)
    keyless = tables["products"].withColumn("id", F.lit(None).cast("bigint"))
    with pytest.raises(ValueError, match="products"):
        raw_load.repair_raw_load(spark, {**tables, "products": keyless}, os.path.join(scratch, "other"))


def test_landing_that_is_empty_or_absent_reports_all_seven(spark, scratch):
    for folder in (scratch, os.path.join(scratch, "absent")):
        rows = landing.source_inventory(spark, folder).collect()
        assert len(rows) == 7 and not any(r["present"] for r in rows)
        with pytest.raises(landing.MissingSourcesError):
            landing.verify_sources(spark, folder)


def test_tables_read_from_plain_folders(spark, sf001, scratch):
    from shoplake.model import read_table

    spark.read.parquet(f"{sf001}/products.parquet").write.parquet(os.path.join(scratch, "products"))
    assert read_table(spark, scratch, "products").count() == spark.read.parquet(f"{sf001}/products.parquet").count()
