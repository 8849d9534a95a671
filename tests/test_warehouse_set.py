"""The warehouse published as one set, and distances to buyers."""

import math

from shoplake import jobs, model
from shoplake.plans import logistics, warehouse
from shoplake.sources.table_set import TableSet


def test_publishing_again_replaces_the_set(spark, sf001, scratch):
    first = sorted(jobs.publish_warehouse(spark, sf001, scratch).collect())
    sizes = {t: TableSet(spark, scratch).read(t).count() for t in TableSet(spark, scratch).tables()}
    assert len(sizes) == 7 and sizes["sales_fact"] == jobs.sales_fact(spark, sf001).count()
    assert sorted(jobs.publish_warehouse(spark, sf001, scratch).collect()) == first
    assert {t: TableSet(spark, scratch).read(t).count() for t in sizes} == sizes


def test_an_empty_shop_has_an_empty_warehouse(spark, scratch):
    raw = {t: spark.createDataFrame([], model.schema(t)) for t in model.LOAD_ORDER}
    report = warehouse.publish_warehouse(raw, TableSet(spark, scratch)).collect()
    assert len(report) == 10 and all(r["fact_rows"] == r["null_keys"] == r["unmatched_keys"] == 0 for r in report)
    assert TableSet(spark, scratch).read("event_fact").count() == 0


def test_distances_on_a_sphere(spark):
    centres = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "B", 0.0, 90.0), (3, "C", None, 0.0)], model.schema("distribution_centers"))
    users = spark.createDataFrame([(5, 0.0, 80.0), (6, 0.0, 0.0), (7, float("nan"), 0.0), (8, 91.0, 0.0)], "id bigint, latitude double, longitude double")
    stock = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "id bigint, product_distribution_center_id bigint")
    items = spark.createDataFrame([(5, 10), (5, 10), (6, 10), (5, 11), (7, 10), (8, 10), (6, 12), (None, 10), (5, None)], "user_id bigint, inventory_item_id bigint")
    degree = math.pi * 6371 / 180
    got = {r[0]: tuple(r)[1:] for r in logistics.shipping_distances(items, stock, users, centres).collect()}
    assert set(got) == {1, 2}
    for centre, want in {1: (3, 160 * degree / 3, 20 * degree / 3, 1), 2: (1, 10 * degree, 10 * degree, 1)}.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[centre], want, strict=True))
