"""What checks, loads and reports send between tasks: keys and counts, not whole rows, and no value in one place."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake import model
from shoplake.model import Tables
from shoplake.operators.constraints import bad_row_flags, mended_rows
from shoplake.plans import incremental, reconcile

from .helpers import plan_nodes


@pytest.fixture
def tables(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    return {name: t[name] for name in model.LOAD_ORDER}


@pytest.fixture
def dealt(spark):
    """Joins that shuffle both sides, into as many partitions as set."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_counting_bad_rows_moves_no_text(tables):
    counted = bad_row_flags("web_events", tables).agg(F.count_if("_bad"))
    joins = plan_nodes(counted, "Join")
    assert joins and not any("ip_address" in columns or "uri" in columns for _, columns in joins)


def test_rows_without_a_parent_reference_are_spread(spark, tables, dealt):
    guests = tables["web_events"].withColumn("user_id", F.when(F.col("id") < 0, F.col("user_id")))
    mended = mended_rows("web_events", tables | {"web_events": guests})
    per_task = mended.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(per_task) < sum(per_task) / 2
    assert sum(per_task) == guests.select("id").distinct().count()


def test_reconciliation_moves_keys_and_hashes_and_tells_columns_apart(spark, tables, scratch):
    incremental.run_to_end(spark, tables, scratch, "p")
    layer = incremental.OperationalLayer(spark, scratch)
    account = reconcile._table_account(tables["site_users"], layer, "site_users")
    groups = plan_nodes(account, "Aggregate")
    assert groups and not any("street_address" in text for text, _ in groups)
    two = spark.createDataFrame([("Oslo", None), (None, "Oslo")], "city string, state string")
    assert two.select(F.xxhash64(*reconcile.row_values(["city", "state"]))).distinct().count() == 2
