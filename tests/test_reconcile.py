"""Accounting for raw rows after a replay: page size has no influence, and altered rows are found."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake import jobs, model
from shoplake.model import Tables
from shoplake.plans import incremental, reconcile


def test_counts_add_up_and_do_not_depend_on_the_page_size(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    once, often = jobs.reconcile_layers(spark, folder), jobs.reconcile_layers(spark, folder, batch_size=40)
    assert sorted(once.collect()) == sorted(often.collect())
    assert once.filter("raw_rows != not_taken + quarantined + loaded").count() == 0


def test_a_row_changed_on_the_way_is_an_error(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    raw = {name: t[name] for name in model.LOAD_ORDER}
    incremental.run_to_end(spark, raw, scratch, "p")
    layer = incremental.OperationalLayer(spark, scratch)
    assert reconcile.reconcile_layers(raw, layer).count() == 7
    one = raw["site_users"].agg(F.min("id")).first()[0]
    moved = raw["site_users"].withColumn("city", F.when(F.col("id") == one, "Elsewhere").otherwise(F.col("city")))
    with pytest.raises(ValueError, match="'site_users': 1"):
        reconcile.reconcile_layers(raw | {"site_users": moved}, layer)


def test_only_an_empty_layer_is_loaded(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.reconcile_layers(spark, folder, target_dir=scratch)
    with pytest.raises(ValueError, match="from empty"):
        jobs.reconcile_layers(spark, folder, target_dir=scratch)
