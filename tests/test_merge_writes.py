"""Merges write only what changes, and what they wrote gives the merged table."""

import datetime as dt
import os

import pytest

from shoplake import jobs

NOON = dt.datetime(2024, 5, 1, 12)


def test_lines_that_do_not_convert_are_kept(spark, sf001, scratch):
    path = os.path.join(scratch, "rejects")
    good = jobs.convert_user_types(spark, sf001, path)
    rejects = spark.read.parquet(path)
    assert {"file_name", "line_number"} <= set(rejects.columns) and rejects.count() > 0
    assert good.count() + rejects.count() == spark.read.parquet(f"{sf001}/user_signups.parquet").count()
    assert good.join(rejects, ["file_name", "line_number"]).count() == 0
