"""The command-line runner lists jobs and writes a job's result."""

import os

from shoplake.__main__ import job_names, main


def test_cli_runs_a_job(spark, sf001, scratch):
    assert "top_pages" in job_names() and len(job_names()) >= 90
    out = os.path.join(scratch, "top")
    assert main(["top_pages", sf001, out, "--param", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3
