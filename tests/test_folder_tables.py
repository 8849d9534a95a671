"""Streams read a table the same way whether it is one file or a folder of part files."""

import os

import pytest

from shoplake import jobs


@pytest.mark.parametrize(("job", "table"), [(jobs.live_traffic_counts, "web_events"), (jobs.live_session_summary, "web_events"), (jobs.incremental_stream, "user_signups")])
def test_folder_of_part_files_streams_like_one_file(spark, data_root, scratch, job, table):
    source = os.path.join(data_root, "sf0.001")
    for name in {table, "site_users"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    whole, parts = job(spark, source), job(spark, scratch)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
