"""Streams equal their batch definitions, and a restart from the checkpoint neither loses nor repeats."""

import os

from pyspark.sql import functions as F

from shoplake import model
from shoplake.streaming import clickstream, signups

from .helpers import row_set


def split_into_files(spark, df, folder, parts, column):
    """Write ``df`` as several files (by ranges of ``column``) that arrive one after another."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > lo)
        if hi is not None:
            cond = cond & (F.col(column) <= hi)
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_traffic_counts_match_batch_counts(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    stream = clickstream.event_stream(spark, sf001, file_glob="web_events.parquet")
    clickstream.run_until_done(clickstream.start_traffic_counts(stream, scratch))
    got = clickstream.read_traffic_counts(spark, scratch)
    e = events.filter("created_at IS NOT NULL").select(
        clickstream.ten_minute_start("created_at").alias("window_start"),
        F.lower(F.trim("event_type")).alias("event_type"), "id", "session_id", "user_id",
    )
    expected = e.groupBy("window_start", "event_type").agg(
        F.count_distinct("id").alias("events"), F.count_distinct("session_id").alias("visits"), F.count_distinct("user_id").alias("visitors")
    )
    assert row_set(got.collect()) == row_set(expected.collect())
    minutes = {r["window_start"].minute % 10 for r in got.select("window_start").distinct().collect()}
    assert minutes == {0}


def test_signup_stream_adds_each_new_id_once_across_restarts(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/user_signups.parquet")
    users = spark.read.parquet(f"{sf001}/site_users.parquet")
    landing = os.path.join(scratch, "landing")
    staging_dir = os.path.join(scratch, "staging")
    split_into_files(spark, lines.withColumn("_k", F.xxhash64("file_name")), staging_dir, 2, "_k")
    os.makedirs(landing)
    os.rename(os.path.join(staging_dir, "part0"), os.path.join(landing, "part0"))
    schema = model.SIGNUP_SCHEMA + ", _k BIGINT"
    out = os.path.join(scratch, "out")
    for step in range(2):
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing).drop("_k")
        q = signups.start_signup_stream(stream, users, out)
        clickstream.run_until_done([q])
        if step == 0:
            os.rename(os.path.join(staging_dir, "part1"), os.path.join(landing, "part1"))
    added = signups.added_users(spark, out)
    ids = [r["id"] for r in added.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert added.join(users, "id", "left_semi").count() == 0
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() > 0 and quarantined.filter(F.size("failed_columns") == 0).count() == 0


def test_signup_stream_equals_first_valid_line_per_new_id(spark, sf001, scratch):
    from shoplake.operators import staging

    lines = spark.read.parquet(f"{sf001}/user_signups.parquet")
    users = spark.read.parquet(f"{sf001}/site_users.parquet")
    stream = signups.signup_stream(spark, sf001, file_glob="user_signups.parquet")
    clickstream.run_until_done([signups.start_signup_stream(stream, users, scratch)])
    got = signups.added_users(spark, scratch).toPandas().sort_values("id").reset_index(drop=True)
    good, _ = staging.convert_user_lines(lines, lenient=False)
    pdf = good.toPandas().dropna(subset=["id"]).sort_values(["file_name", "line_number"])
    known = {r["id"] for r in users.select("id").collect()}
    first = pdf.drop_duplicates("id", keep="first")
    first = first[~first["id"].isin(known)].drop(columns=["file_name", "line_number"]).sort_values("id").reset_index(drop=True)
    assert list(got["id"]) == list(first["id"])
    assert got.astype(str).equals(first[got.columns].astype(str))


def test_a_batch_that_adds_nobody_does_not_stop_the_next(spark, scratch):
    # made-up accounts
    def line(number, user):
        return ("users_20240101_0000_001.csv", number, str(user), *["x"] * 3, "30", *["x"] * 6, "1.0", "2.0", "Email", "2024-01-01")

    known = spark.createDataFrame([(1,)], "id bigint")
    for batch, user in enumerate([1, 1, 2]):
        signups.apply_signup_batch(spark.createDataFrame([line(2, user)], model.SIGNUP_SCHEMA), batch, known, scratch)
    assert [r.id for r in signups.added_users(spark, scratch).collect()] == [2]
