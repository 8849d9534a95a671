"""Live clickstream views with Structured Streaming.

Both views read the events folder as a file stream, drop re-sent copies by
event id in the streaming state store, aggregate with no watermark (late
rows update their own window or visit whenever they arrive; nothing is
dropped), and write the complete result table after every micro-batch. The
checkpoint folder records source offsets and state, so a stopped query
resumes without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import model
from ..functions.text import normalized_type

WINDOW_MICROS = 10 * 60 * 1_000_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 recursive: bool = False) -> DataFrame:
    """web_events files arriving in ``folder`` (and its sub-folders when ``recursive``) as a stream."""
    reader = spark.readStream.schema(model.schema("web_events")).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ten_minute_start(ts: str) -> Column:
    """Start of the tumbling ten-minute window (minutes 0, 10, ..., 50) holding a zone-free time."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")
    start = F.floor(micros / WINDOW_MICROS) * WINDOW_MICROS
    return F.timestamp_add("MICROSECOND", start, F.expr(_EPOCH))


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(df: DataFrame, result_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_traffic_counts(events: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Three streaming aggregates (distinct events, visits and visitors per window and type).

    Each distinct count is a de-duplication on its own key followed by a
    count, which Structured Streaming keeps incrementally in its state store.
    """
    trigger = trigger or {"availableNow": True}
    e = events.filter(F.col("created_at").isNotNull()).select(
        ten_minute_start("created_at").alias("window_start"),
        normalized_type("event_type").alias("event_type"),
        "id",
        "session_id",
        "user_id",
    )
    keys = ["window_start", "event_type"]
    parts = {
        "events": e.dropDuplicates(["id"]),
        "visits": e.filter(F.col("session_id").isNotNull()).dropDuplicates(keys + ["session_id"]),
        "visitors": e.filter(F.col("user_id").isNotNull()).dropDuplicates(keys + ["user_id"]),
    }
    queries = []
    for name, df in parts.items():
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        queries.append(_start(counted, f"{out_dir}/{name}", f"{out_dir}/_checkpoints/{name}", trigger))
    return queries


def read_traffic_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: one row per window and event type having events."""
    keys = ["window_start", "event_type"]
    ev = spark.read.parquet(f"{out_dir}/events")
    vi = spark.read.parquet(f"{out_dir}/visits")
    vs = spark.read.parquet(f"{out_dir}/visitors")
    j = ev.join(vi, [ev[k].eqNullSafe(vi[k]) for k in keys], "left").select(ev["*"], vi["visits"])
    j = j.join(vs, [j[k].eqNullSafe(vs[k]) for k in keys], "left").select(j["*"], vs["visitors"])
    return j.select(
        *keys, "events", F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("visitors", F.lit(0)).alias("visitors")
    )


def session_summaries(events: DataFrame) -> DataFrame:
    """Per visit: least user id, first and last time, distinct events, entry source and conversion."""
    unique = events.dropDuplicates(["id"])
    return unique.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        F.min_by("traffic_source", F.struct(F.col("sequence_number").isNull(), F.coalesce("sequence_number", F.lit(0)), "id")).alias("entry_source"),
        F.coalesce(F.bool_or(normalized_type("event_type") == "purchase"), F.lit(False)).alias("converted"),
    )


def start_session_summary(events: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(session_summaries(events), f"{out_dir}/sessions", f"{out_dir}/_checkpoints/sessions", trigger or {"availableNow": True})


def read_session_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/sessions")


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


LIVE_TRAFFIC_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start, lower(trim(event_type)) AS event_type,
       count(DISTINCT id) AS events, count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors
FROM web_events WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

LIVE_SESSION_SUMMARY_SQL = """
WITH f AS (SELECT session_id, traffic_source AS entry_source FROM
           (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number NULLS LAST, id) AS rn FROM web_events)
           WHERE rn = 1)
SELECT w.session_id, min(user_id) AS user_id, min(created_at) AS first_event_at, max(created_at) AS last_event_at,
       count(DISTINCT id) AS events, any_value(f.entry_source) AS entry_source,
       coalesce(bool_or(lower(trim(event_type)) = 'purchase'), false) AS converted
FROM web_events w JOIN f ON w.session_id IS NOT DISTINCT FROM f.session_id GROUP BY w.session_id
"""
