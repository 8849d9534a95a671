"""Arriving new-user files streamed into the operational users table.

Each micro-batch converts its lines with the strict rules, sends invalid
lines to a quarantine table with their failing columns, keeps the first
valid line per id (by file name, then line number) and appends only ids not
yet in the target: the starting users plus everything added by earlier
batches. Late signups are appended like any other. Every write lands in the
partition ``batch_id=N``, overwritten on a retry, and reads of earlier
additions only see ``batch_id < N``, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import model
from ..functions import convert
from ..sources import storage

USER_COLUMNS = convert.USER_COLUMNS


def signup_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  recursive: bool = False) -> DataFrame:
    """New-user files arriving in ``folder`` (and its sub-folders when ``recursive``) as a stream."""
    reader = spark.readStream.schema(model.SIGNUP_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def added_users(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    path = f"{out_dir}/added_users"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], model.schema("site_users"))
    # a batch that adds nobody leaves no file to take the schema from
    df = spark.read.schema(f"{model.SCHEMAS['site_users']}, batch_id int").parquet(path)
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    return df.select(*USER_COLUMNS)


def apply_signup_batch(lines: DataFrame, batch_id: int, base_users: DataFrame, out_dir: str) -> None:
    spark = lines.sparkSession
    typed = convert.typed_users(lines, lenient=False, keep=("file_name", "line_number"))
    bad = typed.filter(F.size("failed_columns") > 0).select("file_name", "line_number", "failed_columns")
    good = typed.filter(F.size("failed_columns") == 0).filter(F.col("id").isNotNull())
    first = good.groupBy("id").agg(F.min_by(F.struct(*USER_COLUMNS), F.struct("file_name", "line_number")).alias("_u")).select("_u.*")
    known = base_users.select("id").unionByName(added_users(spark, out_dir, batch_id).select("id"))
    known = known.select(F.col("id").alias("_k"))
    new = first.join(known, first["id"] == known["_k"], "left_anti")
    _write_partition(bad, f"{out_dir}/quarantine", batch_id)
    _write_partition(new, f"{out_dir}/added_users", batch_id)


def start_signup_stream(lines: DataFrame, base_users: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``trigger`` defaults to one pass over the files present ({'availableNow': True}).

    For a standing job pass ``{'processingTime': '600 seconds'}``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_signup_batch(batch, batch_id, base_users, out_dir)

    return (
        lines.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/signups")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# Reference SQL (DuckDB): over the whole stream, the first valid line (file name, then line number) of each
# id not already among site_users.
INCREMENTAL_STREAM_SQL = (
    "WITH typed AS (SELECT file_name, line_number, " + ", ".join(convert.value_sql(c) for c in USER_COLUMNS)
    + " FROM user_signups WHERE NOT (" + " OR ".join(convert.failure_sql(c) for c in USER_COLUMNS) + ")),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, line_number) AS rn FROM typed WHERE id IS NOT NULL)\n"
    "SELECT " + ", ".join(USER_COLUMNS) + " FROM r WHERE rn = 1 AND id NOT IN (SELECT id FROM site_users)"
)
