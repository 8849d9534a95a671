"""Arriving new-user files: strict per-file loading into the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import convert


def file_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-file report, typed lines with ``_file_ok``).

    A line is bad when any field fails strict conversion; a file loads only
    when none of its lines is bad.
    """
    typed = convert.typed_users(lines, lenient=False, keep=("file_name", "line_number"))
    typed = typed.withColumn("_bad", F.size("failed_columns") > 0).drop("failed_columns")
    report = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_bad").alias("bad_lines"),
    ).withColumn("loaded", F.col("bad_lines") == 0)
    ok_files = report.filter("loaded").select(F.col("file_name").alias("_f"))
    accepted = typed.join(ok_files, typed["file_name"] == ok_files["_f"], "left_semi")
    return report, accepted


def load_user_files(lines: DataFrame, users_path: str | None = None) -> DataFrame:
    """Append the typed lines of every clean file to ``users_path``; return the per-file report.

    The report is materialized once (one row per file) and the write reuses
    the same conversion, so each file is read once per action.
    """
    report, accepted = file_report(lines)
    if users_path is not None:
        accepted.select(*convert.USER_COLUMNS).write.mode("append").parquet(users_path)
    return report


# Reference SQL (DuckDB): the per-file report of the strict load.
LOAD_USER_FILES_SQL = (
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE "
    + " OR ".join(convert.failure_sql(c) for c in convert.USER_COLUMNS)
    + ") AS bad_lines, count(*) FILTER (WHERE "
    + " OR ".join(convert.failure_sql(c) for c in convert.USER_COLUMNS)
    + ") = 0 AS loaded FROM user_signups GROUP BY file_name"
)
