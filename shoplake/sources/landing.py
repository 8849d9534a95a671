"""Landing-folder checks: are all expected raw inputs present?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from . import storage


class MissingSourcesError(RuntimeError):
    """Raised after the presence report when one or more inputs are missing."""


def source_inventory(spark: SparkSession, landing: str, tables: list[str] | None = None) -> DataFrame:
    """(table_name, files, present) per expected table.

    A table is a file ``<table>.parquet`` directly in the landing folder or a
    folder ``<table>`` (or ``<table>.parquet``) of Parquet files. Only non-empty
    files with the suffix ``.parquet`` count. The listing is a distributed ``binaryFile`` scan that never
    reads file contents; Spark skips hidden files (names starting with ``_``
    or ``.``).
    """
    expected = tables or model.LOAD_ORDER
    root = landing.rstrip("/")
    names = spark.createDataFrame([(t,) for t in expected], "table_name string")
    if not storage.exists(spark, root):
        return names.select("table_name", F.lit(0).cast("bigint").alias("files"), F.lit(False).alias("present"))
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    rel = F.regexp_extract(F.col("path"), r"^.*?" + _escape(root.split(":", 1)[-1].rstrip("/")) + r"/(.*)$", 1)
    first = F.split(rel, "/").getItem(0)
    nested = F.size(F.split(rel, "/")) > 1
    name = (
        F.when(~nested & first.endswith(".parquet"), F.regexp_replace(first, r"\.parquet$", ""))
        .when(nested, F.regexp_replace(first, r"\.parquet$", ""))
    )
    found = (
        listing.filter((F.col("length") > 0) & F.col("path").endswith(".parquet"))
        .select(name.alias("table_name"))
        .filter(F.col("table_name").isin(*expected))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    return names.join(found, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("present"),
    )


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def verify_sources(spark: SparkSession, landing: str, tables: list[str] | None = None) -> DataFrame:
    """The presence report; raises :class:`MissingSourcesError` naming every missing table."""
    rows = source_inventory(spark, landing, tables).collect()
    missing = sorted(r["table_name"] for r in rows if not r["present"])
    if missing:
        raise MissingSourcesError("missing raw inputs: " + ", ".join(missing))
    return spark.createDataFrame(rows, "table_name string, files bigint, present boolean")
