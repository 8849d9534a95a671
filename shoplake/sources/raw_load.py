"""Bootstrap of the raw layer: check all seven tables, then write all or none."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..operators.constraints import bad_row_flags, mended_rows, mended_values, union_all
from . import storage


class RawLayerNotEmpty(RuntimeError):
    pass


def raw_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_read, bad_rows) for every table, computed in one job.

    A row is bad when its key is NULL or shared with another row, a non-NULL
    reference has no parent, or a text exceeds its column's limit.
    """
    parts = [
        bad_row_flags(t, tables).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_bad")).alias("bad_rows"),
        )
        for t in model.LOAD_ORDER
    ]
    return union_all(parts)


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], raw_dir: str) -> None:
    staging = f"{raw_dir.rstrip('/')}-staging-{uuid.uuid4().hex[:12]}"
    for t in model.LOAD_ORDER:
        tables[t].write.mode("errorifexists").parquet(f"{staging}/{t}")
    storage.rename(spark, staging, raw_dir)


def bootstrap_raw_load(spark: SparkSession, tables: dict[str, DataFrame], raw_dir: str) -> DataFrame:
    """Load the seven tables into ``raw_dir`` parents first, all or nothing.

    Every table is checked before any is written. When all are clean they are
    written to a folder beside ``raw_dir``, which then takes its place in one
    move: readers see all seven tables or none. A raw layer that holds anything is an error.
    """
    if storage.names(spark, raw_dir):
        raise RawLayerNotEmpty(f"raw layer {raw_dir} is not empty")
    rows = raw_load_report(tables).collect()
    loaded = all(r["bad_rows"] == 0 for r in rows)
    if loaded:
        _write_all(spark, tables, raw_dir)
    by_name = {r["table_name"]: r for r in rows}
    return spark.createDataFrame(
        [(t, by_name[t]["rows_read"], by_name[t]["bad_rows"], loaded) for t in model.LOAD_ORDER],
        "table_name string, rows_read bigint, bad_rows bigint, loaded boolean",
    )


def repair_raw_load(spark: SparkSession, tables: dict[str, DataFrame], raw_dir: str) -> DataFrame:
    """Load the seven tables into ``raw_dir`` with every fault mended, all or nothing; returns the log of mended values.

    No key is lost: of copies one row stays, a reference without a parent becomes
    NULL, and a text over its limit is cut. A row without a key cannot be
    mended, and then nothing is loaded.
    """
    if storage.names(spark, raw_dir):
        raise RawLayerNotEmpty(f"raw layer {raw_dir} is not empty")
    keyless = union_all([tables[t].where(F.col(model.KEYS[t]).isNull()).select(F.lit(t).alias("table_name")) for t in model.LOAD_ORDER]).first()
    if keyless:
        raise ValueError(f"{keyless.table_name} has rows without a key")
    _write_all(spark, {t: mended_rows(t, tables) for t in model.LOAD_ORDER}, raw_dir)
    return mended_values(tables)


def _bad_row_sql(table: str) -> str:
    key = model.KEYS[table]
    conds = [f"t.{key} IS NULL", f"t.{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"]
    for ref in model.REFERENCES:
        if ref.child_table == table:
            conds.append(
                f"(t.{ref.child_column} IS NOT NULL AND t.{ref.child_column} NOT IN "
                f"(SELECT {ref.parent_column} FROM {ref.parent_table} WHERE {ref.parent_column} IS NOT NULL))"
            )
    for col in model.string_columns(table):
        limit = model.text_limit(col)
        if limit is not None:
            conds.append(f"coalesce(length(rtrim(t.{col}, ' ')) > {limit}, false)")
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {' OR '.join(conds)}) AS bad_rows "
        f"FROM {table} t"
    )


# Reference SQL (DuckDB): the checks of the raw load, per table; loaded only when every table is clean.
BOOTSTRAP_RAW_LOAD_SQL = (
    "WITH r AS (\n" + "\nUNION ALL\n".join(_bad_row_sql(t) for t in model.LOAD_ORDER) + "\n)\n"
    "SELECT table_name, rows_read, bad_rows, (SELECT max(bad_rows) FROM r) = 0 AS loaded FROM r"
)


def _mended_sql(table: str) -> str:
    key, parts = model.KEYS[table], []
    parts.append(f"SELECT '{table}', {key}, '{key}', 'repeated_key', CAST({key} AS VARCHAR), CAST({key} AS VARCHAR) FROM {table} GROUP BY {key} HAVING count(*) > 1")
    for ref in (r for r in model.REFERENCES if r.child_table == table):
        parts.append(
            f"SELECT '{table}', {key}, '{ref.child_column}', 'missing_parent', CAST({ref.child_column} AS VARCHAR), NULL FROM {table} "
            f"WHERE {ref.child_column} IS NOT NULL AND {ref.child_column} NOT IN (SELECT {ref.parent_column} FROM {ref.parent_table})"
        )
    for c in model.string_columns(table):
        if limit := model.text_limit(c):
            parts.append(f"SELECT '{table}', {key}, '{c}', 'long_value', {c}, substr({c}, 1, {limit}) FROM {table} WHERE length(rtrim({c}, ' ')) > {limit}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): every value that the mending load changes.
REPAIR_RAW_LOAD_SQL = (
    "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_mended_sql(t) for t in model.LOAD_ORDER)
    + "\n) t(table_name, row_id, column_name, fault, old_value, new_value)"
)
