"""Layers of the shop's typed tables: creation, loads of table groups from CSV, and checked appends.

Batches bind to a table's columns by name, omitted ones being NULL. Everything
that one call adds appears together, and only if every row passes the checks of
keys, references and text lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..operators.constraints import row_faults, union_all
from . import csv_files, storage
from .table_set import TableSet

PROGRESS = "load_progress"
PROGRESS_SCHEMA = (
    "pipeline_name string, last_user_offset bigint, last_batch_number bigint, last_batch_user_min_created_at timestamp_ntz, "
    "last_batch_user_max_created_at timestamp_ntz, last_run_at timestamp_ntz"
)
FAULTS = ["repeated_keys", "missing_parents", "long_values", "unreadable"]


class ConstraintViolation(ValueError):
    """A batch breaks a key, reference or length rule; nothing was written."""


def create_layer(spark: SparkSession, root: str) -> TableSet:
    """The layer under ``root``, with the seven tables and the load progress created where absent."""
    layer = TableSet(spark, root)
    absent = [t for t in [*model.LOAD_ORDER, PROGRESS] if t not in layer.tables()]
    if absent:
        change = layer.prepare()
        for table in absent:
            change.write(table, spark.createDataFrame([], PROGRESS_SCHEMA if table == PROGRESS else model.schema(table)))
        change.publish()
    return layer


def table_group(group: str | list[str]) -> list[str]:
    """The tables of a group in load order: a list, 'master', 'transaction' or 'all'."""
    if isinstance(group, list):
        unknown = [t for t in group if t not in model.LOAD_ORDER]
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        return [t for t in model.LOAD_ORDER if t in group]
    groups = {"master": model.MASTER_TABLES, "transaction": model.TRANSACTION_TABLES, "all": model.LOAD_ORDER}
    if group not in groups:
        raise ValueError(f"group must be a list or one of {sorted(groups)}")
    return groups[group]


def conform(batch: DataFrame, table: str) -> DataFrame:
    """The batch with exactly the table's columns, by name, cast to their types; omitted columns NULL."""
    given = set(batch.columns)
    extra = given - set(model.columns(table))
    if extra:
        raise ConstraintViolation(f"{table}: unknown columns {sorted(extra)}")
    fields = model.schema(table).fields
    return batch.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def add_if_clean(layer: TableSet, batches: dict[str, DataFrame]) -> DataFrame:
    """Add rows to several tables of a layer if none of them has a fault; returns what was found.

    One row per table: table_name, rows_read, rows with each of ``FAULTS``, bad_rows with
    any, and added, the same in all rows. Parents may come from the layer or from the
    batches, whatever their own faults. A boolean column ``_unreadable`` marks
    rows that could not be read in full. The rows are written once, checked as written,
    and published or deleted.
    """
    change = layer.prepare()
    written = {t: change.write(t, df) for t, df in batches.items()}
    held = {t: layer.read(t) for t in model.LOAD_ORDER}
    parents = {t: held[t].unionByName(written[t].select(held[t].columns)) if t in written else held[t] for t in held}
    parts = []
    for table, rows in written.items():
        marked = row_faults(table, rows, parents, held[table])
        marked = marked.withColumn("unreadable", F.col("_unreadable") if "_unreadable" in rows.columns else F.lit(False))
        some = F.col(FAULTS[0])
        for fault in FAULTS[1:]:
            some = some | F.col(fault)
        parts.append(marked.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows_read"), *[F.count_if(f).alias(f) for f in FAULTS], F.count_if(some).alias("bad_rows")))
    found = union_all(parts).collect()
    clean = not any(r["bad_rows"] for r in found)
    if clean:
        change.schemas = {t: model.schema(t) for t in change.schemas}
        change.publish()
    else:
        change.discard()
    counts = ", ".join(f"{c} bigint" for c in ["rows_read", *FAULTS, "bad_rows"])
    return layer.spark.createDataFrame([(*r, clean) for r in found], f"table_name string, {counts}, added boolean")


def load_table_group(layer: TableSet, csv_dir: str, group: str | list[str] = "all") -> DataFrame:
    """Load ``<table>.csv`` files into a layer, all tables of the group or none.

    Columns bind by position. A line is bad when it has another number of fields
    than the table, a field does not convert, or the row breaks a key, reference
    or length rule. Returns (table_name, rows_read, bad_rows, loaded). An unknown
    table or a missing file fails before anything is read.
    """
    tables = table_group(group)
    paths = {t: f"{csv_dir.rstrip('/')}/{t}.csv" for t in tables}
    missing = [t for t, path in paths.items() if not storage.exists(layer.spark, path)]
    if missing:
        raise FileNotFoundError("missing CSV inputs: " + ", ".join(missing))
    found = add_if_clean(layer, {t: csv_files.typed_lines(layer.spark, path, t) for t, path in paths.items()})
    return found.select("table_name", "rows_read", "bad_rows", F.col("added").alias("loaded"))


def append_user_page(layer: TableSet, users: DataFrame, orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Append a page of users with their orders, lines and events, all four or none.

    Returns one row per table with rows_read, the rows with each kind of fault, and appended.
    """
    page = {"site_users": users, "customer_orders": orders, "order_items": items, "web_events": events}
    found = add_if_clean(layer, {t: conform(df, t) for t, df in page.items()})
    return found.select("table_name", "rows_read", "repeated_keys", "missing_parents", "long_values", F.col("added").alias("appended"))


def append_rows(layer: TableSet, table: str, batch: DataFrame) -> int:
    """Append a batch to one table; returns its number of rows, or raises :class:`ConstraintViolation`."""
    found = add_if_clean(layer, {table: conform(batch, table)}).first()
    if not found["added"]:
        raise ConstraintViolation(f"{table}: " + ", ".join(f"{found[f]} rows with {f}" for f in FAULTS if found[f]))
    return found["rows_read"]


def append_users(layer: TableSet, batch: DataFrame) -> int:
    return append_rows(layer, "site_users", batch)


def append_orders(layer: TableSet, batch: DataFrame) -> int:
    return append_rows(layer, "customer_orders", batch)


def append_order_items(layer: TableSet, batch: DataFrame) -> int:
    return append_rows(layer, "order_items", batch)


def append_events(layer: TableSet, batch: DataFrame) -> int:
    return append_rows(layer, "web_events", batch)
