"""Account for every raw row after a replay into the operational layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from ..session import checkpointed
from .incremental import OperationalLayer


def row_values(columns: list[str]) -> list[Column]:
    """What to hash of a row: its values and where it is NULL, as a hash passes over NULLs."""
    return [*[F.col(c).isNull() for c in columns], *[F.col(c) for c in columns]]


def _table_account(raw: DataFrame, layer: OperationalLayer, table: str) -> DataFrame:
    """One row: how many of the table's keys are loaded, quarantined or in neither, and how many differ from raw.

    A row is compared by two 64-bit hashes of its values, so only these and the key
    are shuffled. Equal rows collapse before the first shuffle, and only keys with
    three marks go through the second, so copies of one row never gather in a task.
    """
    key, schema = model.KEYS[table], model.SCHEMAS[table]
    columns = [c for c in model.columns(table) if c != "sold_at"]  # the replay sets sale times itself
    places = {"raw": raw, "accepted": layer.read(table, schema), "rejected": layer.quarantine(table, schema)}
    values = row_values(columns)
    hashes = [F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *reversed(values)).alias("_other_hash")]
    rows = reduce(DataFrame.unionByName, [df.select(*columns, F.lit(place).alias("_place")) for place, df in places.items()])
    marks = [F.bool_or(F.col("_place") == place).alias(f"_{place}") for place in places]
    per_row = rows.select(key, "_place", *hashes).groupBy(key, "_hash", "_other_hash").agg(*marks)
    per_key = per_row.groupBy(key).agg(
        *[F.bool_or(f"_{place}").alias(f"_{place}") for place in places],
        F.bool_or((F.col("_accepted") | F.col("_rejected")) & ~F.col("_raw")).alias("_changed"),
    )
    waiting = F.col("_raw") & ~F.col("_accepted")
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.count_if("_raw").alias("raw_rows"),
        F.count_if(waiting & ~F.col("_rejected")).alias("not_taken"),
        F.count_if(waiting & F.col("_rejected")).alias("quarantined"),
        F.count_if("_accepted").alias("loaded"),
        F.count_if("_changed").alias("_changed"),
    )


def reconcile_layers(raw: dict[str, DataFrame], layer: OperationalLayer) -> DataFrame:
    """Per raw table: its distinct keys, and how many of them no page took, were quarantined, or are loaded.

    The last three add up to the first. Fails when a row of the operational
    layer differs from its raw row in anything but ``sold_at``, or has none.
    """
    found = checkpointed(reduce(DataFrame.unionByName, [_table_account(raw[t], layer, t) for t in model.LOAD_ORDER]))
    changed = {r["table_name"]: r["_changed"] for r in found.filter("_changed > 0").collect()}
    if changed:
        raise ValueError(f"operational rows that differ from their raw rows, per table: {changed}")
    return found.drop("_changed")


# Reference SQL (DuckDB): the rules of the replay applied to the raw tables, without any replay.
RECONCILE_LAYERS_SQL = """
WITH orders AS (SELECT * FROM customer_orders WHERE user_id IN (SELECT id FROM site_users)),
lines AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM orders)),
units AS (
  SELECT * FROM inventory_items
  WHERE id IN (SELECT inventory_item_id FROM lines WHERE inventory_item_id IS NOT NULL)
     OR created_at <= (SELECT max(created_at) FROM site_users)
),
good_products AS (
  SELECT id FROM products WHERE distribution_center_id IS NULL OR distribution_center_id IN (SELECT id FROM distribution_centers)
),
good_units AS (
  SELECT id FROM units
  WHERE (product_id IS NULL OR product_id IN (SELECT id FROM good_products))
    AND (product_distribution_center_id IS NULL OR product_distribution_center_id IN (SELECT id FROM distribution_centers))
),
good_lines AS (
  SELECT id FROM lines
  WHERE (user_id IS NULL OR user_id IN (SELECT id FROM site_users))
    AND (product_id IS NULL OR product_id IN (SELECT id FROM good_products))
    AND (inventory_item_id IS NULL OR inventory_item_id IN (SELECT id FROM good_units))
),
counts(table_name, raw_rows, taken, loaded) AS (
  SELECT 'distribution_centers', count(DISTINCT id), count(DISTINCT id), count(DISTINCT id) FROM distribution_centers
  UNION ALL SELECT 'products', count(DISTINCT id), count(DISTINCT id), (SELECT count(*) FROM good_products) FROM products
  UNION ALL SELECT 'inventory_items', count(DISTINCT id), (SELECT count(*) FROM units), (SELECT count(*) FROM good_units) FROM inventory_items
  UNION ALL SELECT 'site_users', count(DISTINCT id), count(DISTINCT id), count(DISTINCT id) FROM site_users
  UNION ALL SELECT 'customer_orders', count(DISTINCT order_id), (SELECT count(*) FROM orders), (SELECT count(*) FROM orders) FROM customer_orders
  UNION ALL SELECT 'order_items', count(DISTINCT id), (SELECT count(*) FROM lines), (SELECT count(*) FROM good_lines) FROM order_items
  UNION ALL SELECT 'web_events', count(DISTINCT id), count(DISTINCT id) FILTER (user_id IN (SELECT id FROM site_users)),
                   count(DISTINCT id) FILTER (user_id IN (SELECT id FROM site_users)) FROM web_events
)
SELECT table_name, raw_rows, raw_rows - taken AS not_taken, taken - loaded AS quarantined, loaded FROM counts
"""
