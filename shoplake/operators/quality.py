"""Data-quality checks: orphans, duplicates, value rules and a summary report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from .constraints import parent_keys, union_all

LIFECYCLE = ["created_at", "shipped_at", "delivered_at", "returned_at"]


def orphan_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship, distinct child rows with a NULL mandatory reference or a missing parent."""
    parts = []
    for ref in model.REFERENCES:
        child = tables[ref.child_table]
        keys = parent_keys(tables[ref.parent_table], ref.parent_column)
        child_key = model.KEYS[ref.child_table]
        present = child.select(child_key, ref.child_column).filter(F.col(ref.child_column).isNotNull())
        missing = present.join(keys, present[ref.child_column] == keys["_parent_key"], "left_anti").select(
            F.lit(ref.name).alias("relationship"), F.col(child_key).alias("child_id"), F.lit("missing").alias("reason")
        )
        parts.append(missing)
        if ref.mandatory:
            parts.append(
                child.filter(F.col(ref.child_column).isNull()).select(
                    F.lit(ref.name).alias("relationship"), F.col(child_key).alias("child_id"), F.lit("null").alias("reason")
                )
            )
    return union_all(parts).distinct()


def repeated_values(df: DataFrame, column: str, check_name: str) -> DataFrame:
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.filter(F.col("occurrences") > 1).select(F.lit(check_name).alias("check_name"), "key_value", "occurrences")


def duplicate_report(events: DataFrame, items: DataFrame) -> DataFrame:
    """Event ids stored more than once and stock units named by more than one order line."""
    return repeated_values(events, "id", "web_events.id").unionByName(
        repeated_values(items, "inventory_item_id", "order_items.inventory_item_id")
    )


def out_of_order(columns: list[str]) -> Column:
    """True when two non-NULL times among ``columns`` run backwards (equal times are in order)."""
    pairs = [
        F.coalesce(F.col(a) > F.col(b), F.lit(False))
        for i, a in enumerate(columns)
        for b in columns[i + 1 :]
    ]
    return reduce(lambda x, y: x | y, pairs)


def row_rules(table: str) -> dict[str, Column]:
    """Row-level rules that apply to a table, as boolean columns (True = broken)."""
    status_bad = ~F.coalesce(F.col("status").isin(*model.ORDER_STATUSES), F.lit(False))
    if table == "site_users":
        return {"age_range": F.coalesce((F.col("age") < 12) | (F.col("age") > 100), F.lit(False))}
    if table == "customer_orders":
        return {
            "unknown_status": status_bad,
            "time_order": out_of_order(LIFECYCLE),
            "delivered_not_shipped": F.col("delivered_at").isNotNull() & F.col("shipped_at").isNull(),
        }
    if table == "order_items":
        return {
            "unknown_status": status_bad,
            "time_order": out_of_order(LIFECYCLE),
            "delivered_not_shipped": F.col("delivered_at").isNotNull() & F.col("shipped_at").isNull(),
            "negative_price": F.coalesce(F.col("sale_price") < 0, F.lit(False)),
        }
    if table == "inventory_items":
        return {"sold_before_stocked": F.coalesce(F.col("sold_at") < F.col("created_at"), F.lit(False))}
    return {}


def with_line_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with ``_lines``, their number of order lines (0 when none); partial counts before the join."""
    counts = items.filter(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return orders.join(counts, orders["order_id"] == counts["_oid"], "left").withColumn(
        "_lines", F.coalesce(F.col("_lines"), F.lit(0))
    ).drop("_oid")


def item_count_rule() -> Column:
    return ~F.col("num_of_item").eqNullSafe(F.col("_lines").cast("int"))


def invalid_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row and broken rule."""
    parts = []
    for table in ("site_users", "customer_orders", "order_items", "inventory_items"):
        df = tables[table]
        rules = row_rules(table)
        if table == "customer_orders":
            df = with_line_counts(df, tables["order_items"])
            rules["item_count"] = item_count_rule()
        key = model.KEYS[table]
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
        parts.append(
            df.select(F.col(key).alias("row_id"), F.explode(broken).alias("rule")).select(
                F.lit(table).alias("table_name"), "row_id", "rule"
            )
        )
    return union_all(parts).distinct()


def _repeated(df: DataFrame, column: str, check_name: str) -> DataFrame:
    """(check_name, violations, rows_checked): rows that share a non-NULL value of ``column`` with another row."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    shared = F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.col("n"))
    return counts.agg(
        F.lit(check_name).alias("check_name"), F.coalesce(F.sum(shared), F.lit(0)).alias("violations"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked")
    )


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, check, rows_checked, violations) for every check, zero-violation ones included.

    References and value rules become boolean columns that one aggregate counts.
    Repeated keys are counted per value, without a join back to the rows.
    """
    parts = []
    for table in model.LOAD_ORDER:
        df = tables[table]
        repeated = [_repeated(df, model.KEYS[table], "duplicate_key")]
        if table == "order_items":
            repeated.append(_repeated(df, "inventory_item_id", "sold_twice"))
        checks: dict[str, Column] = {}
        for i, ref in enumerate(r for r in model.REFERENCES if r.child_table == table):
            keys = parent_keys(tables[ref.parent_table], ref.parent_column).withColumn(f"_p{i}", F.lit(True))
            df = df.join(keys, df[ref.child_column] == keys["_parent_key"], "left").drop("_parent_key")
            missing = F.col(ref.child_column).isNotNull() & F.col(f"_p{i}").isNull()
            checks[ref.child_column] = (missing | F.col(ref.child_column).isNull()) if ref.mandatory else missing
        rules = row_rules(table)
        if table == "customer_orders":
            df = with_line_counts(df, tables["order_items"])
            rules["item_count"] = item_count_rule()
        checks.update(rules)
        if checks:
            row = df.agg(F.count("*").alias("rows_checked"), *[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(checks.values())])
            stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
            repeated.append(row.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, violations)", "rows_checked"))
        parts.append(union_all(repeated).select(F.lit(table).alias("table_name"), "check_name", "rows_checked", "violations"))
    return union_all(parts)


# Reference SQL (DuckDB) over the raw tables.
ORPHAN_RECORDS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS relationship, c.{model.KEYS[r.child_table]} AS child_id, "
    f"CASE WHEN c.{r.child_column} IS NULL THEN 'null' ELSE 'missing' END AS reason FROM {r.child_table} c "
    f"WHERE {'c.' + r.child_column + ' IS NULL OR ' if r.mandatory else ''}"
    f"(c.{r.child_column} IS NOT NULL AND c.{r.child_column} NOT IN "
    f"(SELECT {r.parent_column} FROM {r.parent_table} WHERE {r.parent_column} IS NOT NULL))"
    for r in model.REFERENCES
) + "\n)"

DUPLICATE_REPORT_SQL = """
SELECT 'web_events.id' AS check_name, id AS key_value, count(*) AS occurrences FROM web_events GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_items.inventory_item_id', inventory_item_id, count(*) FROM order_items
WHERE inventory_item_id IS NOT NULL GROUP BY inventory_item_id HAVING count(*) > 1
"""

_STATUS_OK = "coalesce(status IN ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned'), false)"
_TIME_ORDER = " OR ".join(
    f"coalesce({a} > {b}, false)" for i, a in enumerate(LIFECYCLE) for b in LIFECYCLE[i + 1:]
)

INVALID_VALUES_SQL = f"""
SELECT DISTINCT * FROM (
SELECT 'site_users' AS table_name, id AS row_id, 'age_range' AS rule FROM site_users WHERE age < 12 OR age > 100
UNION ALL SELECT 'customer_orders', order_id, 'unknown_status' FROM customer_orders WHERE NOT {_STATUS_OK}
UNION ALL SELECT 'order_items', id, 'unknown_status' FROM order_items WHERE NOT {_STATUS_OK}
UNION ALL SELECT 'customer_orders', order_id, 'time_order' FROM customer_orders WHERE {_TIME_ORDER}
UNION ALL SELECT 'order_items', id, 'time_order' FROM order_items WHERE {_TIME_ORDER}
UNION ALL SELECT 'customer_orders', order_id, 'delivered_not_shipped' FROM customer_orders WHERE delivered_at IS NOT NULL AND shipped_at IS NULL
UNION ALL SELECT 'order_items', id, 'delivered_not_shipped' FROM order_items WHERE delivered_at IS NOT NULL AND shipped_at IS NULL
UNION ALL SELECT 'order_items', id, 'negative_price' FROM order_items WHERE sale_price < 0
UNION ALL SELECT 'customer_orders', o.order_id, 'item_count' FROM customer_orders o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1) c ON o.order_id = c.order_id
  WHERE o.num_of_item IS DISTINCT FROM CAST(coalesce(c.n, 0) AS INTEGER)
UNION ALL SELECT 'inventory_items', id, 'sold_before_stocked' FROM inventory_items WHERE sold_at < created_at)
"""


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """Accounts whose e-mail (trimmed, lower-cased) is also held by another account.

    One row per account: email, user_id, accounts (how many hold it). Counts
    are aggregated per address first and joined back, so a widely shared
    address is never gathered into one list.
    """
    keyed = users.select(F.lower(F.trim("email")).alias("email"), F.col("id").alias("user_id")).filter(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    counts = keyed.groupBy(F.col("email").alias("_e")).agg(F.count(F.lit(1)).alias("accounts")).filter(F.col("accounts") > 1)
    return keyed.join(counts, keyed["email"] == counts["_e"]).select("email", "user_id", "accounts")


SHARED_EMAIL_ACCOUNTS_SQL = """
WITH k AS (SELECT lower(trim(email)) AS email, id AS user_id FROM site_users WHERE email IS NOT NULL AND trim(email) <> ''),
c AS (SELECT email, count(*) AS accounts FROM k GROUP BY email HAVING count(*) > 1)
SELECT k.email, k.user_id, c.accounts FROM k JOIN c USING (email)
"""


def order_line_user_mismatch(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose own user differs from their order's user (both known)."""
    o = orders.select(F.col("order_id").alias("_oid"), F.col("user_id").alias("order_user_id"))
    j = items.join(o, items["order_id"] == o["_oid"])
    return j.filter(F.col("user_id").isNotNull() & F.col("order_user_id").isNotNull() & (F.col("user_id") != F.col("order_user_id"))).select(
        F.col("id").alias("item_id"), "order_id", F.col("user_id").alias("line_user_id"), "order_user_id"
    )


ORDER_LINE_USER_MISMATCH_SQL = """
SELECT i.id AS item_id, i.order_id, i.user_id AS line_user_id, o.user_id AS order_user_id
FROM order_items i JOIN customer_orders o ON i.order_id = o.order_id
WHERE i.user_id IS NOT NULL AND o.user_id IS NOT NULL AND i.user_id <> o.user_id
"""

# Product attributes copied onto each stock unit when it was stocked: unit column, catalogue column.
PRODUCT_COPY_COLUMNS = [
    ("product_category", "category"),
    ("product_name", "name"),
    ("product_brand", "brand"),
    ("product_retail_price", "retail_price"),
    ("product_department", "department"),
    ("product_sku", "sku"),
    ("product_distribution_center_id", "distribution_center_id"),
]


def product_copy_drift(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock units whose copied product attributes no longer equal the catalogue's.

    One row per unit and differing attribute: inventory_item_id, product_id,
    column_name (the unit's column), unit_value and product_value as text.
    NULL against a value counts as a difference; units of unknown products
    are left out.
    """
    p = products.select(F.col("id").alias("_pid"), *[F.col(c).alias(f"_p_{c}") for _, c in PRODUCT_COPY_COLUMNS])
    j = inventory.join(p, inventory["product_id"] == p["_pid"])
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(u).eqNullSafe(F.col(f"_p_{c}")), F.struct(
            F.lit(u).alias("column_name"), F.col(u).cast("string").alias("unit_value"), F.col(f"_p_{c}").cast("string").alias("product_value")
        ))
        for u, c in PRODUCT_COPY_COLUMNS
    ]))
    return j.select(F.col("id").alias("inventory_item_id"), "product_id", F.explode(diffs).alias("d")).select(
        "inventory_item_id", "product_id", "d.column_name", "d.unit_value", "d.product_value"
    )


PRODUCT_COPY_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT v.id AS inventory_item_id, v.product_id, '{u}' AS column_name, CAST(v.{u} AS VARCHAR) AS unit_value, "
    f"CAST(p.{c} AS VARCHAR) AS product_value FROM inventory_items v JOIN products p ON v.product_id = p.id "
    f"WHERE v.{u} IS DISTINCT FROM p.{c}"
    for u, c in PRODUCT_COPY_COLUMNS
)


def _validation_sql(table: str) -> str:
    key = model.KEYS[table]
    checks = {"duplicate_key": f"t.{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"}
    for ref in model.REFERENCES:
        if ref.child_table != table:
            continue
        missing = f"t.{ref.child_column} NOT IN (SELECT {ref.parent_column} FROM {ref.parent_table} WHERE {ref.parent_column} IS NOT NULL)"
        checks[ref.child_column] = (
            f"(t.{ref.child_column} IS NULL OR {missing})" if ref.mandatory else f"(t.{ref.child_column} IS NOT NULL AND {missing})"
        )
    rules = {
        "site_users": {"age_range": "(t.age < 12 OR t.age > 100)"},
        "customer_orders": {
            "unknown_status": f"NOT {_STATUS_OK}", "time_order": f"({_TIME_ORDER})",
            "delivered_not_shipped": "(t.delivered_at IS NOT NULL AND t.shipped_at IS NULL)",
            "item_count": "t.num_of_item IS DISTINCT FROM CAST(coalesce(c.n, 0) AS INTEGER)",
        },
        "order_items": {
            "unknown_status": f"NOT {_STATUS_OK}", "time_order": f"({_TIME_ORDER})",
            "delivered_not_shipped": "(t.delivered_at IS NOT NULL AND t.shipped_at IS NULL)",
            "negative_price": "t.sale_price < 0",
            "sold_twice": "t.inventory_item_id IN (SELECT inventory_item_id FROM order_items WHERE inventory_item_id IS NOT NULL "
                          "GROUP BY 1 HAVING count(*) > 1)",
        },
        "inventory_items": {"sold_before_stocked": "t.sold_at < t.created_at"},
    }.get(table, {})
    checks.update(rules)
    join = (
        " LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1) c ON t.order_id = c.order_id"
        if table == "customer_orders" else ""
    )
    counts = ", ".join(f'count(*) FILTER (WHERE {cond}) AS "{name}"' for name, cond in checks.items())
    cols = ", ".join(f'"{name}"' for name in checks)
    return (
        f"SELECT '{table}' AS table_name, check_name, rows_checked, violations FROM "
        f"(UNPIVOT (SELECT count(*) AS rows_checked, {counts} FROM {table} t{join}) ON {cols} INTO NAME check_name VALUE violations)"
    )


# Reference SQL (DuckDB): every check per table, rows checked and rows in violation.
VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(_validation_sql(t) for t in model.LOAD_ORDER)
