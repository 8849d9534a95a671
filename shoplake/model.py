"""The shop's data model: table schemas, keys, references and text limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column lists in load order; types as stored in the raw Parquet tables.
SCHEMAS: dict[str, str] = {
    "distribution_centers": "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE",
    "products": (
        "id BIGINT, cost DECIMAL(10,2), category STRING, name STRING, brand STRING, "
        "retail_price DECIMAL(10,2), department STRING, sku STRING, distribution_center_id BIGINT"
    ),
    "inventory_items": (
        "id BIGINT, product_id BIGINT, created_at TIMESTAMP_NTZ, sold_at TIMESTAMP_NTZ, cost DECIMAL(10,2), "
        "product_category STRING, product_name STRING, product_brand STRING, product_retail_price DECIMAL(10,2), "
        "product_department STRING, product_sku STRING, product_distribution_center_id BIGINT"
    ),
    "site_users": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, age SMALLINT, gender STRING, "
        "state STRING, street_address STRING, postal_code STRING, city STRING, country STRING, "
        "latitude DOUBLE, longitude DOUBLE, traffic_source STRING, created_at TIMESTAMP_NTZ"
    ),
    "customer_orders": (
        "order_id BIGINT, user_id BIGINT, status STRING, gender STRING, created_at TIMESTAMP_NTZ, "
        "returned_at TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, num_of_item INT"
    ),
    "order_items": (
        "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, inventory_item_id BIGINT, "
        "status STRING, created_at TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, "
        "returned_at TIMESTAMP_NTZ, sale_price DECIMAL(10,2)"
    ),
    "web_events": (
        "id BIGINT, user_id BIGINT, sequence_number INT, session_id STRING, created_at TIMESTAMP_NTZ, "
        "ip_address STRING, city STRING, state STRING, postal_code STRING, browser STRING, "
        "traffic_source STRING, uri STRING, event_type STRING"
    ),
}

# Arriving new-user files: file name, line number, then the site_users fields as text.
SIGNUP_SCHEMA = "file_name STRING, line_number INT, " + ", ".join(
    f"{c.split()[0]} STRING" for c in SCHEMAS["site_users"].split(", ")
)

# Parents before children: the order in which the raw layer is loaded.
LOAD_ORDER = [
    "distribution_centers",
    "products",
    "inventory_items",
    "site_users",
    "customer_orders",
    "order_items",
    "web_events",
]

KEYS: dict[str, str] = {t: ("order_id" if t == "customer_orders" else "id") for t in LOAD_ORDER}

# Catalogue-like tables loaded first, and the activity tables that grow with customers.
MASTER_TABLES = ["distribution_centers", "products", "inventory_items"]
TRANSACTION_TABLES = ["site_users", "customer_orders", "order_items", "web_events"]


@dataclass(frozen=True)
class Reference:
    """A foreign key: child_table.child_column refers to parent_table.parent_column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    mandatory: bool = True

    @property
    def name(self) -> str:
        return f"{self.child_table}.{self.child_column}"


# The nine declared relationships. Clickstream users are optional (guests).
REFERENCES: list[Reference] = [
    Reference("products", "distribution_center_id", "distribution_centers", "id"),
    Reference("inventory_items", "product_id", "products", "id"),
    Reference("inventory_items", "product_distribution_center_id", "distribution_centers", "id"),
    Reference("customer_orders", "user_id", "site_users", "id"),
    Reference("order_items", "order_id", "customer_orders", "order_id"),
    Reference("order_items", "user_id", "site_users", "id"),
    Reference("order_items", "product_id", "products", "id"),
    Reference("order_items", "inventory_item_id", "inventory_items", "id"),
    Reference("web_events", "user_id", "site_users", "id", mandatory=False),
]

# Maximum characters of text columns, trailing spaces not counted; others allow 255.
TEXT_LIMITS: dict[str, int | None] = {
    "gender": 20,
    "postal_code": 20,
    "status": 50,
    "ip_address": 50,
    "country": 100,
    "sku": 100,
    "product_sku": 100,
    "browser": 100,
    "traffic_source": 100,
    "event_type": 100,
    "uri": None,
}
DEFAULT_TEXT_LIMIT = 255

# The five order statuses the shop uses, spelt exactly.
ORDER_STATUSES = ["Processing", "Shipped", "Complete", "Cancelled", "Returned"]


def schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def columns(table: str) -> list[str]:
    return [c.split()[0] for c in SCHEMAS[table].split(", ")]


def text_limit(column: str) -> int | None:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def string_columns(table: str) -> list[str]:
    return [c.split()[0] for c in SCHEMAS[table].split(", ") if c.split()[1] == "STRING"]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table of a data folder: a Parquet file or folder named <table>.parquet, else a folder <table>."""
    from .sources import storage

    path = table_path(data_dir, table)
    if not storage.exists(spark, path):
        plain = f"{data_dir.rstrip('/')}/{table}"
        if storage.exists(spark, plain):
            path = plain
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).site_users``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.data_dir, table)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]
