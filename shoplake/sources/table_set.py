"""Sets of tables that change together: new files first, then one small file that publishes them all."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import storage


class ChangedMeanwhile(RuntimeError):
    """Another writer published a version since this one was prepared; nothing was changed."""


class TableSet:
    """Tables under ``root`` whose readers see every change to several of them at once, or none of it.

        root/data/<token>/<table>/   Parquet files of one change
        root/versions/<number>       the folders that make up each table since that change

    The file with the highest number tells what the tables hold. It is created
    only after all data files are in place, and only if no other writer took
    its number. Folders of earlier versions stay for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, dict]:
        numbers = [int(n) for n in storage.names(self.spark, f"{self.root}/versions") if n.isdigit()]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(storage.read_text(self.spark, f"{self.root}/versions/{max(numbers)}"))

    def tables(self) -> list[str]:
        return sorted(self._latest()[1])

    def read(self, table: str) -> DataFrame:
        held = self._latest()[1][table]
        return self.spark.read.schema(StructType.fromJson(held["schema"])).parquet(*[f"{self.root}/{f}" for f in held["folders"]])

    def prepare(self) -> Change:
        return Change(self)


class Change:
    """New files for some tables, invisible until :meth:`publish`."""

    def __init__(self, target: TableSet):
        self.target = target
        self.version, self.held = target._latest()
        self.folder = f"data/{uuid.uuid4().hex}"
        self.schemas: dict[str, StructType] = {}

    def write(self, table: str, df: DataFrame, writer: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
        """Write a table's new rows, by ``writer`` or as plain Parquet; returns them as read back."""
        path = f"{self.target.root}/{self.folder}/{table}"
        if writer:
            writer(df, path)
        else:
            df.write.parquet(path)
        self.schemas[table] = df.schema
        return self.target.spark.read.schema(df.schema).parquet(path)

    def publish(self, replace: bool = False) -> None:
        """Add the new rows to their tables, or put them in the place of all that the set held."""
        held = {} if replace else dict(self.held)
        for table, schema in self.schemas.items():
            before = held.get(table, {"schema": json.loads(schema.json()), "folders": []})
            held[table] = {"schema": before["schema"], "folders": [*before["folders"], f"{self.folder}/{table}"]}
        if not storage.create_text(self.target.spark, f"{self.target.root}/versions/{self.version + 1}", json.dumps(held)):
            self.discard()
            raise ChangedMeanwhile(f"version {self.version + 1} of {self.target.root} exists already")

    def discard(self) -> None:
        """Delete the files written for this change."""
        storage.remove(self.target.spark, f"{self.target.root}/{self.folder}")
