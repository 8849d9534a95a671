"""Intermediate tables in the session's shared folder, and broadcasts behind a size check."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

import shoplake
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import fresh_dir

_shipped: set[str] = set()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back from there.

    What follows neither recomputes it nor depends on the executors that made it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, limit: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are at most ``limit``, else as it is for a shuffled join."""
    return F.broadcast(df) if rows <= limit else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_pandas(df: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInPandas`` after making sure that executors can import this package."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(shoplake.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='shoplake-')}/shoplake", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInPandas(run, schema)
