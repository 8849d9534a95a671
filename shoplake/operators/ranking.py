"""Places in a global order, numbered by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place in ``order``, from 0 without gaps.

    Rows are sorted into ranges, one task each, and numbered within their range;
    the small table of range sizes then tells how many rows lie before each
    range. No task sees more than a range, where a window over the whole table
    would put all rows into one. The sorted rows are written once to the shared
    folder, so places stay as they are when an executor is lost. Rows that tie
    in ``order`` come in any order among themselves.
    """
    spark = df.sparkSession
    numbered = df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    path = fresh_dir(spark, "positions")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    # the upper bits of a number are its range, the lower 33 the place in it
    span = F.shiftright(name, 33)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(span.alias("_range")).agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    placed = numbered.join(F.broadcast(starts), span == F.col("_range"))
    return placed.withColumn(name, F.col("_before") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("_range", "_before")


def with_neighbours(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``df`` with ``before`` and ``after``: the nearest non-NULL ``value`` of the rows before and after each row in ``order``.

    Like ``with_position``, this works range by range: a table with the first and
    last value of each range tells what lies beyond its ends, so no group of the
    order has to fit in one task.
    """
    spark = df.sparkSession
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    path = fresh_dir(spark, "neighbours")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    held = F.when(F.col(value).isNotNull(), F.col("_place"))
    ends = placed.groupBy("_range").agg(F.min_by(value, held).alias("_first"), F.max_by(value, held).alias("_last"))

    def nearest(column: str, by: Column, *inside: str) -> Column:
        earlier = Window.partitionBy(*inside).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(earlier)

    beyond = ends.select("_range", nearest("_last", F.col("_range")).alias("_before"), nearest("_first", F.desc("_range")).alias("_after"))
    near = placed.withColumns({"before": nearest(value, F.col("_place"), "_range"), "after": nearest(value, F.desc("_place"), "_range")})
    near = near.join(F.broadcast(beyond), "_range")
    return near.select(*df.columns, F.coalesce("before", "_before").alias("before"), F.coalesce("after", "_after").alias("after"))
