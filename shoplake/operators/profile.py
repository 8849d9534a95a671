"""Column profiles: what a new version of the tables holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import model
from .constraints import union_all

_BLANK = " \t\r\n"


def profile_table(name: str, rows: DataFrame) -> DataFrame:
    """Per column of a table: NULLs, exact distinct values, rows of the most frequent one, blanks and the longest text.

    All columns are counted in one pass, as pairs of column and value. Equal pairs
    are combined before the shuffle, so a value that most rows share is no burden.
    """
    types = dict(rows.dtypes)
    # adding 0.0 turns -0.0 into 0.0; the text of every other value is its own
    values = [F.struct(F.lit(c).alias("column_name"), (F.col(c) + F.lit(0.0) if t == "double" else F.col(c)).cast("string").alias("value")) for c, t in types.items()]
    counts = rows.select(F.explode(F.array(*values)).alias("x")).groupBy("x.column_name", "x.value").agg(F.count("*").alias("n"))
    held = F.col("value").isNotNull()
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(held, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(held, F.col("n"))).alias("top_count"),
        F.sum(F.when(F.translate("value", _BLANK, "") == "", F.col("n"))).alias("blanks"),
        F.max(F.length("value")).alias("max_length"),
    )
    columns = rows.sparkSession.createDataFrame([(c, t == "string") for c, t in types.items()], "column_name string, is_text boolean")
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "distinct_values", "top_count")]
    return columns.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *count,
        F.when(F.col("is_text"), F.coalesce("blanks", F.lit(0))).cast("bigint").alias("blanks"), F.when(F.col("is_text"), F.col("max_length")).cast("int").alias("max_length"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_table`` of each table, one row per table and column, also for empty tables."""
    return union_all([profile_table(name, rows) for name, rows in tables.items()])


def _column_sql(table: str, column: str) -> str:
    text = column in model.string_columns(table)
    blanks = f"count(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\r\\n]*'))" if text else "NULL"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values, "
        f"(SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})) AS top_count, "
        f"{blanks} AS blanks, {f'max(length({column}))' if text else 'NULL'} AS max_length FROM {table}"
    )


# Reference SQL (DuckDB): every column on its own.
PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_column_sql(t, c) for t in model.LOAD_ORDER for c in model.columns(t))
