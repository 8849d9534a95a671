"""Key, reference and text-length checks, each a job returning the violating rows.

Writers run these before writing and refuse to write when a result is not
empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from ..functions.text import over_limit


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """(key_value, occurrences) for key values that are NULL or held by several rows."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and NULL or repeated key value, with its number of rows."""
    parts = [
        key_violations(df, model.KEYS[name]).select(
            F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "occurrences"
        )
        for name, df in tables.items()
    ]
    return union_all(parts)


def parent_keys(parent: DataFrame, column: str) -> DataFrame:
    return parent.select(F.col(column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()


def missing_parent(child: DataFrame, ref: model.Reference, parent: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (an anti join)."""
    keys = parent_keys(parent, ref.parent_column)
    present = child.filter(F.col(ref.child_column).isNotNull())
    return present.join(keys, present[ref.child_column] == keys["_parent_key"], "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame], references: list[model.Reference] | None = None) -> DataFrame:
    """One row per relationship and distinct violating child: its key and the value without parent."""
    parts = []
    for ref in references or model.REFERENCES:
        bad = missing_parent(tables[ref.child_table], ref, tables[ref.parent_table])
        parts.append(
            bad.select(
                F.lit(ref.name).alias("relationship"),
                F.col(model.KEYS[ref.child_table]).alias("child_id"),
                F.col(ref.child_column).alias("missing_value"),
            )
        )
    return union_all(parts).distinct()


def length_violation(df: DataFrame) -> "F.Column":
    """True for a row holding any text longer than its column's limit."""
    flags = [over_limit(c, model.text_limit(c)) for c, t in df.dtypes if t == "string"]
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def row_faults(name: str, rows: DataFrame, parents: dict[str, DataFrame], held: DataFrame | None = None) -> DataFrame:
    """``rows`` of a table with three flags: repeated_keys, missing_parents and long_values.

    A key is repeated when it is NULL, shared with another row, or present in
    ``held``. Faulty keys and references are found among distinct values first; the
    rows then meet these few, so a value that many rows share is no burden. Texts
    are measured before that, so a caller that only counts faults moves no text.
    """
    key = model.KEYS[name]
    shared = key_violations(rows, key).select(F.col("key_value").alias("_fault"))
    if held is not None:
        again = held.select(F.col(key).alias("_fault"))
        shared = shared.unionByName(rows.select(F.col(key).alias("_fault")).join(again, "_fault", "left_semi"))
    flagged = _with_fault(rows.withColumn("long_values", length_violation(rows)), key, shared, "repeated_keys").withColumn("repeated_keys", F.col("repeated_keys") | F.col(key).isNull())
    orphan = F.lit(False)
    for i, ref in enumerate(r for r in model.REFERENCES if r.child_table == name):
        values = rows.select(F.col(ref.child_column).alias("_fault")).filter("_fault IS NOT NULL").distinct()
        keys = parent_keys(parents[ref.parent_table], ref.parent_column)
        flagged = _with_fault(flagged, ref.child_column, values.join(keys, F.col("_fault") == F.col("_parent_key"), "left_anti"), f"_orphan{i}", key)
        orphan = orphan | F.col(f"_orphan{i}")
    return flagged.withColumn("missing_parents", orphan).select(*rows.columns, "repeated_keys", "missing_parents", "long_values")


def mended_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """A table whose rows all pass: copies dropped, references without a parent NULL, long texts cut to their limit."""
    key, rows = model.KEYS[name], tables[name]
    kept = rows.dropDuplicates([key])
    for ref in (r for r in model.REFERENCES if r.child_table == name):
        orphans = missing_parent(rows, ref, tables[ref.parent_table]).select(F.col(ref.child_column).alias("_fault"))
        kept = _with_fault(kept, ref.child_column, orphans, "_orphan", key).withColumn(ref.child_column, F.when(~F.col("_orphan"), F.col(ref.child_column))).drop("_orphan")
    return kept.select([_cut(c).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes])


def _cut(column: str) -> Column:
    limit = model.text_limit(column)
    return F.col(column) if limit is None else F.when(over_limit(column, limit), F.substring(column, 1, limit)).otherwise(F.col(column))


def mended_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per value that ``mended_rows`` changes, with its old and new text; copies of a row are named once."""
    parts = []
    for name, rows in tables.items():
        key = F.col(model.KEYS[name])
        again = key_violations(rows, model.KEYS[name]).select(F.col("key_value").alias("row_id"), F.lit(model.KEYS[name]).alias("column_name"), F.lit("repeated_key").alias("fault"))
        parts.append(again.withColumns({"old_value": F.col("row_id").cast("string"), "new_value": F.col("row_id").cast("string")}).withColumn("table_name", F.lit(name)))
        texts = [F.when(over_limit(c, model.text_limit(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), _cut(c).alias("new_value"))) for c in model.string_columns(name)]
        if texts:
            long = rows.select(key.alias("row_id"), F.explode(F.array_compact(F.array(*texts))).alias("x")).select("row_id", "x.*").distinct()
            parts.append(long.withColumns({"fault": F.lit("long_value"), "table_name": F.lit(name)}))
    orphans = check_foreign_keys(tables).select(
        F.split_part("relationship", F.lit("."), F.lit(1)).alias("table_name"), F.col("child_id").alias("row_id"), F.split_part("relationship", F.lit("."), F.lit(2)).alias("column_name"),
        F.lit("missing_parent").alias("fault"), F.col("missing_value").cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"),
    )
    return union_all([orphans, *parts]).select("table_name", "row_id", "column_name", "fault", "old_value", "new_value")


def _with_fault(rows: DataFrame, column: str, values: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """``rows`` with a flag ``name``: whether ``column`` is among ``values`` (_fault).

    Rows where it is NULL match nothing; with ``key`` they are spread by that column and do not gather in one task.
    """
    faults = values.distinct().withColumn("_hit", F.lit(True))
    sought = F.coalesce(F.col(column), F.xxhash64(key)) if key else F.col(column)
    found = rows.join(faults, sought == F.col("_fault"), "left")
    return found.withColumn(name, F.col("_hit").isNotNull() & F.col(column).isNotNull()).drop("_fault", "_hit")


def bad_row_flags(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """A table with ``_bad``: key NULL or shared, a dangling reference, or over-long text."""
    bad = F.col("repeated_keys") | F.col("missing_parents") | F.col("long_values")
    return row_faults(name, tables[name], tables).select(*tables[name].columns, bad.alias("_bad"))


# Reference SQL (DuckDB) over the raw tables.
CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in model.KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS relationship, c.{model.KEYS[r.child_table]} AS child_id, c.{r.child_column} AS missing_value "
    f"FROM {r.child_table} c WHERE c.{r.child_column} IS NOT NULL AND c.{r.child_column} NOT IN "
    f"(SELECT {r.parent_column} FROM {r.parent_table} WHERE {r.parent_column} IS NOT NULL)"
    for r in model.REFERENCES
) + "\n)"
