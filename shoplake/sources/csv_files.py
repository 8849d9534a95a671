"""CSV in and out: a writer whose files the strict loader reads back unchanged.

Files have a header line and comma separators; a field is quoted when it
needs it and inner quotes are doubled; NULL is an empty unquoted field and an
empty string is two quotes. The loader binds columns by position, reads
every field as text and converts it with the strict rules, failing the load
on any bad field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from .. import model
from ..functions import convert
from ..functions.text import over_limit

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _field(name: str, sql_type: str) -> Column:
    """One value as it stands in the file: quoted where it has to be, NULL as nothing and an empty text as two quotes."""
    if sql_type.startswith("timestamp"):
        return F.coalesce(F.date_format(name, TIMESTAMP_FORMAT), F.lit(""))
    text = F.col(name).cast("string")
    if sql_type != "string":
        return F.coalesce(text, F.lit(""))
    needed = (text == "") | text.rlike(r'[,"\r\n]|^\s|\s$')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needed, quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files that begin with a header line; no rows make no header.

    Lines are put together from column expressions and written as text, because
    Spark's own CSV writer cannot quote values for their leading or trailing
    spaces. A task writes one file, so its first row brings the header along.
    """
    line = F.concat_ws(",", *[_field(f"`{c}`", t) for c, t in df.dtypes])
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # the lower bits count a task's rows
    header = F.when(first, F.lit(",".join(df.columns) + "\n")).otherwise("")
    df.select(F.concat(header, line)).write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Every field as text, bound to ``columns`` by position; the header line is skipped.

    An unquoted empty field reads as NULL and a quoted one ("") as an empty
    string: the null marker is set to a character that never occurs.

    ``_malformed`` holds a line whose number of fields differs from the columns.

    ``multiline`` allows quoted line breaks at the cost of one task per file.
    """
    text_schema = StructType.fromDDL(", ".join(f"`{c}` STRING" for c in columns) + ", `_malformed` STRING")
    return (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("nullValue", "\u0001")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_malformed")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def strict_value(name: str, sql_type: str) -> tuple[Column, Column]:
    """(typed value, failed flag) for one text field under the loader's strict rules."""
    c = F.col(name)
    t = sql_type.upper()
    if t in ("BIGINT", "INT", "SMALLINT"):
        value = F.when(c.rlike(convert._INT_STRICT), F.trim(c).try_cast(t.lower()))
    elif t == "DOUBLE":
        value = F.when(c.rlike(convert._DECIMAL), F.trim(c).try_cast("double"))
    elif t.startswith("DECIMAL"):
        value = F.when(c.rlike(convert._DECIMAL), F.trim(c).try_cast(DecimalType(10, 2)))
    elif t == "TIMESTAMP_NTZ":
        day = F.regexp_extract(c, convert._TIMESTAMP, 1)
        clock = F.regexp_extract(c, convert._TIMESTAMP, 2)
        text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
        value = F.when(c.rlike(convert._TIMESTAMP), text.try_cast("timestamp_ntz"))
    else:
        return c.alias(name), over_limit(c, model.text_limit(name))
    return value.alias(name), c.isNotNull() & value.isNull()


def typed_lines(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """The lines of a CSV folder as rows of one of the shop's tables, plus ``_unreadable``.

    That flag marks lines with another number of fields than the table has, and lines with a
    field that does not convert; such fields are NULL.
    """
    specs = [(c.split()[0], c.split()[1]) for c in model.SCHEMAS[table].split(", ")]
    raw = read_csv_text(spark, path, [n for n, _ in specs], multiline)
    pairs = [strict_value(n, t) for n, t in specs]
    bad = F.col("_malformed").isNotNull()
    for _, failed in pairs:
        bad = bad | failed
    return raw.select(*[v for v, _ in pairs], bad.alias("_unreadable"))


def load_csv_table(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """A CSV folder loaded strictly as one of the shop's tables; raises on any bad field or row."""
    lines = typed_lines(spark, path, table, multiline)
    if lines.filter("_unreadable").limit(1).count():
        raise ValueError(f"{path}: rows that do not convert to {table}")
    return lines.drop("_unreadable")


# Reference SQL (DuckDB): the exported and re-read orders equal the table.
EXPORT_TABLE_SQL = "SELECT * FROM customer_orders"
