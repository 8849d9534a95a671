"""Staging of raw rows: de-duplication, missing values, type conversion and text standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import convert, text
from .merge import first_per_key


def deduplicate(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key; with ``order_by`` the first row in that order survives.

    Without an order any copy may survive, which is right when rows sharing a
    key are identical copies (``dropDuplicates`` keeps a partial aggregate per
    task, so a hot key is combined map-side).
    """
    if order_by is None:
        return df.dropDuplicates(keys)
    if len(keys) != 1:
        raise ValueError("ordered de-duplication takes one key column")
    return first_per_key(df, keys[0], order_by)


USER_REQUIRED = ["created_at", "email"]
USER_FILLED = ["gender", "traffic_source", "country", "state", "city"]


def handle_missing(df: DataFrame, required: list[str], fill: dict[str, str]) -> DataFrame:
    """Drop rows lacking a required column; replace NULL in ``fill``'s columns by its value."""
    return df.na.drop(how="any", subset=required).na.fill(fill)


def handle_missing_users(users: DataFrame, marker: str = "Unknown") -> DataFrame:
    return handle_missing(users, USER_REQUIRED, {c: marker for c in USER_FILLED})


def standardize_users(users: DataFrame) -> DataFrame:
    """Trimmed, white-space-folded, case-folded user text; blanks become NULL; gender as F or M."""
    squished = ["first_name", "last_name", "state", "street_address", "city", "country"]
    out = {c: text.squish(c) for c in squished}
    out["email"] = text.clean_lower("email")
    out["postal_code"] = text.clean_upper("postal_code")
    out["gender"] = text.gender_code("gender")
    return users.select(*[out[c].alias(c) if c in out else F.col(c) for c in users.columns])


def convert_user_lines(lines: DataFrame, lenient: bool = True) -> tuple[DataFrame, DataFrame]:
    """(typed lines, rejected lines) of the arriving new-user files.

    Typed lines keep file_name and line_number and the 15 site_users columns;
    rejected lines carry the failing column names in table order.
    """
    typed = convert.typed_users(lines, lenient=lenient, keep=("file_name", "line_number"))
    good = typed.filter(F.size("failed_columns") == 0).drop("failed_columns")
    bad = typed.filter(F.size("failed_columns") > 0).select("file_name", "line_number", "failed_columns")
    return good, bad


def field_failures(lines: DataFrame) -> DataFrame:
    """One row per text field that fails strict conversion: file, line, column and original text."""
    cols = convert.USER_COLUMNS
    checked = lines.select(
        "file_name",
        "line_number",
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(convert.convert_column(c, lenient=False)[1], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                        for c in cols
                    ]
                )
            )
        ).alias("f"),
    )
    return checked.select("file_name", "line_number", "f.column_name", "f.value")


def stage_users(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged users, rejected lines): convert, standardize, require id and created_at, keep the latest line per id.

    The latest line is the one in the greatest file name, then the greatest
    line number, chosen with ``max_by`` so repeated ids combine map-side.
    """
    good, bad = convert_user_lines(lines, lenient=True)
    clean = standardize_users(good).filter(F.col("id").isNotNull() & F.col("created_at").isNotNull())
    cols = convert.USER_COLUMNS
    latest = clean.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "line_number")).alias("_u")
    ).select("_u.*")
    return latest, bad


FILE_TIME = r"^users_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})_[0-9]{3}\.csv\z"


def user_history(users: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions, rejected lines) of every customer's profile, as later new-user files re-send it.

    A line's time is that in its file's name, and of a user's lines at one time the
    last counts, so a user has at most one record per time and the windows over a
    user's records stay small. A record that repeats the one before adds no version.
    """
    good, bad = convert_user_lines(lines, lenient=True)
    sent = F.when(F.col("file_name").rlike(FILE_TIME), F.regexp_replace("file_name", FILE_TIME, "$1-$2-$3 $4:$5:00").try_cast("timestamp_ntz"))
    good = good.withColumn("sent", sent)
    missing = F.array_compact(F.array(F.when(F.col("id").isNull(), F.lit("id")), F.when(F.col("sent").isNull(), F.lit("file_name"))))
    unplaced = good.select("file_name", "line_number", missing.alias("failed_columns")).where(F.size("failed_columns") > 0)

    record = F.struct(*convert.USER_COLUMNS)
    clean = standardize_users(good).where("id IS NOT NULL AND sent IS NOT NULL")
    later = clean.groupBy("id", "sent").agg(F.max_by(record, F.struct("file_name", "line_number")).alias("record"))
    first = standardize_users(users).select("id", F.lit(None).cast("timestamp_ntz").alias("sent"), record.alias("record"))
    in_time = Window.partitionBy("id").orderBy(F.col("sent").asc_nulls_first())
    changed = first.unionByName(later).withColumn("before", F.lag("record").over(in_time)).where(~F.col("record").eqNullSafe(F.col("before")))
    versions = changed.select(
        F.row_number().over(in_time).cast("int").alias("version"), F.col("sent").alias("valid_from"), F.lead("sent").over(in_time).alias("valid_to"), "record.*"
    )
    return versions.select("id", "version", "valid_from", "valid_to", *convert.USER_COLUMNS[1:]), bad.unionByName(unplaced)


DEDUPLICATE_EVENTS_SQL = "SELECT DISTINCT * FROM web_events"

HANDLE_MISSING_USERS_SQL = """
SELECT id, first_name, last_name, email, age, coalesce(gender, 'Unknown') AS gender, coalesce(state, 'Unknown') AS state,
       street_address, postal_code, coalesce(city, 'Unknown') AS city, coalesce(country, 'Unknown') AS country,
       latitude, longitude, coalesce(traffic_source, 'Unknown') AS traffic_source, created_at
FROM site_users WHERE created_at IS NOT NULL AND email IS NOT NULL
"""

# Reference SQL (DuckDB): one row per text field of the new-user files that fails strict conversion.
ENFORCE_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_number, '{c}' AS column_name, {c} AS value FROM user_signups WHERE {convert.failure_sql(c)}"
    for c in convert.USER_COLUMNS
)

# Reference SQL (DuckDB): lines that convert leniently, typed; text columns exactly as given.
CONVERT_USER_TYPES_SQL = (
    "SELECT file_name, line_number, " + ", ".join(convert.value_sql(c) for c in convert.USER_COLUMNS)
    + " FROM user_signups WHERE NOT (" + " OR ".join(convert.failure_sql(c, lenient=True) for c in convert.USER_COLUMNS) + ")"
)

# DuckDB spelling of the Unicode white space used by the text rules.
_WS_SQL = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _standard_sql(c: str) -> str:
    if c == "email":
        return f"nullif(lower({_trim_sql(c)}), '') AS email"
    if c == "postal_code":
        return f"nullif(upper({_trim_sql(c)}), '') AS postal_code"
    if c == "gender":
        g = f"lower({_trim_sql(c)})"
        return f"CASE WHEN {g} IN ('f', 'female') THEN 'F' WHEN {g} IN ('m', 'male') THEN 'M' END AS gender"
    return f"nullif(regexp_replace({_trim_sql(c)}, '{_WS_SQL}+', ' ', 'g'), '') AS {c}"


_STANDARDIZED = ["first_name", "last_name", "email", "gender", "state", "street_address", "postal_code", "city", "country"]

# Reference SQL (DuckDB): standardized user text.
STANDARDIZE_USERS_SQL = "SELECT id, " + ", ".join(_standard_sql(c) for c in _STANDARDIZED) + " FROM site_users"

# Reference SQL (DuckDB): convert leniently, standardize, require id and created_at, keep the latest line per id.
STAGE_NEW_USERS_SQL = (
    "WITH typed AS (" + CONVERT_USER_TYPES_SQL + "),\n"
    "std AS (SELECT file_name, line_number, "
    + ", ".join(_standard_sql(c) if c in _STANDARDIZED else c for c in convert.USER_COLUMNS)
    + " FROM typed),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_number DESC) AS rn FROM std "
    "WHERE id IS NOT NULL AND created_at IS NOT NULL)\n"
    "SELECT " + ", ".join(convert.USER_COLUMNS) + " FROM ranked WHERE rn = 1"
)

_HISTORY = ", ".join(_standard_sql(c) if c in _STANDARDIZED else c for c in convert.USER_COLUMNS)
_RECORD = "row(" + ", ".join(convert.USER_COLUMNS) + ")"

# Reference SQL (DuckDB): numbers every record that differs from the user's one before.
USER_HISTORY_SQL = f"""
WITH typed AS ({CONVERT_USER_TYPES_SQL}),
l AS (SELECT CASE WHEN regexp_full_match(file_name, 'users_[0-9]{{8}}_[0-9]{{4}}_[0-9]{{3}}[.]csv') THEN try_strptime(substr(file_name, 7, 13), '%Y%m%d_%H%M') END AS sent,
             file_name, line_number, {_HISTORY} FROM typed),
k AS (SELECT *, row_number() OVER (PARTITION BY id, sent ORDER BY file_name DESC, line_number DESC) AS n FROM l WHERE id IS NOT NULL AND sent IS NOT NULL),
r AS (SELECT NULL AS sent, {_HISTORY} FROM site_users UNION ALL SELECT sent, {", ".join(convert.USER_COLUMNS)} FROM k WHERE n = 1),
c AS (SELECT *, {_RECORD} IS DISTINCT FROM lag({_RECORD}) OVER (PARTITION BY id ORDER BY sent NULLS FIRST) AS changed FROM r)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, sent AS valid_from, lead(sent) OVER w AS valid_to, {", ".join(convert.USER_COLUMNS[1:])}
FROM c WHERE changed WINDOW w AS (PARTITION BY id ORDER BY sent NULLS FIRST)
"""
