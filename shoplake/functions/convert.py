"""Text-to-type conversion of the arriving new-user files.

Two modes. Strict (the loader's rules): integers are digits only, ages fit a
smallint, coordinates are decimal numbers, times start with a full date
YYYY-MM-DD, optionally a time hh:mm:ss with up to six fraction digits, and any
zone text after it is ignored rather than applied. Lenient (staging) also
accepts integers with a zero fraction, such as '34.0', and spaces before a date.
Spaces around numbers are allowed in both; an empty string is never a number; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from .text import over_limit

_INT_STRICT = r"^\s*[+-]?[0-9]+\s*$"
_INT_LENIENT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?"
    r"(?:\s*(?:[+-][0-9]{2}(?::?[0-9]{2})?|[A-Za-z][A-Za-z0-9/_+:-]*))?\s*$"
)
_TIMESTAMP_LENIENT = _TIMESTAMP.replace("^", r"^\s*", 1)

USER_COLUMNS = model.columns("site_users")
_USER_TYPES = {c.split()[0]: c.split()[1] for c in model.SCHEMAS["site_users"].split(", ")}
TEXT_COLUMNS = [c for c in USER_COLUMNS if _USER_TYPES[c] == "STRING"]


def convert_column(name: str, lenient: bool = False) -> tuple[Column, Column]:
    """(typed value, failed flag) for one site_users column read as text."""
    c = F.col(name)
    kind = _USER_TYPES[name]
    if kind in ("BIGINT", "SMALLINT"):
        pattern = _INT_LENIENT if lenient else _INT_STRICT
        digits = F.regexp_replace(F.trim(c), r"\.0*$", "")
        value = F.when(c.rlike(pattern), digits.try_cast(kind.lower()))
    elif kind == "DOUBLE":
        value = F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double"))
    elif kind == "TIMESTAMP_NTZ":
        pattern = _TIMESTAMP_LENIENT if lenient else _TIMESTAMP
        day = F.regexp_extract(c, pattern, 1)
        clock = F.regexp_extract(c, pattern, 2)
        text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
        value = F.when(c.rlike(pattern), text.try_cast("timestamp_ntz"))
    else:
        value = c
        failed = over_limit(c, model.text_limit(name))
        return value.alias(name), failed
    failed = c.isNotNull() & value.isNull()
    return value.alias(name), failed


def failing_columns(lenient: bool = False) -> Column:
    """Array of the names of columns that fail to convert, in table order."""
    flags = [F.when(convert_column(c, lenient)[1], F.lit(c)) for c in USER_COLUMNS]
    return F.array_compact(F.array(*flags))


def typed_users(lines: DataFrame, lenient: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with every site_users column converted, plus ``failed_columns``."""
    typed = [convert_column(c, lenient)[0] for c in USER_COLUMNS]
    return lines.select(*keep, *typed, failing_columns(lenient).alias("failed_columns"))


def failure_sql(name: str, lenient: bool = False) -> str:
    """DuckDB condition true when a site_users text field fails conversion (the rules above)."""
    kind = _USER_TYPES[name]
    c = name
    if kind in ("BIGINT", "SMALLINT"):
        pattern = _INT_LENIENT if lenient else _INT_STRICT
        digits = f"regexp_replace(trim({c}), '\\.0*$', '')"
        return f"({c} IS NOT NULL AND (NOT regexp_matches({c}, '{pattern}') OR try_cast({digits} AS {kind}) IS NULL))"
    if kind == "DOUBLE":
        return f"({c} IS NOT NULL AND (NOT regexp_matches({c}, '{_DECIMAL}') OR try_cast(trim({c}) AS DOUBLE) IS NULL))"
    if kind == "TIMESTAMP_NTZ":
        pattern = _TIMESTAMP_LENIENT if lenient else _TIMESTAMP
        day = f"regexp_extract({c}, '{pattern}', 1)"
        clock = f"regexp_extract({c}, '{pattern}', 2)"
        text = f"{day} || ' ' || CASE WHEN {clock} = '' THEN '00:00:00' ELSE {clock} END"
        return f"({c} IS NOT NULL AND (NOT regexp_matches({c}, '{pattern}') OR try_cast({text} AS TIMESTAMP) IS NULL))"
    limit = model.text_limit(name)
    return f"coalesce(length(rtrim({c}, ' ')) > {limit}, false)"


def value_sql(name: str) -> str:
    """DuckDB expression converting one site_users text field (used where it does not fail)."""
    kind = _USER_TYPES[name]
    c = name
    if kind in ("BIGINT", "SMALLINT"):
        return f"try_cast(regexp_replace(trim({c}), '\\.0*$', '') AS {kind}) AS {c}"
    if kind == "DOUBLE":
        return f"try_cast(trim({c}) AS DOUBLE) AS {c}"
    if kind == "TIMESTAMP_NTZ":
        day = f"regexp_extract({c}, '{_TIMESTAMP_LENIENT}', 1)"
        clock = f"regexp_extract({c}, '{_TIMESTAMP_LENIENT}', 2)"
        return f"try_cast({day} || ' ' || CASE WHEN {clock} = '' THEN '00:00:00' ELSE {clock} END AS TIMESTAMP) AS {c}"
    return c
