"""Building blocks shared by the analytics plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import ntz_lit, period_step


def scalar(df: DataFrame, expr: Column):
    """One aggregate value (e.g. the latest time in a table) brought to the driver.

    Used for defaults such as ``as_of``; turning it into a literal lets the
    filters that use it reach the Parquet scan.
    """
    return df.agg(expr).first()[0]


def ts_lit(value) -> Column:
    return ntz_lit(value)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event id. Rows sharing an id are identical copies, so any copy may stand."""
    return events.dropDuplicates(["id"])


def period_spine(periods: DataFrame, grain: str, name: str = "period_start") -> DataFrame:
    """Every period start from the first to the last in ``periods``, gaps included.

    The spine is generated from two values, so its size follows the calendar,
    not the data.
    """
    bounds = periods.agg(F.min(name).alias("_lo"), F.max(name).alias("_hi"))
    return bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", period_step(grain))).alias(name)
    )


def ratio(num, den) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
