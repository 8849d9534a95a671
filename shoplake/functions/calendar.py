"""Date and duration expressions on zone-free (timestamp_ntz) times.

Everything here works on dates and on microsecond differences, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "year")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts) -> Column:
    """The date of a time as the integer yyyymmdd; NULL stays NULL."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = F.to_date(_col(d))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def period_start(ts, grain: str) -> Column:
    """First date of the day, week (from Monday), month or year holding a time."""
    d = F.to_date(_col(ts))
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return F.trunc(d, "MM")
    if grain == "year":
        return F.trunc(d, "YYYY")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def period_step(grain: str) -> Column:
    """The interval between consecutive period starts, for ``sequence``."""
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAY"),
        "month": F.expr("INTERVAL 1 MONTH"),
        "year": F.expr("INTERVAL 1 YEAR"),
    }[grain]


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start, end) -> Column:
    """``end - start`` in days as a fraction (86,400 seconds a day); negative kept."""
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def calendar_days(start, end) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def age_band(age) -> Column:
    """Ten-year band as text, '0-9', '10-19', ...; NULL for NULL or negative ages."""
    a = _col(age).cast("int")
    lo = (F.floor(a / 10) * 10).cast("int")
    return F.when(a >= 0, F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))


def ntz_lit(value) -> Column:
    """A zone-free timestamp literal from a datetime or ISO text; NULL for None.

    The value goes through text, so it never passes the session time zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
