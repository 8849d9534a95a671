"""Text clean-up expressions: trimming, white-space folding, case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (spaces, tabs, line breaks, no-break and ideographic spaces).
_WS = r"(?U)\s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(F.length(c) > 0, c)


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def squish(c) -> Column:
    """Trim and replace every inner run of white space by one space; blank becomes NULL."""
    return blank_to_null(F.regexp_replace(strip(c), rf"{_WS}+", " "))


def clean_lower(c) -> Column:
    return blank_to_null(F.lower(strip(c)))


def clean_upper(c) -> Column:
    return blank_to_null(F.upper(strip(c)))


def normalized_type(c) -> Column:
    """Event types compared without case or surrounding spaces."""
    return F.lower(F.trim(_col(c)))


def gender_code(c) -> Column:
    """'F' for f/female, 'M' for m/male (any case, spaces around), else NULL."""
    g = F.lower(strip(c))
    return F.when(g.isin("f", "female"), F.lit("F")).when(g.isin("m", "male"), F.lit("M"))


def over_limit(c, limit: int | None) -> Column:
    """True when the text is longer than ``limit`` characters, trailing spaces not counted."""
    if limit is None:
        return F.lit(False)
    return F.coalesce(F.length(F.rtrim(_col(c))) > limit, F.lit(False))
