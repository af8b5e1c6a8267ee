"""Date and number rules for text delivered by the source systems."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import col_of

# The earliest year a compact date may carry; earlier years are treated as invalid.
MIN_COMPACT_YEAR = 1753


def compact_date(c: Column | str) -> Column:
    """Read ``yyyyMMdd`` text as a date.

    Valid only when the text is exactly eight digits (no spaces) forming a real
    calendar date in year 1753 or later; anything else gives NULL.
    """
    s = col_of(c)
    parts = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    parsed = parts.try_cast("date")
    ok = s.rlike(r"^[0-9]{8}\z") & (F.year(parsed) >= F.lit(MIN_COMPACT_YEAR))
    return F.when(ok, parsed)


def compact_date_problem(c: Column | str) -> Column:
    """Why compact date text is invalid: 'missing', 'format' or 'calendar'; NULL when valid."""
    s = col_of(c)
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(~s.rlike(r"^[0-9]{8}\z"), F.lit("format"))
        .when(compact_date(s).isNull(), F.lit("calendar"))
    )


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Text with surrounding spaces removed, read as an optional sign then digits; else NULL.

    ``'x'``, ``''`` and NULL give NULL and ``' 11023'`` gives 11023. A value too large
    for the type also gives NULL.
    """
    s = F.trim(col_of(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(type_name))


def null_if_after(c: Column | str, as_of: _dt.date | Column) -> Column:
    """NULL for a date later than ``as_of``; older dates are kept however old."""
    d = col_of(c)
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(d > limit, F.lit(None).cast("date")).otherwise(d)


def null_if_in(c: Column | str, values) -> Column:
    """NULL when the value equals one of ``values`` (placeholder dates and the like)."""
    v = col_of(c)
    return F.when(v.isin(list(values)), F.lit(None).cast(_type_of_first(values))).otherwise(v)


def _type_of_first(values) -> str:
    first = next(iter(values), None)
    if isinstance(first, _dt.datetime):
        return "timestamp"
    if isinstance(first, _dt.date):
        return "date"
    if isinstance(first, int):
        return "bigint"
    return "string"
