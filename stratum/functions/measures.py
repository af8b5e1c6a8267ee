"""Repair rules for sales amount, quantity and price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import col_of


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero, NULL when the divisor is 0 or NULL.

    A quotient that does not fit an int is NULL too.
    """
    wide = col_of(a).cast("bigint"), F.nullif(col_of(b), F.lit(0)).cast("bigint")
    return F.call_function("div", *wide).try_cast("int")


def repaired_sales(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Sales becomes ``qty * |price|`` when missing, not positive, or not equal to it.

    The product is exact; where it does not fit an int, the repaired value is NULL.
    """
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= F.lit(0)) | (s != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(s)


def repaired_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Price becomes ``sales div qty`` when missing or not positive; reads the original sales."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    bad = p.isNull() | (p <= F.lit(0))
    return F.when(bad, int_div(s, q)).otherwise(p)


def measures_inconsistent(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """True when a value is NULL or not positive, or sales differs from quantity times price."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    product = q.cast("bigint") * p.cast("bigint")
    return F.coalesce(
        s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0) | (s != product),
        F.lit(True),
    )
