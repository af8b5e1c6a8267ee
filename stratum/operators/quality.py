"""Reusable data-quality checks. Each returns the offending rows: empty means pass.

All checks but the search for repeated rows are filters, projections and partial
aggregations, so they run in the scan stage or with a map-side combine before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import has_padding

# Rows that one task holds to find repeats: some 150 MB for sales lines.
TASK_ROWS = 1 << 18
# Hash buckets in which rows repeated very often are looked for. One bucket has few distinct rows.
ROW_BUCKETS = 1 << 16


def duplicate_or_null_keys(df: DataFrame, key: str | Column, count_name: str = "row_count") -> DataFrame:
    """Keys occurring more than once, plus the NULL group whenever it exists, with counts."""
    k = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else "key"
    counts = df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(name).isNull())


def repeated_groups(
    df: DataFrame, columns: Sequence[str], count_name: str = "copies", task_rows: int = TASK_ROWS
) -> DataFrame:
    """Groups of rows identical in ``columns`` (NULL equals NULL) that occur more than once.

    Where most rows differ, counting before the shuffle saves nothing and holds all rows of a
    scan task in memory. So rows are shuffled first, about ``task_rows`` to a task, and counted
    where equal ones meet. Only rows in hash buckets larger than that, found in a first pass,
    are counted before the shuffle as well: a row repeated very often cannot swamp a task.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(ROW_BUCKETS))
    large = df.groupBy(bucket.alias("bucket")).count().where(F.col("count") > task_rows).collect()
    often = bucket.isin([r["bucket"] for r in large])
    tasks = df.count() // task_rows + 1

    def repeats(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)

    return repeats(df.where(~often).repartition(tasks, *columns)).unionByName(repeats(df.where(often)))


def padded_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed text column carries leading or trailing spaces."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(has_padding(c), F.lit(False))
    return df.where(cond)


def negative_or_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or below zero; zero passes."""
    return df.where(F.col(column).isNull() | (F.col(column) < 0))


def out_of_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where, for any pair, the earlier column is later than the later one.

    A comparison involving NULL is not true, so missing dates never trigger.
    """
    cond = F.lit(False)
    for earlier, later in pairs:
        cond = cond | F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
    return df.where(cond)


def outside_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Distinct values earlier than ``low`` or later than ``high``; NULL is not reported."""
    c = F.col(column)
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return df.where((c < lo) | (c > hi)).select(column).distinct()


def equals_any(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose value is one of ``values`` (placeholders and the like)."""
    return df.where(F.col(column).isin(list(values)))


def compact_date_offenders(df: DataFrame, columns: Sequence[str], low: int, high: int) -> DataFrame:
    """Compact date texts that are out of shape or out of range, by column and value.

    A non-NULL value offends when it is not all digits, is not 8 long, or read as a
    number is 0 or less, below ``low`` or above ``high``. Calendar validity is not
    tested. Returns column_name, bad_value and rows.
    """
    melted = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))
                    for c in columns
                ]
            )
        ).alias("__v")
    ).select("__v.column_name", "__v.bad_value")
    v = F.col("bad_value")
    number = v.try_cast("bigint")
    bad = (
        ~v.rlike(r"^[0-9]+\z")
        | (F.length(v) != 8)
        | (number <= 0)
        | (number > F.lit(high))
        | (number < F.lit(low))
    )
    return (
        melted.where(v.isNotNull() & F.coalesce(bad, F.lit(True)))
        .groupBy("column_name", "bad_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
