"""Profiles: value domains, value mappings, column statistics and heavy hitters.

Each profile is a single pass over its input with map-side combining, so the shuffle
carries one row per distinct value per task, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the HyperLogLog sketch per column: 2^14 buckets, about 0.8% relative error.
SKETCH_LG_K = 14
# Columns whose sketch estimate stays below this are recounted exactly.
EXACT_DISTINCT_BELOW = 2_000
# Values a frequent-items sketch tracks: estimates are off by at most about 0.05% of the rows.
TRACKED_VALUES = 10_000


def _melt(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and listed column: the column's name and its value as text."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("__p")).select(f"__p.{name}", f"__p.{value}")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each listed column with row counts (exact text, NULL one value)."""
    return _melt(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def value_mapping(df: DataFrame, raw: str, rule: Column) -> DataFrame:
    """Each distinct raw value beside the value ``rule`` gives it, with row counts."""
    return (
        df.groupBy(F.col(raw).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_value", rule.alias("clean_value"), "rows")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, NULL count and estimated distinct count of every column.

    One aggregation computes exact row and NULL counts and a HyperLogLog sketch per
    column (values compared as exact text). The sketches merge across tasks, so the
    pass needs no shuffle of values. Columns whose estimate is small are then
    recounted exactly on a second pass that only reads those columns, so
    low-cardinality columns are exact and high-cardinality ones stay within about
    one percent.
    """
    columns = df.columns
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"__filled{i}"))
        sketch = F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_LG_K)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"__approx{i}"))
    stats = df.agg(*aggs).first()
    rows = int(stats["__rows"])
    approx = {c: int(stats[f"__approx{i}"]) for i, c in enumerate(columns)}
    filled = {c: int(stats[f"__filled{i}"]) for i, c in enumerate(columns)}
    small = [c for c in columns if approx[c] < EXACT_DISTINCT_BELOW]
    exact: dict[str, int] = {}
    if small:
        counted = (
            _melt(df.select(*small), small)
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        exact = {r["column_name"]: int(r["n"]) for r in counted}
        exact.update({c: 0 for c in small if c not in exact})
    spark = df.sparkSession
    data = [
        (table_name, c, rows, rows - filled[c], exact.get(c, approx[c])) for c in columns
    ]
    return spark.createDataFrame(
        data,
        "table_name string, column_name string, rows bigint, nulls bigint, approx_distinct bigint",
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], k: int = 20) -> DataFrame:
    """Values holding more than 1/k of the rows, per column, with their estimated row counts.

    Values are compared as text, NULL being one value. One pass keeps a frequent-items
    sketch per column, so nothing grows with the number of distinct values. An estimate is
    never below the true count, so no such value is missed, and above it by far less than
    0.5% of the rows; it is exact for columns with fewer distinct values than are tracked.
    """
    def top(column: str) -> Column:
        return F.expr(f"approx_top_k(cast(`{column}` AS string), {2 * k}, {TRACKED_VALUES})").alias(column)

    def rows_of(column: str) -> Column:
        name = F.lit(column).alias("column_name")
        return F.transform(column, lambda x: F.struct(name, x["item"].alias("value"), x["count"].alias("approx_rows")))

    found = df.agg(F.count(F.lit(1)).alias("__rows"), *map(top, columns))
    values = found.select("__rows", F.inline(F.flatten(F.array(*map(rows_of, columns)))))
    return values.where(F.col("approx_rows") * F.lit(k) > F.col("__rows")).drop("__rows")
