"""Row numbering operators: newest row per key, version end dates, dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import shared_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; rows with a NULL key are dropped.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle,
    so each map task forwards at most one row per key and a hot key cannot swamp
    the task that finishes it.
    """
    rn = "__latest_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def _in_ranges(df: DataFrame, order: Sequence[Column], slots: int | None) -> DataFrame:
    """The distinct rows with their number of copies, range-partitioned on ``order``.

    Copies are counted first, so rows repeated very often cannot fill a range. Rows that
    tie are told apart by a hash of their columns, so the same rows get the same ranges
    whatever order they come in.
    """
    n = slots or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return merged.withColumn("__tie", F.xxhash64(*df.columns)).repartitionByRange(n, *order, F.col("__tie"))


def _ranged(df: DataFrame, order: Sequence[Column], slots: int | None) -> DataFrame:
    """The rows of ``_in_ranges``, each with its ``__range``, which the checkpoint fixes."""
    shared_dir(df.sparkSession)
    return _in_ranges(df, order, slots).withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)


def next_in_key(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    value: str,
    name: str,
    slots: int | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row with the same ``key`` under ``order``.

    The last row of each key gets NULL; NULL keys form one key, as in SQL windows.
    A window partitioned by the key alone would put all versions of one key in one
    task. Instead distinct rows are range-partitioned on key and order. Within each
    (range, key) the next row is a plain ``lead``; the last row of a range takes the
    first value of the key's next range, looked up in a small table with one row per
    (range, key). Of repeated rows, all but the last are followed by their own copy.
    """
    kn, kv = "__key_null", "__key_value"
    keyed = df.withColumn("__key", key).select(
        *df.columns, F.col("__key").isNull().alias(kn), F.coalesce(F.col("__key").cast("string"), F.lit("")).alias(kv)
    )
    ranged = _ranged(keyed, [F.col(kn).desc(), F.col(kv), *order], slots)
    group = ["__range", kn, kv]
    in_group = Window.partitionBy(*group).orderBy(*order, F.col("__tie"))
    local = ranged.select(
        "*",
        F.lead(value).over(in_group).alias("__next_local"),
        F.lead(F.lit(True)).over(in_group).isNull().alias("__last"),
        F.row_number().over(in_group).alias("__pos"),
    )
    firsts = local.where(F.col("__pos") == 1).select(*group, F.col(value).alias("__first"))
    carry = firsts.select(
        *group, F.lead("__first").over(Window.partitionBy(kn, kv).orderBy("__range")).alias("__carry")
    )
    copies = local.join(carry, group, "left").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    after = F.when(F.col("__copy") < F.col("__copies"), F.col(value)).when(F.col("__last"), F.col("__carry"))
    return copies.select(*df.columns, after.otherwise(F.col("__next_local")).alias(name))


def dense_key(df: DataFrame, name: str, order: Sequence[Column] | None = None, slots: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N without gaps following ``order``, however skewed the keys.

    A window with no partition would move every row to one task. Instead distinct rows
    are range-partitioned on the sort key, sorted within each range and numbered there,
    repeated rows one after another. The rows of each range are counted and turned into
    running offsets (one row per range, so the broadcast table has at most ``slots`` rows).
    A row's key is its range offset plus its place in the range. Without an ``order`` rows
    are numbered where they lie, without a shuffle.
    """
    shared_dir(df.sparkSession)
    placed = df
    if order is not None:
        ranged = _in_ranges(df, order, slots).sortWithinPartitions(*order, "__tie")
        placed = ranged.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    numbered = (
        placed.select(*df.columns, F.monotonically_increasing_id().alias("__id"))  # the range, then the place in 33 bits
        .checkpoint(eager=True)
        .withColumn("__range", F.shiftright("__id", 33))
    )
    counts = numbered.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset"))
    key = F.col("__offset") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(F.broadcast(offsets), "__range").select(key.cast("bigint").alias(name), *df.columns)
