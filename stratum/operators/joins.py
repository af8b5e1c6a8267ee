"""Join operators: enrichment, skew-aware lookups, NOT IN and orphan detection.

Text keys are compared in their match form (upper case, trailing spaces removed),
computed once per side as a join column so Spark shuffles on it directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pieces over which rows with a NULL key (which match nothing) are spread.
NULL_SPREAD = 64
# A lookup table of at most so many narrow rows is copied to every executor: some 200 MB.
BROADCAST_ROWS = 2_000_000


def few_rows(df: DataFrame) -> bool:
    """Whether a lookup table of narrow rows can be broadcast. It is counted, so it should be stored.

    Adaptive execution finds this out only after it has shuffled both sides of a join.
    """
    return df.count() <= BROADCAST_ROWS


def broadcast_if_few(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if few_rows(df) else df


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """The non-NULL values of ``key`` that hold more than one shuffle partition's share of the rows.

    Returns ``key`` and ``__splits``, the number of pieces that bring a value's rows down
    to such a share. Fewer values than partitions can exceed it, so the list is small at
    any input size. Values and total are counted in one pass with partial sums.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(key).rollup(key).agg(F.count(F.lit(1)).alias("n"), F.grouping(key).alias("all"))
    # The total, maybe the NULLs, and all values that can be hot.
    heaviest = counts.orderBy(F.col("all").desc(), F.col("n").desc()).limit(parts + 2).collect()
    share = heaviest[0]["n"] / parts if heaviest else 0
    hot = [(r[key], -int(-r["n"] // share)) for r in heaviest if not r["all"] and r[key] is not None and r["n"] > share]
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("__splits", T.IntegerType())])
    return spark.createDataFrame(hot, schema)


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, hot_side: str = "left") -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), with the rows of hot keys split.

    ``hot`` lists the hot keys of one side, as ``hot_keys`` finds them. A row of that side
    goes to the piece that a hash of its own columns gives, so a task that is run again
    sends it to the same piece; the other side's rows of the key are repeated once per
    piece. Left rows with a NULL key match nothing and are spread in the same way.

    If the right side is hot, a repeated left row is dropped where its piece holds no row
    of the key. Another piece does, since a hot key of the right side occurs there.
    """
    piece, matched, n = "__piece", "__matched", F.col("__splits")
    listed = F.broadcast(hot)  # fewer rows than shuffle partitions

    def by_row(df: DataFrame, pieces: Column) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), pieces).cast("int")

    def every() -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1))

    looked_up = right.where(F.col(key).isNotNull()).join(listed, key, "left")
    probing = left.join(listed, key, "left")
    if hot_side == "left":
        pieces = F.when(F.col(key).isNull(), F.lit(NULL_SPREAD)).otherwise(F.coalesce(n, F.lit(1)))
        probing = probing.withColumn(piece, by_row(left, pieces)).drop("__splits")
        looked_up = looked_up.withColumn(piece, every()).drop("__splits")
        joined = probing.join(looked_up, [key, piece], "left")
    else:
        probing = probing.withColumn(piece, every())
        looked_up = looked_up.withColumn(piece, by_row(right, F.coalesce(n, F.lit(1)))).drop("__splits")
        joined = probing.join(looked_up.withColumn(matched, F.lit(True)), [key, piece], "left").where(
            n.isNull() | F.col(matched)
        )
    return joined.select(*left.columns, *[c for c in right.columns if c != key])


def not_in_rows(child: DataFrame, child_key: Column, parent_keys: Column, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose key is NOT IN the parent's keys, with SQL three-valued logic.

    A NULL child key is never returned, and a single NULL parent key makes the whole
    result empty. Whether the parent has a NULL key is settled first by a bounded
    lookup (it stops at the first NULL); the rest is an anti join on the non-NULL
    keys, so the parent is never broadcast whole.
    """
    if parent.where(parent_keys.isNull()).limit(1).count() > 0:
        return child.limit(0)
    keyed = child.withColumn("__ck", child_key)
    parents = parent.select(parent_keys.alias("__ck")).where(F.col("__ck").isNotNull()).distinct()
    return keyed.where(F.col("__ck").isNotNull()).join(parents, "__ck", "left_anti").drop("__ck")


def orphan_keys(
    child: DataFrame,
    value: str,
    child_match: Column,
    parent: DataFrame,
    parent_match: Column,
    count_name: str = "rows",
    include_null: bool = False,
) -> DataFrame:
    """Distinct child values with no parent, with how many child rows carry each.

    Rows are compared on their match forms (``child_match`` against ``parent_match``)
    and reported by the exact ``value``. NULL parent keys do not hide orphans. A
    NULL child value matches nothing; it is reported as its own group only with
    ``include_null``. The child rows are first reduced to one row per distinct
    value (a partial aggregation), so the anti join moves one row per value.
    """
    parents = (
        parent.select(parent_match.alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    )
    grouped = child.groupBy(F.col(value)).agg(F.count(F.lit(1)).alias(count_name))
    if not include_null:
        grouped = grouped.where(F.col(value).isNotNull())
    probe = grouped.withColumn("__ck", child_match)
    return (
        probe.join(parents, probe["__ck"] == parents["__pk"], "left_anti")
        .select(value, count_name)
    )
