"""Distributed operators equal their straightforward single-task versions."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

from pyspark.sql import functions as F

from comparing import norm_rows
from stratum.operators.joins import hot_keys, salted_left_join
from pyspark.sql import Window

from stratum.operators.keys import dense_key, next_in_key
from stratum.operators.quality import compact_date_offenders, duplicate_or_null_keys, padded_rows, repeated_groups
from stratum.plans import queries as q


def _random_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice([None] + list(range(0, 5000, 7))),
            rng.choice([None, "", "a", "ab", "abc", "b", "B", "ba", "z", "éa"]),
            rng.choice([None, 1, 2, 3]),
        ))
    rows += rows[: n // 10]  # exact repeats
    return rows


def test_dense_key_matches_global_numbering_under_any_partitioning(spark):
    rows = _random_rows(3000, 7)
    base = spark.createDataFrame(rows, "a bigint, b string, c int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    # NULLs first, text in binary (UTF-8 byte) order, as the global numbering sorts.
    expected = sorted(rows, key=lambda r: tuple(
        (0, 0) if v is None else (1, v.encode() if isinstance(v, str) else v) for v in r))
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        variants = [dense_key(df, "k", order), dense_key(df, "k", order, slots=5)]
        for keyed in variants:
            got = keyed.collect()
            assert sorted(r["k"] for r in got) == list(range(1, len(rows) + 1))
            by_key = {r["k"]: (r["a"], r["b"], r["c"]) for r in got}
            assert [by_key[i + 1] for i in range(len(rows))] == expected


def test_dense_key_splits_a_hot_sort_key(spark):
    # A third of the rows share one sort key (identical copies): they still spread over ranges.
    rows = [(7, "same")] * 900 + [(i, f"v{i}") for i in range(1800)]
    df = spark.createDataFrame(rows, "a bigint, b string")
    keyed = dense_key(df, "k", [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], slots=8)
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1, len(rows) + 1))
    hot = keyed.where("b = 'same'").select("k")
    # Seven smaller keys (a = 0..6) come first, then the 900 copies, then (7, 'v7').
    assert hot.agg(F.min("k"), F.max("k")).first() == (8, 907)


def test_next_in_key_matches_a_plain_lead(spark):
    rng = random.Random(11)
    # One key holds a third of the rows; there are ties, repeated rows and NULL keys.
    rows = [("HOT", rng.randrange(50), rng.randrange(5)) for _ in range(600)]
    rows += [(rng.choice(["a", "b", None, "c "]), rng.randrange(50), rng.randrange(5)) for _ in range(1200)]
    df = spark.createDataFrame(rows, "k string, d int, i int")
    order = [F.col("d").asc_nulls_first(), F.col("i").asc_nulls_first()]
    plain = df.withColumn("nxt", F.lead("d").over(Window.partitionBy(F.upper(F.rtrim("k"))).orderBy(*order)))
    for slots in (1, 4, 16):
        got = next_in_key(df, F.upper(F.rtrim("k")), order, "d", "nxt", slots=slots)
        assert got.columns == ["k", "d", "i", "nxt"]
        assert norm_rows(got.collect()) == norm_rows(plain.collect())


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(3)
    # A hot key holding a third of the probe rows, repeated keys on the lookup side, NULL keys.
    left = [(rng.choice(["hot"] * 5 + ["a", "b", "c", None, "d", "e", "f", "g", "h"]), i) for i in range(3000)]
    right = [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), ("b", 5), (None, 6), ("zz", 7)]
    ldf = spark.createDataFrame(left, "k string, v int")
    rdf = spark.createDataFrame(right, "k string, w int")
    many = spark.createDataFrame([("hot", 100 + i) for i in range(400)] + right, "k string, w int")
    nothing = hot_keys(ldf.limit(0), "k")
    assert nothing.count() == 0
    for looked_up in (rdf, many):
        plain = norm_rows(ldf.join(looked_up, "k", "left").select("k", "v", "w").collect())
        for hot, side in (
            (hot_keys(ldf, "k", 10), "left"), (hot_keys(looked_up, "k", 10), "right"), (nothing, "left"), (nothing, "right"),
        ):
            salted = salted_left_join(ldf, looked_up, "k", hot, side)
            assert norm_rows(salted.select("k", "v", "w").collect()) == plain


def test_every_hot_key_is_split(spark):
    """Forty keys exceed a partition's share; the small ones do not."""
    rows = spark.range(40 * 100).selectExpr("id % 40 k").union(spark.range(1000, 1100).toDF("k"))
    hot = {r["k"]: r["__splits"] for r in hot_keys(rows, "k", 50).collect()}
    assert hot == {k: 2 for k in range(40)}


def test_pieces_and_keys_do_not_depend_on_the_order_of_rows(spark):
    rows = [(i % 7, f"v{i % 50}") for i in range(600)]
    lookup = spark.createDataFrame([(i, i) for i in range(7)], "k bigint, w int")
    seen = []
    for turned in (rows, rows[::-1]):
        df = spark.createDataFrame(turned, "k bigint, v string").repartition(3)
        joined = salted_left_join(df, lookup, "k", hot_keys(df, "k", 20))
        assert "rand(" not in joined._jdf.queryExecution().toString()
        keyed = dense_key(df, "n", [F.col("k")], slots=4)
        seen.append((norm_rows(joined.collect()), norm_rows(keyed.collect())))
    assert seen[0] == seen[1]


def test_checks_fire_on_violations(spark):
    df = spark.createDataFrame([(1, " a"), (1, "b "), (None, "c"), (2, "d\t")], "id bigint, t string")
    assert sorted(duplicate_or_null_keys(df, "id").collect(), key=str) == sorted(
        [(1, 2), (None, 1)], key=str)
    assert [r["t"] for r in padded_rows(df, ["t"]).collect()] == [" a", "b "]
    dates = spark.createDataFrame([("20230231",), ("2023013",), ("0",), ("20600101",), ("abc",), (None,)], "d string")
    bad = {r["bad_value"] for r in compact_date_offenders(dates, ["d"], 19000101, 20500101).collect()}
    assert bad == {"2023013", "0", "20600101", "abc"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_gold_plans_stay_distributed(spark, small_dir):
    for df in (q.dim_customers(spark, small_dir), q.dim_products(spark, small_dir), q.fact_sales(spark, small_dir)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-bucket count table is gathered in one task.
                below = "\n".join(lines[i + 1:i + 4])
                assert "HashAggregate" in below, plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(q.check_customer_key_whitespace(spark, small_dir))
    assert "ReadSchema: struct<cst_key:string>" in plan
    plan = _plan(q.check_sentinel_dates(spark, small_dir))
    assert "PushedFilters: [In(prd_end_dt" in plan


def test_cluster_settings_scale_with_input():
    from stratum.session import cluster_settings

    small = cluster_settings(input_bytes=10 * 2**20, total_cores=8)
    large = cluster_settings(input_bytes=100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_repeated_rows_are_found_however_often_they_occur(spark):
    rows = _random_rows(2000, 11) + [(1, "often", None)] * 700 + [(None, None, None)] * 300
    df = spark.createDataFrame(rows, "a bigint, b string, c int").repartition(5)
    expected = [(*row, n) for row, n in Counter(rows).items() if n > 1]
    for task_rows in (50, 1 << 18):
        found = repeated_groups(df, df.columns, task_rows=task_rows)
        assert norm_rows(found.collect()) == norm_rows(expected)


def test_rows_are_not_held_for_counting_before_they_are_shuffled(spark):
    """Where most rows differ, counts made in the scan tasks would hold all their rows in memory."""
    df = spark.createDataFrame([(n, str(n)) for n in range(100)], "a bigint, b string")
    plan = repeated_groups(df, df.columns)._jdf.queryExecution().executedPlan().toString()
    counted, scanned = plan.split("Exchange", 1)
    assert "HashAggregate" in counted and "HashAggregate" not in scanned
