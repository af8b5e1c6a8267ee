"""Approximate and open-ended queries hold their guarantees against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest

from comparing import duck_rows
from stratum.plans import queries as q

FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_column_profile_accuracy(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    got = {(r["table_name"], r["column_name"]): r for r in q.approx_column_profile(spark, feed_dir).collect()}
    for table in FEEDS:
        names, _ = duck_rows(feed_dir, f"SELECT * FROM {table} LIMIT 0")
        exprs = ", ".join(
            f"count(*) - count({c}) AS n_{c}, count(DISTINCT CAST({c} AS VARCHAR)) AS d_{c}" for c in names
        )
        _, rows = duck_rows(feed_dir, f"SELECT count(*) AS rows, {exprs} FROM {table}")
        values = rows[0]
        total = values[0]
        for i, c in enumerate(names):
            nulls, distinct = values[1 + 2 * i], values[2 + 2 * i]
            r = got[(table, c)]
            assert r["rows"] == total and r["nulls"] == nulls, (table, c)
            if distinct <= 1000:
                assert r["approx_distinct"] == distinct, (table, c, r["approx_distinct"], distinct)
            else:
                assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct, (table, c)


def test_value_frequencies_report_every_heavy_value(spark, mid_dir):
    got = {(r["column_name"], r["value"]): r["approx_rows"] for r in q.approx_value_frequencies(spark, mid_dir).collect()}
    _, rows = duck_rows(mid_dir, "SELECT count(*) FROM crm_sales_details")
    total = rows[0][0]
    for column in ("sls_cust_id", "sls_prd_key"):
        _, counts = duck_rows(mid_dir, f"SELECT {column}, count(*) FROM crm_sales_details GROUP BY 1")
        for value, n in counts:
            if n * 20 > total:
                assert abs(got[(column, value)] - n) <= 0.005 * total
        assert sum(1 for c, _ in got if c == column) <= 40


def test_preview_rows_are_table_rows(spark, odd_dir):
    preview = [tuple(r) for r in q.preview_rows(spark, odd_dir).collect()]
    _, table = duck_rows(odd_dir, "SELECT * FROM crm_sales_details")
    assert len(preview) == min(10, len(table))
    available = Counter(table)
    for row, k in Counter(preview).items():
        assert available[row] >= k
