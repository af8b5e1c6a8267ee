"""Staged, silver and gold queries agree with straightforward SQL on a second engine."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows
from stratum.plans import queries as q
from stratum.plans import expected_sql as ref

CASES = [
    (q.staged_sales_load, ref.STAGED_SALES_SQL, ()),
    (q.sales_quarantine, ref.SALES_QUARANTINE_SQL, ()),
]


@pytest.mark.parametrize("query,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, query, sql, drop):
    assert_same_rows(query(spark, small_dir), small_dir, sql, drop)


@pytest.mark.parametrize("query,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, query, sql, drop):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql, drop)
