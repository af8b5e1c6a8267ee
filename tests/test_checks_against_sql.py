"""Checks, profiles and reports agree with plain SQL on a second engine."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows
from stratum.plans import queries as q
from stratum.plans import expected_sql as ref

CASES = [
    (q.check_customer_keys, ref.CHECK_CUSTOMER_KEYS_SQL),
    (q.check_product_keys, ref.CHECK_PRODUCT_KEYS_SQL),
    (q.check_customer_key_whitespace, ref.CHECK_CUSTOMER_KEY_WHITESPACE_SQL),
    (q.check_product_name_whitespace, ref.CHECK_PRODUCT_NAME_WHITESPACE_SQL),
    (q.check_compact_dates, ref.CHECK_COMPACT_DATES_SQL),
    (q.check_sentinel_dates, ref.CHECK_SENTINEL_DATES_SQL),
    (q.check_sales_repeats, ref.CHECK_SALES_REPEATS_SQL),
    (q.profile_line_breaks, ref.PROFILE_LINE_BREAKS_SQL),
    (q.table_row_counts, ref.TABLE_ROW_COUNTS_SQL),
    (q.approx_value_frequencies, ref.APPROX_VALUE_FREQUENCIES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
