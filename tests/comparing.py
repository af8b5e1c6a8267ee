"""Comparing rows: as multisets, and with what DuckDB returns over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

FEED_TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "feed_lines",
)


def duck_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with each feed table registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(feed_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, feed_dir: str, sql: str, drop=()):
    """The Spark frame and the SQL give the same multiset of rows (and column names)."""
    frame = df.drop(*drop) if drop else df
    names, expected = duck_rows(feed_dir, sql)
    assert frame.columns == names, (frame.columns, names)
    got = norm_rows(tuple(r) for r in frame.collect())
    want = norm_rows(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
