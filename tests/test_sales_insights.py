"""Companions and segments on made-up sales lines, and on the small table set."""

from __future__ import annotations

import datetime as dt

import numpy as np

from comparing import norm_rows
from stratum.plans import queries as q
from stratum.plans import sales_insights
from stratum.plans.customer_keys import add_customer_keys, yearly_deliveries
from stratum.sources.feeds import read_feed

LINES = "sls_ord_num string, sls_prd_key string"


def test_bought_together(spark):
    sales = spark.createDataFrame(
        [("O1", "a"), ("o1 ", "B"), ("O1", "b "), ("O1", "C"), ("O2", "A"), ("O2", "B"), ("O3", "A"), ("O4", None), (None, "C")],
        LINES,
    )
    found = sales_insights.bought_together(sales, k=1).collect()
    # C meets A and B once each; the lower number wins.
    expected = [("A", "B", 1, 2, 2 / 3), ("B", "A", 1, 2, 1.0), ("C", "A", 1, 1, 1.0)]
    assert norm_rows(tuple(r) for r in found) == norm_rows(expected)


def test_segments_lie_around_their_means(spark, small_dir):
    rows = q.customer_segments(spark, small_dir).toPandas()
    assert rows.customer_id.is_unique and set(rows.segment) == {1, 2, 3, 4, 5}
    days = (max(rows.last_order_date) - rows.last_order_date).map(lambda d: d.days)
    points = np.log1p(np.column_stack([days, rows.orders, rows.sales_amount.clip(lower=0)]).astype(float))
    points = (points - points.mean(0)) / points.std(0)
    means = np.array([points[rows.segment == s].mean(0) for s in range(1, 6)])
    nearest = ((points[:, None] - means) ** 2).sum(2).argmin(1) + 1
    assert (nearest != rows.segment).mean() <= 0.01
    average = rows.groupby("segment").sales_amount.mean()
    assert average.is_monotonic_decreasing


def test_segments_of_no_sales(spark):
    schema = LINES + ", sls_cust_id bigint, sls_order_dt date, sls_sales int"
    assert sales_insights.customer_segments(spark.createDataFrame([], schema)).count() == 0
    same = [("O1", "A", i, dt.date(2024, 1, 1), 5) for i in range(8)]
    assert {r.segment for r in sales_insights.customer_segments(spark.createDataFrame(same, schema)).collect()} == {1}


def test_customer_keys_stay(spark, small_dir):
    wh = q.warehouse_for(spark, small_dir, "keytest")
    wh.create_layers()
    deliveries = yearly_deliveries(read_feed(spark, small_dir, "crm_cust_info"))
    kept = {}
    for year, delivery in deliveries + deliveries[:1]:
        add_customer_keys(wh, delivery, year, "customer_keys")
        keys = {r.customer_id: r.customer_key for r in wh.read("star", "customer_keys").collect()}
        assert kept.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(keys) + 1))
        kept = keys
