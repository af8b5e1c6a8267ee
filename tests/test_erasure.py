"""Erased customers against a plain computation over the same warehouse before erasure."""

from __future__ import annotations

import uuid

import pytest

from comparing import norm_rows, rows_of
from stratum.plans import jobs
from stratum.plans.erasure import erase_inactive_customers, inactive_customers
from stratum.plans.queries import warehouse_for
from stratum.sources.feeds import read_feeds

PERSONAL = {"cst_firstname", "cst_lastname", "bdate", "first_name", "last_name", "birthdate"}


def code_of(text):
    return None if text is None else text.rstrip(" ").upper()


def plain_inactive(customers, sales):
    """Ids and codes of inactive customers, row by row."""
    latest = max(s.sls_order_dt for s in sales if s.sls_order_dt)
    since = latest.replace(year=latest.year - 3)
    buyers = {s.sls_cust_id for s in sales if s.sls_order_dt and s.sls_order_dt > since}
    active = {code_of(c.cst_key) for c in customers if c.cst_id in buyers} - {None}
    gone = [c for c in customers if c.cst_id not in buyers and code_of(c.cst_key) not in active]
    return {c.cst_id for c in gone}, {code_of(c.cst_key) for c in gone} - {None}


def plainly_erased(rows, ids, codes):
    out = []
    for row in rows:
        r = row.asDict()
        code = r.get("cst_key") or r.get("customer_number") or r.get("cid")
        if "cid" in r and code and "NAS" in code.upper():
            code = code[3:]
        if r.get("cst_id", r.get("customer_id")) in ids or code_of(code) in codes:
            r = {k: None if k in PERSONAL else v for k, v in r.items()}
        out.append(tuple(r.values()))
    return norm_rows(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_erases_in_every_layer(spark, request, folder):
    feed_dir = request.getfixturevalue(folder)
    wh = warehouse_for(spark, feed_dir, f"erasure_{uuid.uuid4().hex[:8]}")
    jobs.run_warehouse(wh, read_feeds(spark, feed_dir))
    tables = [(layer, t) for layer in ("bronze", "silver") for t in ("crm_cust_info", "erp_cust_az12")]
    tables.append(("gold", "dim_customers"))
    before = {t: wh.read(*t).collect() for t in tables}
    fact = norm_rows(wh.read("gold", "fact_sales").collect())
    ids, codes = plain_inactive(before["silver", "crm_cust_info"], wh.read("silver", "crm_sales_details").collect())
    assert ids and len(ids) < len(before["silver", "crm_cust_info"])
    expected = {t: plainly_erased(rows, ids, codes) for t, rows in before.items()}
    for _ in range(2):  # another run changes nothing
        found = erase_inactive_customers(wh)
        assert norm_rows(found.collect()) == expected["gold", "dim_customers"]
        assert {t: norm_rows(wh.read(*t).collect()) for t in tables} == expected
    assert norm_rows(wh.read("gold", "fact_sales").collect()) == fact
    # Loading silver and gold anew brings nothing back.
    jobs.load_silver(wh, jobs.Run.start())
    jobs.publish_gold(wh)
    for row in wh.read("gold", "dim_customers").collect():
        if row.customer_id in ids:
            assert (row.first_name, row.last_name, row.birthdate) == (None, None, None)


def test_without_sales_everyone_is_inactive(spark):
    customers = spark.createDataFrame([(1, "CU1"), (2, None)], "cst_id long, cst_key string")
    sales = spark.createDataFrame([], "sls_cust_id long, sls_order_dt date")
    assert sorted(rows_of(inactive_customers(customers, sales)), key=str) == [(1, "CU1"), (2, None)]
