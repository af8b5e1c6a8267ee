"""Row rules on small hand-made rows (made up for these tests), including the odd cases each rule exists for."""

from __future__ import annotations

import datetime as dt

from comparing import rows_of
from stratum.functions.dates import compact_date, compact_date_problem, null_if_after, whole_number
from stratum.functions.measures import measures_inconsistent, repaired_price, repaired_sales
from stratum.functions.text import (
    decode_codes,
    match_key,
    decode_synonyms,
    split_composite_key,
    standardize_country,
    strip_carriage_returns,
    strip_key_prefix,
    strip_key_separators,
)
from stratum.operators.joins import not_in_rows, orphan_keys
from stratum.plans import gold, silver

TS = dt.datetime(2027, 1, 1, 0, 0)


def test_measure_repair_table(spark):
    cases = [
        # sales, qty, price -> sales, price, still inconsistent
        ((50, 2, 25), (50, 25, False)),
        ((None, 2, 25), (50, 25, False)),
        ((0, 2, 25), (50, 25, False)),
        ((-50, 2, 25), (50, 25, False)),
        ((40, 2, 25), (50, 25, False)),
        ((50, 2, None), (50, 25, False)),
        ((50, 2, -25), (50, 25, False)),
        ((40, 2, -25), (50, 20, True)),
        ((50, 2, 0), (0, 25, True)),
        ((7, 2, None), (7, 3, True)),
        ((-7, 2, None), (None, -3, True)),
        ((None, 2, -25), (50, None, True)),
        ((None, 2, None), (None, None, True)),
        ((50, 0, None), (50, None, True)),
        ((50, None, 25), (50, 25, True)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    out = df.select(
        repaired_sales("s", "q", "p").alias("s2"),
        repaired_price("s", "q", "p").alias("p2"),
        "q",
    ).select("s2", "p2", measures_inconsistent("s2", "q", "p2").alias("bad"))
    got = rows_of(out)
    assert got == [c[1] for c in cases]


def test_compact_dates_and_ids(spark):
    df = spark.createDataFrame(
        [("20110105",), ("0",), ("32154",), ("20110230",), (None,), ("2023-01-05",), ("17521231",),
         ("17530101",), ("20110105\r",), (" 20110105",)],
        "s string",
    )
    got = rows_of(df.select(compact_date("s"), compact_date_problem("s")))
    assert got == [
        (dt.date(2011, 1, 5), None), (None, "format"), (None, "format"), (None, "calendar"),
        (None, "missing"), (None, "format"), (None, "calendar"), (dt.date(1753, 1, 1), None),
        (None, "format"), (None, "format"),
    ]
    ids = spark.createDataFrame([("x",), ("",), (None,), (" 11023",), ("+5",), ("-7 ",), ("1.5",), ("12\r",)], "s string")
    assert [r[0] for r in rows_of(ids.select(whole_number("s")))] == [None, None, None, 11023, 5, -7, None, None]


def test_code_rules(spark):
    df = spark.createDataFrame([(" m",), ("x",), (None,), ("Male",), ("s ",)], "c string")
    assert [r[0] for r in rows_of(df.select(decode_codes("c", silver.MARITAL_STATUS)))] == [
        "Married", "N/A", "N/A", "N/A", "Single"
    ]
    assert [r[0] for r in rows_of(df.select(decode_codes("c", silver.CRM_GENDER)))][3] == "N/A"
    gen = spark.createDataFrame([("Female\r",), ("M \r",), ("\r",), (None,), ("unknown",), (" male",)], "g string")
    assert [r[0] for r in rows_of(gen.select(decode_synonyms("g", silver.ERP_GENDER)))] == [
        "Female", "Male", "N/A", "N/A", "N/A", "Male"
    ]
    cn = spark.createDataFrame([("de \r",), ("USA",), (" ",), (None,), ("Australia",), ("Germany",), ("us\r",)], "c string")
    assert [r[0] for r in rows_of(cn.select(standardize_country("c", silver.COUNTRY)))] == [
        "Germany", "United States", "N/A", "N/A", None, None, "United States"
    ]
    kept = rows_of(cn.select(standardize_country("c", silver.COUNTRY, unmatched="keep")))
    assert kept[4] == ("Australia",)


def test_key_rules(spark):
    df = spark.createDataFrame([("CO-RF-FR-R92B-58",), ("AB",)], "k string")
    cat, key = split_composite_key("k")
    assert rows_of(df.select(cat, key)) == [("CO_RF", "FR-R92B-58"), ("AB", "")]
    ids = spark.createDataFrame([("NASCU01",), ("CU01",), ("CUNAS1",), ("nasCU02",)], "c string")
    assert [r[0] for r in rows_of(ids.select(strip_key_prefix("c")))] == ["CU01", "CU01", "AS1", "CU02"]
    loc = spark.createDataFrame([("CU-00-1",)], "c string")
    assert rows_of(loc.select(strip_key_separators("c"))) == [("CU001",)]
    mt = spark.createDataFrame([(" Yes\r",), ("Yes \r",), (None,)], "m string")
    assert [r[0] for r in rows_of(mt.select(strip_carriage_returns("m")))] == ["Yes", "Yes ", None]


def test_future_birthdates_and_order_date(spark):
    df = spark.createDataFrame([(dt.date(2999, 1, 1),), (dt.date(1916, 2, 10),)], "d date")
    assert [r[0] for r in rows_of(df.select(null_if_after("d", dt.date(2027, 1, 1))))] == [None, dt.date(1916, 2, 10)]
    sales = spark.createDataFrame(
        [("SO1", "K", 1, dt.date(2011, 1, 1), dt.date(2011, 1, 20), None, 10, 1, 10)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    assert silver.silver_sales(sales, TS).first()["sls_order_dt"] == dt.date(2011, 1, 13)


def _customers(spark, rows):
    return spark.createDataFrame(
        rows,
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_created_date date",
    )


def test_newest_customer_row_wins(spark):
    df = _customers(spark, [
        (1, "CU1", "Jan", "A", "M", "M", dt.date(2020, 1, 1)),
        (1, "CU1", "Feb", "A", "M", "M", dt.date(2020, 2, 1)),
        (1, "CU1", "Null", "A", "M", "M", None),
        (None, "CU9", "Gone", "A", "M", "M", dt.date(2021, 1, 1)),
        (2, "CU2", " Pad ", "B", "s", "f", None),
    ])
    got = {r["cst_id"]: r for r in silver.silver_customers(df, TS).collect()}
    assert set(got) == {1, 2}
    assert got[1]["cst_firstname"] == "Feb"
    assert got[2]["cst_firstname"] == "Pad" and got[2]["cst_marital_status"] == "Single"


def test_version_end_dates(spark):
    df = spark.createDataFrame(
        [(1, "AA-BB-X", "n", 1, "M ", dt.date(2011, 7, 1), dt.date(2007, 12, 28)),
         (2, "AA-BB-X", "n", 1, "M ", dt.date(2012, 7, 1), None),
         (3, "AA-BB-X", "n", 1, "M ", dt.date(2013, 7, 1), dt.date(1900, 1, 1)),
         (4, "CC-DD-X", "n", None, "t", dt.date(2013, 7, 1), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    got = {r["prd_id"]: r for r in silver.silver_products(df, TS).collect()}
    assert got[1]["prd_end_dt"] == dt.date(2012, 6, 30)
    assert got[2]["prd_end_dt"] == dt.date(2013, 6, 30)
    assert got[3]["prd_end_dt"] is None and got[4]["prd_end_dt"] is None
    assert got[4]["prd_cost"] == 0 and got[4]["prd_line"] == "Touring"
    # Both keys end in model X and stay open, so a sale of X matches two products.
    cats = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    dim = gold.dim_products(silver.silver_products(df, TS), silver.silver_categories(cats, TS))
    assert sorted(r["product_number"] for r in dim.collect()) == ["X", "X"]


def test_gold_gender_and_missing_location(spark):
    ci = silver.silver_customers(_customers(spark, [
        (1, "CU1", "a", "b", "M", "M", dt.date(2020, 1, 1)),
        (2, "CU2", "a", "b", "M", None, dt.date(2020, 1, 1)),
        (3, "CU3", "a", "b", "M", "x", dt.date(2020, 1, 1)),
    ]), TS)
    ca = spark.createDataFrame([("CU1", None, "Female"), ("cu2 ", None, "Female")], "cid string, bdate date, gen string")
    la = spark.createDataFrame([("CU1", "Germany")], "cid string, cntry string")
    dim = {r["customer_id"]: r for r in gold.dim_customers(ci, ca, la).collect()}
    assert dim[1]["gender"] == "Male" and dim[2]["gender"] == "Female" and dim[3]["gender"] == "N/A"
    assert dim[1]["country"] == "Germany" and dim[2]["country"] is None
    assert sorted(r["customer_key"] for r in dim.values()) == [1, 2, 3]


def test_unknown_product_keeps_sale(spark):
    sales = spark.createDataFrame(
        [("SO1", "NOPE", 5, None, None, None, 1, 1, 1), ("SO2", None, None, None, None, None, 1, 1, 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    products = spark.createDataFrame([(1, "X")], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(1, 5)], "customer_key bigint, customer_id bigint")
    fact = {r["order_number"]: r for r in gold.fact_sales(sales, products, customers).collect()}
    assert fact["SO1"]["product_key"] is None and fact["SO1"]["customer_key"] == 1
    assert fact["SO2"]["product_key"] is None and fact["SO2"]["customer_key"] is None


def test_not_in_and_orphans_null_semantics(spark):
    child = spark.createDataFrame([(1, "1"), (2, "2"), (3, None)], "prd_id int, cat_id string")
    parent = spark.createDataFrame([("1",), (None,)], "id string")
    assert not_in_rows(child, match_key("cat_id"), match_key("id"), parent).count() == 0
    no_null_parent = parent.where("id IS NOT NULL")
    assert rows_of(not_in_rows(child, match_key("cat_id"), match_key("id"), no_null_parent).select("prd_id")) == [(2,)]
    orphans = orphan_keys(child, "cat_id", match_key("cat_id"), parent, match_key("id"), "product_rows")
    assert rows_of(orphans) == [("2", 1)]
    with_null = orphan_keys(child, "cat_id", match_key("cat_id"), parent, match_key("id"), include_null=True)
    assert sorted(rows_of(with_null), key=str) == sorted([("2", 1), (None, 1)], key=str)
