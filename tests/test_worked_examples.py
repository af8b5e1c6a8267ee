"""Checks and reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from comparing import norm_rows
from stratum.plans import queries as q
from stratum.sources.schemas import FEEDS

D = dt.date
FEED_ROWS = {
    "crm_cust_info": [
        (1, "CU1", " Ann ", "Li", "M", "F", D(2020, 1, 2)), (1, "CU1", "Old", "Li", "S", "F", D(2019, 1, 1)),
        (2, "CU2 ", "Bo", "Ek", " s ", None, D(2020, 2, 2)), (None, "CU9", "X", "Y", "M", "M", D(2020, 1, 1)),
        (3, "CU3", "Cy", "Oz", "D", "M", D(2021, 1, 1)),
    ],
    "crm_prd_info": [
        (10, "AA-BB-P1", "Bike", 5, "M ", D(2019, 1, 1), None), (11, "AA-BB-P1", "Bike 2", None, "r", D(2020, 1, 1), None),
        (12, "AA-BB-P2", "Cap ", -1, "X", D(2019, 6, 1), D(1900, 1, 1)), (13, "CC-DD-P1", "Other", 7, None, D(2019, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "P1", "1", "20200105", "20200112", "20200120", 10, 2, 5), ("SO1", "P1", "1", "20200105", "20200112", "20200120", 10, 2, 5),
        ("SO2", "P2", "2", "20200106", "20200112", "20200120", None, 3, 4), ("SO3", "P9", "x", "20200105", "20200112", "20200120", 9, 2, 0),
        ("SO4", "P1", "1", "0", "20200112", "20200120", 10, 2, 5), ("SO5", "P2", "2", "19000101", "19000108", "20200120", 5, 50000, 50000),
        ("SO6", "P2", "3", "20200105", "20200112", "20200120", -2147483648, -1, None),
        ("SO7", "P2", "3", "20200105", "20200112", "20200120", 1, 1, -2147483648),
    ],
    "erp_cust_az12": [
        ("NASCU1", D(1980, 1, 1), "Female"), ("CU1", D(1981, 1, 1), "M\r"), ("CU2", None, None), ("CU8", D(1990, 1, 1), "F"),
    ],
    "erp_loc_a101": [("CU-1", "DE"), ("CU2", "usa \r"), ("CU-7", None)],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="worked-")
    for name, rows in FEED_ROWS.items():
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


LOW = -2147483648  # its absolute value fits no int
EXPECTED = {
    # Six days from order to shipping instead of seven.
    "check_order_date_offset": [("SO2", "P2", D(2020, 1, 6), D(2020, 1, 12))],
    "check_sales_repeats": [("SO1", "P1", "1", "20200105", "20200112", "20200120", 10, 2, 5, 2)],
    # Two demographic rows have the code CU1, one with the legacy prefix.
    "check_join_fanout": [(1, 2)],
    "check_erp_keys": [("demographics", "CU1", 2)],
    "check_erp_orphans": [("demographics", "CU8", 1), ("locations", "CU7", 1)],
    "check_product_fanout": [("P1", 2)],
    "fact_unmatched_keys": [("product", "P9", 1), ("customer", None, 1)],
    # SO1 stands twice and meets two products and two customer rows: eight lines.
    "sales_reconciliation": [(8, 1, 7, 13, 1, 1, 6)],
    # Products and quotients that no int can hold become NULL.
    "sales_measure_repairs": [
        ("SO2", "P2", 3, None, 4, 12, 4), ("SO3", "P9", 2, 9, 0, 0, 4), ("SO5", "P2", 50000, 5, 50000, None, 50000),
        ("SO6", "P2", -1, LOW, None, None, None), ("SO7", "P2", 1, 1, LOW, None, 1),
    ],
    "customer_discarded_rows": [
        (None, "CU9", "X", "Y", "M", "M", D(2020, 1, 1), "null_id"),
        (1, "CU1", "Old", "Li", "S", "F", D(2019, 1, 1), "superseded"),
    ],
    "customer_gender_sources": [
        ("Female", "Female", "Female"), ("Female", "Male", "Female"), ("Male", None, "Male"), ("N/A", "N/A", "N/A"),
    ],
    "profile_domains": [
        ("crm_cust_info", "cst_marital_status", "Single", 1), ("crm_cust_info", "cst_marital_status", "Married", 1),
        ("crm_cust_info", "cst_marital_status", "N/A", 1), ("crm_prd_info", "prd_line", "Mountain", 1),
        ("crm_prd_info", "prd_line", "Road", 1), ("crm_prd_info", "prd_line", "N/A", 2),
        ("erp_cust_az12", "gen", "Female", 2), ("erp_cust_az12", "gen", "Male", 1), ("erp_cust_az12", "gen", "N/A", 1),
        ("erp_loc_a101", "cntry", "United States", 1), ("erp_loc_a101", "cntry", "Germany", 1),
        ("erp_loc_a101", "cntry", "N/A", 1), ("erp_px_cat_g1v2", "maintenance", "Yes", 1),
    ],
    "profile_value_mapping": [
        ("gen", "Female", "Female", 1), ("gen", "M\r", "Male", 1), ("gen", "F", "Female", 1), ("gen", None, "N/A", 1),
        ("cntry", "DE", "Germany", 1), ("cntry", "usa \r", "United States", 1), ("cntry", None, "N/A", 1),
    ],
    "profile_crm_codes": [
        ("cst_marital_status", "M", "Married", 2), ("cst_marital_status", "S", "Single", 1),
        ("cst_marital_status", " s ", "Single", 1), ("cst_marital_status", "D", "N/A", 1), ("cst_gndr", "M", "Male", 2),
        ("cst_gndr", "F", "Female", 2), ("cst_gndr", None, "N/A", 1), ("prd_line", "M ", "Mountain", 1),
        ("prd_line", "r", "Road", 1), ("prd_line", "X", "N/A", 1), ("prd_line", None, "N/A", 1),
    ],
    "check_customer_padding": [
        ("cst_firstname", " Ann ", 1), ("cst_key", "CU2 ", 1), ("cst_marital_status", " s ", 1),
    ],
    "check_bronze_measures": [(None, 3, 4), (LOW, -1, None), (1, 1, LOW), (5, 50000, 50000), (9, 2, 0)],
    "check_sales_sentinel_dates": [("SO5", "P2", D(1900, 1, 1), D(1900, 1, 8), D(2020, 1, 20))],
    "check_category_orphans": [("CC_DD", 1)],
    # P1 costs nothing since 2020; nothing was sold at a cost in 1900.
    "product_margins": [
        (2020, "P1", 2, 2, 20, 0, 20), (2020, "P2", 3, 1, 12, -3, 15), (2020, "P9", 1, 0, 0, 0, 0), (1900, "P2", 1, 0, 0, 0, 0),
    ],
    "products_bought_together": [],
    # Three customers are fewer than the five segments.
    "customer_segments": [
        (1, D(2020, 1, 5), 1, 20, 1), (2, D(2020, 1, 5), 2, 12, 2), (3, D(2020, 1, 5), 2, 0, 3),
    ],
    "persistent_customer_keys": [(1, 1, 2019), (2, 2, 2020), (3, 3, 2021)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_result(spark, folder, name):
    assert norm_rows(tuple(r) for r in getattr(q, name)(spark, folder).collect()) == norm_rows(EXPECTED[name])


def test_load_durations(spark, folder):
    rows = q.load_durations(spark, folder).orderBy("layer").collect()
    assert [(r.layer, r.tables_loaded, r.rows) for r in rows] == [("bronze", 6, 24), ("silver", 6, 22)]
    assert rows[0].run_id == rows[1].run_id and all(r.seconds >= 0 for r in rows)
