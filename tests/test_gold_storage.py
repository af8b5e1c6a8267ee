"""What the gold build moves between tasks and how tables are stored."""

from __future__ import annotations

from stratum.plans import gold
from stratum.plans.gold import enriched_customers
from stratum.plans.warehouse import Warehouse


def test_customers_are_dealt_by_code_once(spark):
    customers = spark.createDataFrame([(1, "A "), (2, None), (3, "c")], "cst_id long, cst_key string")
    others = [f"other {n}" for n in range(40)]  # so many that no code has a large share
    demographics = spark.createDataFrame([("a", None, "Male"), *[(c, None, "Female") for c in others]], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("A", "Chad"), ("A", "Peru"), ("C", "Fiji"), *[(c, "Oman") for c in others]], "cid string, cntry string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enriched_customers(customers, demographics, locations)
        rows = {tuple(r) for r in found.collect()}
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(1, "A ", None, "Male", "Chad"), (1, "A ", None, "Male", "Peru"), (2, None, None, None, None), (3, "c", None, None, "Fiji")}
    assert "__piece" not in plan


def test_tables_are_stored_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), prefix="zstd_")
    wh.create_layers()
    assert wh.replace("bronze", "numbers", spark.range(3)) == 3
    assert all(name.endswith(".zstd.parquet") for name in wh.read("bronze", "numbers").inputFiles())


def test_few_products_are_looked_up_without_a_shuffle_of_the_sales(spark):
    sales = spark.createDataFrame([("A1 ", 1), ("a1", 2), (None, 1), ("b", None)], "sls_prd_key string, sls_cust_id bigint")
    products = spark.createDataFrame([("A1", 10), ("a1", 11), (None, 12)], "product_number string, product_key bigint")
    customers = spark.createDataFrame([(1, 20), (None, 21)], "customer_id bigint, customer_key bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = gold.sales_with_keys(sales, products, customers)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "__prd" in plan and not [line for line in plan.splitlines() if "SortMergeJoin" in line and "__prd" in line]
        rows = sorted((tuple(r) for r in found.select("sls_prd_key", "product_key", "customer_key").collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == sorted(
        [("A1 ", 10, 20), ("A1 ", 11, 20), ("a1", 10, None), ("a1", 11, None), (None, None, 20), ("b", None, None)], key=str
    )
