"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys (1..N) numbered without a global sort (see
``stratum.operators.keys.dense_key``), so the dimension frames materialise their
numbered rows once in the shared folder when they are built. The fact looks both keys up with left joins
that split hot keys, because one wholesale customer and a few best-selling products
hold a large share of all sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import NOT_AVAILABLE, match_key
from stratum.operators.joins import few_rows, hot_keys, salted_left_join
from stratum.operators.keys import dense_key

CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_COLUMNS = [
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line",
]


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers left-joined to ERP demographics and locations on the customer code.

    Codes are compared ignoring case and trailing spaces. Each matching ERP row
    multiplies the customer; unmatched customers keep NULLs. A code repeated very
    often in an ERP table is split over several tasks (its ERP rows are cut into
    pieces and the customer row repeated per piece). Columns: the silver customer
    columns plus ``erp_bdate``, ``erp_gen`` and ``erp_cntry``.
    """
    ci = customers.withColumn("__code", match_key("cst_key"))
    ca = demographics.select(
        match_key("cid").alias("__code"), F.col("bdate").alias("erp_bdate"), F.col("gen").alias("erp_gen")
    ).where(F.col("__code").isNotNull())
    la = locations.select(match_key("cid").alias("__code"), F.col("cntry").alias("erp_cntry")).where(
        F.col("__code").isNotNull()
    )
    hot_ca, hot_la = hot_keys(ca, "__code"), hot_keys(la, "__code")
    if hot_ca.isEmpty() and hot_la.isEmpty():
        # Dealt by code once, customers meet both tables. Those without a code match nothing.
        coded = ci.where("__code is not null").join(ca, "__code", "left").join(la, "__code", "left")
        return coded.drop("__code").unionByName(ci.where("__code is null").drop("__code"), allowMissingColumns=True)
    with_demographics = salted_left_join(ci, ca, "__code", hot_ca, "right")
    with_locations = salted_left_join(with_demographics, la, "__code", hot_la, "right")
    return with_locations.drop("__code")


def gold_gender(crm: str = "cst_gndr", erp: str = "erp_gen"):
    """CRM gender unless it is 'N/A', then the ERP gender, then 'N/A'."""
    return F.when(F.col(crm) != F.lit(NOT_AVAILABLE), F.col(crm)).otherwise(
        F.coalesce(F.col(erp), F.lit(NOT_AVAILABLE))
    )


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per customer and matching ERP pair, not numbered yet."""
    return enriched_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("erp_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gold_gender().alias("gender"),
        F.col("erp_bdate").alias("birthdate"),
        F.col("cst_created_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per customer and matching ERP pair, numbered by customer id."""
    rows = customer_rows(customers, demographics, locations)
    return dense_key(rows, "customer_key", order=[F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, not numbered yet."""
    current = products.where(F.col("prd_end_dt").isNull()).withColumn("__cat", match_key("cat_id"))
    cats = categories.select(
        match_key("id").alias("__cat"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
    ).where(F.col("__cat").isNotNull())
    return current.join(cats, "__cat", "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, numbered by start date and number."""
    rows = product_rows(products, categories)
    keyed = dense_key(rows, "product_key", order=[F.col(c).asc_nulls_first() for c in PRODUCT_COLUMNS])
    return keyed.select(
        "product_key", "product_id", "product_number", "product_name", "category_id",
        "category", "subcategory", "maintenance", "cost", "product_line", "start_date",
    )


def sales_with_keys(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales with ``product_key`` and ``customer_key`` looked up (NULL on a miss).

    The sale's date plays no part: every sale maps to the current product version.
    Several matching dimension rows multiply the sale. Products are few beside sales, so they
    are broadcast as long as they fit. Other lookups shuffle the sales and split hot keys.
    """
    probe = sales.withColumn("__prd", match_key("sls_prd_key"))
    product_lookup = products.select(match_key("product_number").alias("__prd"), "product_key").where(
        F.col("__prd").isNotNull()
    )
    if few_rows(product_lookup):
        with_product = probe.join(F.broadcast(product_lookup), "__prd", "left").drop("__prd")
    else:
        with_product = salted_left_join(probe, product_lookup, "__prd", hot_keys(probe, "__prd")).drop("__prd")
    customer_lookup = customers.select(F.col("customer_id").alias("sls_cust_id"), "customer_key").where(
        F.col("sls_cust_id").isNotNull()
    )
    return salted_left_join(with_product, customer_lookup, "sls_cust_id", hot_keys(sales, "sls_cust_id"))


def fact_columns() -> list[Column]:
    """The columns of the sales fact, from silver sales with their keys."""
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per silver sales line and matching pair of dimension rows."""
    return sales_with_keys(sales, products, customers).select(*fact_columns())
