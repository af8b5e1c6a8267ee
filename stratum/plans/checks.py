"""Warehouse quality checks: the generic checks of ``stratum.operators.quality``
applied to the feeds and layers. Each returns offending rows; empty means pass.

The quality report (``stratum.plans.jobs.quality_report``) marks which checks
should come back empty after a clean load; dirty input may still leave findings,
which are reported, not raised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.measures import measures_inconsistent
from stratum.functions.text import match_key
from stratum.operators.joins import not_in_rows, orphan_keys
from stratum.operators.quality import (
    compact_date_offenders,
    duplicate_or_null_keys,
    equals_any,
    negative_or_missing,
    out_of_order,
    outside_range,
    padded_rows,
    repeated_groups,
)
from stratum.sources.staged import SALES_TEXT_COLUMNS

# Oldest plausible birth date.
OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)
# Range of plausible compact dates, as numbers.
COMPACT_DATE_LOW = 19000101
COMPACT_DATE_HIGH = 20500101
# Placeholder end dates a source uses instead of a real date.
SENTINEL_DATES = (
    _dt.date(1900, 1, 1),
    _dt.date(1970, 1, 1),
    _dt.date(1899, 12, 30),
    _dt.date(9999, 12, 31),
)


def customer_keys(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeat, with row counts."""
    return duplicate_or_null_keys(customers, "cst_id")


def product_keys(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeat, with row counts."""
    return duplicate_or_null_keys(products, "prd_id")


def customer_key_whitespace(customers: DataFrame) -> DataFrame:
    """Customer codes with leading or trailing spaces, as stored."""
    return padded_rows(customers, ["cst_key"]).select("cst_key")


def product_name_whitespace(products: DataFrame) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return padded_rows(products, ["prd_nm"]).select("prd_id", "prd_nm")


def category_whitespace(categories: DataFrame) -> DataFrame:
    """Category rows whose category, subcategory or maintenance text is padded."""
    return padded_rows(categories, ["cat", "subcat", "maintenance"]).select("id", "cat", "subcat", "maintenance")


def product_cost(products: DataFrame) -> DataFrame:
    """Product versions with a missing or negative cost."""
    return negative_or_missing(products, "prd_cost").select("prd_id", "prd_cost")


def product_date_order(products: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return out_of_order(products, [("prd_start_dt", "prd_end_dt")]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def sales_date_order(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they shipped or after they were due."""
    return out_of_order(sales, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def ship_after_due(sales: DataFrame) -> DataFrame:
    """Sales lines shipped after they were due (missing dates never trigger)."""
    return out_of_order(sales, [("sls_ship_dt", "sls_due_dt")]).select(
        "sls_ord_num", "sls_prd_key", "sls_ship_dt", "sls_due_dt"
    )


def compact_dates(raw_sales: DataFrame) -> DataFrame:
    """Delivered compact date texts out of shape or out of range, by column and value."""
    return compact_date_offenders(
        raw_sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], COMPACT_DATE_LOW, COMPACT_DATE_HIGH
    )


def sales_measures_offending(sales: DataFrame) -> DataFrame:
    """Sales lines whose measures are missing, not positive or inconsistent."""
    return sales.where(measures_inconsistent("sls_sales", "sls_quantity", "sls_price"))


def sales_measures(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples, in ascending order."""
    triples = sales_measures_offending(sales).select("sls_sales", "sls_quantity", "sls_price").distinct()
    return triples.orderBy(
        F.col("sls_sales").asc_nulls_first(),
        F.col("sls_quantity").asc_nulls_first(),
        F.col("sls_price").asc_nulls_first(),
    )


def birthdates(demographics: DataFrame, as_of: _dt.date | Column) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the business date."""
    return outside_range(demographics, "bdate", OLDEST_BIRTHDATE, as_of)


def sentinel_dates(products: DataFrame, values=SENTINEL_DATES) -> DataFrame:
    """Product versions whose source end date is a placeholder."""
    return equals_any(products, "prd_end_dt", values).select("prd_id", "prd_start_dt", "prd_end_dt")


def order_date_offset(staged_sales: DataFrame, days: int = 7) -> DataFrame:
    """Converted lines whose order date is not ``days`` days before the ship date."""
    expected = F.date_sub(F.col("sls_ship_dt"), days)
    return staged_sales.where(F.col("sls_order_dt") != expected).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt"
    )


def category_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids used by products that the category feed does not define."""
    return orphan_keys(
        products, "cat_id", match_key("cat_id"), categories, match_key("id"), count_name="product_rows"
    )


def category_ids_not_in(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product rows whose category id is NOT IN the category ids (SQL NULL semantics)."""
    return not_in_rows(
        products.select("prd_id", "cat_id"), match_key("cat_id"), match_key("id"), categories
    ).select("prd_id", "cat_id")


def _matches_per_code(df: DataFrame) -> DataFrame:
    return (
        df.select(match_key("cid").alias("__code"))
        .where(F.col("__code").isNotNull())
        .groupBy("__code")
        .agg(F.count(F.lit(1)).alias("__n"))
    )


def join_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers that occur more than once after the ERP enrichment joins.

    A customer's joined row count is the product of its matches in each ERP table
    (at least 1 each), so the check joins per-code match counts instead of building
    the multiplied rows.
    """
    ca = _matches_per_code(demographics).withColumnRenamed("__n", "__ca")
    la = _matches_per_code(locations).withColumnRenamed("__n", "__la")
    rows = (
        customers.select("cst_id", match_key("cst_key").alias("__code"))
        .join(ca, "__code", "left")
        .join(la, "__code", "left")
        .select(
            "cst_id",
            (F.coalesce(F.col("__ca"), F.lit(1)) * F.coalesce(F.col("__la"), F.lit(1))).cast("bigint").alias("__n"),
        )
    )
    return (
        rows.groupBy("cst_id")
        .agg(F.sum("__n").cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def erp_keys(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP customer codes repeated within demographics or locations (NULL group included)."""
    parts = []
    for source, df in (("demographics", demographics), ("locations", locations)):
        counted = duplicate_or_null_keys(df.select(match_key("cid").alias("cid")), "cid")
        parts.append(counted.select(F.lit(source).alias("source"), "cid", "row_count"))
    return parts[0].unionByName(parts[1])


def erp_orphans(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP demographic and location codes that match no CRM customer."""
    parts = []
    for source, df in (("demographics", demographics), ("locations", locations)):
        orphans = orphan_keys(
            df, "cid", match_key("cid"), customers, match_key("cst_key"), count_name="rows", include_null=True
        )
        parts.append(orphans.select(F.lit(source).alias("source"), "cid", "rows"))
    return parts[0].unionByName(parts[1])


def sales_repeats(raw_sales: DataFrame) -> DataFrame:
    """Sales lines delivered more than once, identical in every column, with copies."""
    return repeated_groups(raw_sales, list(SALES_TEXT_COLUMNS), "copies")


def product_fanout(dim_products: DataFrame) -> DataFrame:
    """Product numbers with more than one current version in the product dimension."""
    return (
        dim_products.groupBy(match_key("product_number").alias("product_number"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def customer_padding(raw_customers: DataFrame) -> DataFrame:
    """Customer texts with leading or trailing spaces, by column and exact value."""
    columns = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = raw_customers.select(pairs.alias("p")).select("p.*").where(F.col("value") != F.trim("value"))
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def sales_sentinel_dates(staged_sales: DataFrame, values=SENTINEL_DATES) -> DataFrame:
    """Converted sales lines whose order date is a placeholder."""
    return equals_any(staged_sales, "sls_order_dt", values).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )
