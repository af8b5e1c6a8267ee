"""Silver builds: the cleansing and conforming rules of each bronze table.

Each build is one ``select`` over its bronze table, so every expression reads the
input row (an alias never feeds a later expression of the same step). Only
customers (newest row per id) and products (next version's start) need a shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import null_if_after
from stratum.functions.measures import repaired_price, repaired_sales
from stratum.functions.text import (
    decode_codes,
    decode_synonyms,
    match_key,
    split_composite_key,
    standardize_country,
    strip_carriage_returns,
    strip_key_prefix,
    strip_key_separators,
    trim_spaces,
)
from stratum.operators.keys import latest_per_key, next_in_key

# Decoding tables of the source codes, as code -> label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Accepted spellings of the ERP gender and country values, as label -> spellings.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"Germany": ["DE"], "United States": ["US", "USA"]}
# Days between order and shipment assumed when deriving the order date.
ORDER_TO_SHIP_DAYS = 7
# Marker of the legacy ERP customer key prefix.
LEGACY_PREFIX = "NAS"

# Tie-break columns, in order, when several customer rows share an id and a date.
CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_order() -> list[Column]:
    """Which customer row wins for one id: newest date (NULL lowest), then the tie-break."""
    return [F.col("cst_created_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_TIE_BREAK
    ]


def audit(load_ts: _dt.datetime | Column) -> Column:
    """The load timestamp stamped on every silver row of a run."""
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts)
    return ts.cast("timestamp_ntz").alias("dwh_create_date")


def customer_rules() -> list[Column]:
    """Row rules of the customer build, applied after the newest row is chosen."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_created_date"),
    ]


def silver_customers(bronze: DataFrame, load_ts: _dt.datetime | Column) -> DataFrame:
    """Newest row per customer id (NULL ids dropped), names trimmed, codes decoded."""
    newest = latest_per_key(bronze, ["cst_id"], customer_order())
    return newest.select(*customer_rules(), audit(load_ts))


def silver_products(bronze: DataFrame, load_ts: _dt.datetime | Column) -> DataFrame:
    """Category id split off the key, cost defaulted, line decoded, end dates rebuilt.

    The source end date is ignored: each version ends the day before the next
    version of the same full key starts, and the last one stays open. Versions are
    grouped on the unsplit key (compared ignoring case and trailing spaces); the
    next start comes from ``next_in_key``, which spreads a key with very many
    versions over several tasks.
    """
    cat_id, key = split_composite_key("prd_key")
    with_next = next_in_key(
        bronze,
        key=match_key("prd_key"),
        order=[F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
        value="prd_start_dt",
        name="__next_start",
    )
    end = F.date_sub(F.col("__next_start"), 1)
    return with_next.select(
        "prd_id",
        cat_id.alias("cat_id"),
        key.alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        end.alias("prd_end_dt"),
        audit(load_ts),
    )


def sales_rules() -> list[Column]:
    """Row rules of the sales build over converted (staged) sales lines."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        F.date_sub(F.col("sls_ship_dt"), ORDER_TO_SHIP_DAYS).alias("sls_order_dt"),
        F.col("sls_ship_dt"),
        F.col("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(staged: DataFrame, load_ts: _dt.datetime | Column) -> DataFrame:
    """Order date derived from the ship date; sales amount and price repaired. Keeps every row."""
    return staged.select(*sales_rules(), audit(load_ts))


def demographic_rules(as_of: _dt.date | Column) -> list[Column]:
    return [
        strip_key_prefix("cid", LEGACY_PREFIX).alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        decode_synonyms("gen", ERP_GENDER).alias("gen"),
    ]


def silver_demographics(bronze: DataFrame, as_of: _dt.date | Column, load_ts) -> DataFrame:
    """Legacy key prefix stripped, future birth dates nulled, gender spellings mapped."""
    return bronze.select(*demographic_rules(as_of), audit(load_ts))


def location_rules() -> list[Column]:
    return [
        strip_key_separators("cid", "-").alias("cid"),
        standardize_country("cntry", COUNTRY).alias("cntry"),
    ]


def silver_locations(bronze: DataFrame, load_ts) -> DataFrame:
    """Separators removed from customer codes, a few country codes standardised."""
    return bronze.select(*location_rules(), audit(load_ts))


def silver_categories(bronze: DataFrame, load_ts) -> DataFrame:
    """Padding and carriage returns stripped from the maintenance flag."""
    return bronze.select(
        "id",
        "cat",
        "subcat",
        strip_carriage_returns("maintenance").alias("maintenance"),
        audit(load_ts),
    )
