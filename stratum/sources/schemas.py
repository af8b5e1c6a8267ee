"""Declared schemas of every feed and table, fixed up front and never inferred.

Feeds are the raw deliveries as the bronze load receives them (sales ids and dates
still text). Bronze holds typed raw rows, silver the cleansed rows plus a load
timestamp, gold the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``'name type, ...'``; every column nullable, as no key is enforced."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


# Raw feeds, in delivery column order.
FEEDS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_created_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, "
        "sls_ship_dt string, sls_due_dt string, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

FEED_NAMES: tuple[str, ...] = tuple(FEEDS)

# Delivery file paths (below the delivery folder) of each feed, compared in lower case.
FEED_FILES: dict[str, str] = {
    "source_crm/cust_info.csv": "crm_cust_info",
    "source_crm/prd_info.csv": "crm_prd_info",
    "source_crm/sales_details.csv": "crm_sales_details",
    "source_erp/cust_az12.csv": "erp_cust_az12",
    "source_erp/loc_a101.csv": "erp_loc_a101",
    "source_erp/px_cat_g1v2.csv": "erp_px_cat_g1v2",
}

STAGED_SALES = _schema(
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
)

# Bronze tables: the feeds typed; only sales change shape (text ids and dates converted).
BRONZE: dict[str, T.StructType] = {**FEEDS, "crm_sales_details": STAGED_SALES}

_AUDIT = T.StructField("dwh_create_date", T.TimestampNTZType(), True)


def _with_audit(s: T.StructType) -> T.StructType:
    return T.StructType([*s.fields, _AUDIT])


SILVER: dict[str, T.StructType] = {
    "crm_cust_info": _with_audit(FEEDS["crm_cust_info"]),
    "crm_prd_info": _with_audit(
        _schema(
            "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
            "prd_line string, prd_start_dt date, prd_end_dt date"
        )
    ),
    "crm_sales_details": _with_audit(STAGED_SALES),
    "erp_cust_az12": _with_audit(FEEDS["erp_cust_az12"]),
    "erp_loc_a101": _with_audit(FEEDS["erp_loc_a101"]),
    "erp_px_cat_g1v2": _with_audit(FEEDS["erp_px_cat_g1v2"]),
}

GOLD: dict[str, T.StructType] = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

LOAD_LOG = _schema(
    "run_id string, layer string, table_name string, rows bigint, status string, "
    "error string, started_at timestamp, seconds double"
)


def ddl(schema: T.StructType) -> str:
    """Column list in SQL DDL form, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
