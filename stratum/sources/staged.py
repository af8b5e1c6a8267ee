"""Staged sales load: delivered sales text converted to typed bronze rows.

Sales arrive with the customer id and the three dates as text. Conversion keeps a
line only when its order date is a valid compact date; the rest are kept apart in a
quarantine with the reason, so that both sides together account for every line.
Both are single projections and filters over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import compact_date, compact_date_problem, whole_number

SALES_TEXT_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)


def convert_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of every delivered line, without dropping any, and the ``keep`` columns."""
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        whole_number("sls_cust_id").alias("sls_cust_id"),
        compact_date("sls_order_dt").alias("sls_order_dt"),
        compact_date("sls_ship_dt").alias("sls_ship_dt"),
        compact_date("sls_due_dt").alias("sls_due_dt"),
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )


def staged_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose order date is valid, converted; the others are dropped."""
    return convert_sales(raw, keep).where(F.col("sls_order_dt").isNotNull())


def quarantined_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered lines the staged load drops, unchanged, with 'missing', 'format' or 'calendar'."""
    reason = compact_date_problem("sls_order_dt")
    return raw.select(*keep, *SALES_TEXT_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
