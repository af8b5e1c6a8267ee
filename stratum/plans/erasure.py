"""Erase the personal data of customers who have long stopped buying.

Names and birth dates go from every layer, while sales, ids, codes and surrogate keys stay,
so reports on sales read the same as before. Bronze is erased first: a silver load that
starts in between, or later, brings nothing back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import match_key, strip_key_prefix
from stratum.operators.joins import hot_keys, salted_left_join
from stratum.plans.silver import LEGACY_PREFIX
from stratum.plans.warehouse import Warehouse
from stratum.session import shared_dir

YEARS_WITHOUT_ORDER = 3


def inactive_customers(customers: DataFrame, sales: DataFrame, years: int = YEARS_WITHOUT_ORDER) -> DataFrame:
    """Silver customers without an order in the last ``years`` before the latest order of all.

    Customers who never bought are inactive; so is everyone if there are no dated sales. One
    who shares the customer code of an active customer counts as active. Returns ``id`` and
    ``code``, the code in its match form.
    """
    latest = sales.agg(F.max("sls_order_dt")).first()[0]
    since = F.add_months(F.lit(latest).cast("date"), -12 * years)
    buyers = sales.where(F.col("sls_order_dt") > since).select(F.col("sls_cust_id").alias("id")).distinct()
    known = customers.select(F.col("cst_id").alias("id"), match_key("cst_key").alias("code"))
    active_codes = known.join(buyers, "id", "left_semi").select("code").distinct()
    return known.join(buyers, "id", "left_anti").join(active_codes, "code", "left_anti").select("id", "code")


def without_personal_data(
    rows: DataFrame, people: DataFrame, personal: tuple[str, ...], code: Column, id_col: str | None = None
) -> DataFrame:
    """``rows`` with the ``personal`` columns NULL where a row carries one's id or code.

    ``people`` has the columns of ``inactive_customers``. A NULL id or code is nobody's.
    """
    marked, flags = rows, []
    for name, value in (("id", F.col(id_col) if id_col else None), ("code", code)):
        if value is None:
            continue
        key, flag = f"__{name}", f"__by_{name}"
        listed = people.select(F.col(name).alias(key)).where(F.col(key).isNotNull()).distinct()
        keyed = marked.withColumn(key, value)
        marked = salted_left_join(keyed, listed.withColumn(flag, F.lit(True)), key, hot_keys(keyed, key))
        flags.append(flag)
    erase = F.coalesce(*flags, F.lit(False))
    return marked.select(
        *[F.when(~erase, F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns]
    )


def erase_inactive_customers(wh: Warehouse, years: int = YEARS_WITHOUT_ORDER) -> DataFrame:
    """Erase names and birth dates of inactive customers from bronze, silver and gold.

    Who is inactive follows from ids, codes and sales alone, which stay. A job that stopped
    half way is therefore completed by running it again, and another run changes nothing.
    Replaced table versions written by ``wh`` are deleted with the data in them; those of
    earlier runs are for the retention policy of the storage to remove. Returns the gold
    customer dimension.
    """
    shared_dir(wh.spark)
    people = inactive_customers(
        wh.read("silver", "crm_cust_info"), wh.read("silver", "crm_sales_details"), years
    ).checkpoint()
    names, legacy = ("cst_firstname", "cst_lastname"), match_key(strip_key_prefix("cid", LEGACY_PREFIX))
    for layer, table, personal, code, id_col in (
        ("bronze", "crm_cust_info", names, match_key("cst_key"), "cst_id"),
        ("bronze", "erp_cust_az12", ("bdate",), legacy, None),
        ("silver", "crm_cust_info", names, match_key("cst_key"), "cst_id"),
        ("silver", "erp_cust_az12", ("bdate",), match_key("cid"), None),
        ("star", "dim_customers", ("first_name", "last_name", "birthdate"), match_key("customer_number"), "customer_id"),
    ):
        rows = wh.read(layer, table)
        wh.replace(layer, table, without_personal_data(rows, people, personal, code, id_col), rows.schema)
        wh.delete_replaced(layer, table)
    return wh.read("gold", "dim_customers")
