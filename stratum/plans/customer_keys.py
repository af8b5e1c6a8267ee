"""Surrogate keys that customers keep for good, whatever later deliveries bring."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.keys import dense_key
from stratum.plans.warehouse import Warehouse

CUSTOMER_KEYS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("first_year", T.IntegerType()),
    ]
)


def yearly_deliveries(customers: DataFrame) -> list[tuple[int | None, DataFrame]]:
    """The customer feed split by calendar year of creation, oldest first, undated rows last."""
    created = F.col("cst_created_date")
    years = [r[0] for r in customers.select(F.year(created).alias("y")).distinct().collect()]
    deliveries: list[tuple[int | None, DataFrame]] = []
    for year in sorted(y for y in years if y is not None):
        first, last = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
        deliveries.append((year, customers.where(created.between(F.lit(first), F.lit(last)))))
    if None in years or not years:  # an empty feed is one empty delivery
        deliveries.append((None, customers.where(created.isNull())))
    return deliveries


def add_customer_keys(wh: Warehouse, delivery: DataFrame, year: int | None, table: str) -> None:
    """Give the new customers of a delivery the next keys of ``star.<table>``.

    They are numbered by customer id from the highest key given so far. Stored rows are
    never touched, so applying a delivery again changes nothing. Rows without a customer
    id are ignored.
    """
    new = delivery.select(F.col("cst_id").cast("bigint").alias("customer_id")).where("customer_id is not null").distinct()
    highest = 0
    if wh.exists("star", table):
        stored = wh.read("star", table)
        highest = stored.agg(F.max("customer_key")).first()[0] or 0
        new = new.join(stored, "customer_id", "left_anti")
    numbered = dense_key(new, "position", [F.col("customer_id").asc()])
    keyed = numbered.select(
        "customer_id", (F.col("position") + highest).alias("customer_key"), F.lit(year).cast("int").alias("first_year")
    )
    wh.append("star", table, keyed, CUSTOMER_KEYS)
