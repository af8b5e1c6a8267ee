"""Reports over the gold star schema: the consumers the gold layer is built for."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import match_key


def sales_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines, distinct orders, quantity and amount per product category and order month.

    Fact rows whose product found no dimension row form the NULL category. The fact is
    summed up per product, month and order before the category is looked up, so best
    sellers are combined where they are read.
    """
    orders = fact.groupBy("product_key", F.trunc("order_date", "month").alias("order_month"), "order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("amount")
    )
    joined = orders.join(products.select("product_key", "category"), "product_key", "left")
    return joined.groupBy("category", "order_month").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("bigint").alias("sales_amount"),
    )


def customer_sales_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer key: first and last order date, orders, lines and sales amount.

    The fact is aggregated first (map-side combining absorbs the wholesale account's
    many lines), then the one-row-per-key result picks up the customer number.
    """
    totals = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.countDistinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").cast("bigint").alias("sales_amount"),
        )
    )
    numbers = customers.select("customer_key", "customer_number")
    return totals.join(numbers, "customer_key", "left").select(
        "customer_key", "customer_number", "first_order", "last_order", "orders", "lines", "sales_amount"
    )


def sales_subtotals(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by product category, customer country and month, with subtotals of every level.

    ``by_category``, ``by_country`` and ``by_month`` say what a row's level separates, so the
    NULL of a subtotal differs from that of a missing value. All lines of an order meet in one
    task. There they are repeated for the eight levels and summed up per order, so that each
    order counts once in a group, and only the sums of the groups move on.
    """
    levels = ["category", "country", "order_month"]
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "sales_amount")]
    lines = fact.select(
        "product_key", "customer_key", F.trunc("order_date", "month").alias("order_month"),
        match_key("order_number").alias("order_number"), "quantity", "sales_amount",
    )
    # Each line becomes eight, so the orders are spread over as many more partitions.
    parts = 8 * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        lines.join(products.select("product_key", "category"), "product_key", "left")
        .join(customers.select("customer_key", "country"), "customer_key", "left")
        .select(*levels, "order_number", "quantity", "sales_amount")
        .repartition(parts, "order_number")
        .groupBy("order_number", *levels)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"))
    )
    flags = [f"by_{c.removeprefix('order_')}" for c in levels]
    separated = F.array(*[
        F.struct(*[F.lit(on).alias(flag) for on, flag in zip(level, flags)],
                 *[F.when(F.lit(on), F.col(c)).alias(c) for on, c in zip(level, levels)])
        for level in itertools.product((False, True), repeat=3)
    ])
    groups = [*flags, *levels]
    per_order = (
        placed.select("order_number", "lines", "quantity", "sales_amount", F.inline(separated))
        .groupBy("order_number", *groups).agg(*sums)
    )
    return per_order.groupBy(*groups).agg(*sums, F.count("order_number").alias("orders")).select(
        *groups, "lines", "orders",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("quantity", "sales_amount")],
    )
