"""Reports on the cleansed sales lines: margins, companions, segments, repurchases and odd prices."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.text import match_key
from stratum.session import shared_dir


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly margin per product, each sale costed with the version in force on its order date.

    That is the version with the latest start not after the order date; of several with
    that start, the one with the highest id, then the highest cost. Lines without a
    version, quantity or amount count as lines but not as costed ones.

    Sales are first summed up per product and day, so best sellers are combined where they
    are read. The versions then take their place among a product's days, and each day looks
    back to the last of them.
    """
    complete = F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    days = sales.groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("amount"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("quantity"),
    )
    versions = (
        products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
        .groupBy(match_key("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day"))
        .agg(F.max(F.struct("prd_id", "prd_cost")).alias("version"))
    )
    so_far = (
        Window.partitionBy("product_number")
        .orderBy(F.col("day").asc_nulls_first(), F.col("lines").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dated = (
        days.unionByName(versions, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(so_far))
        .where(F.col("lines").isNotNull())
    )

    def costed(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("version").isNotNull(), value)), F.lit(0))

    return dated.groupBy(F.year("day").alias("order_year"), "product_number").agg(
        F.sum("lines").alias("lines"),
        costed(F.col("complete")).alias("costed_lines"),
        costed(F.col("amount")).alias("sales_amount"),
        costed(F.col("quantity") * F.col("version.prd_cost")).alias("cost_amount"),
    ).withColumn("margin", F.col("sales_amount") - F.col("cost_amount"))


def bought_together(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that share the most orders with each product, and their share of its orders.

    Ties go to the lower companion number. Repeated lines count once. The work grows with
    the pairs of different products in an order; each pair is counted once and then listed
    for both of its products.
    """
    held = (
        sales.select(match_key("sls_ord_num").alias("order_number"), match_key("sls_prd_key").alias("product_number"))
        .where(F.col("order_number").isNotNull() & F.col("product_number").isNotNull())
        .distinct()
    )
    orders = held.groupBy("product_number").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        held.join(held.withColumnRenamed("product_number", "companion_number"), "order_number")
        .where(F.col("product_number") < F.col("companion_number"))
        .groupBy("product_number", "companion_number")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    one, two = F.col("product_number"), F.col("companion_number")
    both_ways = F.array(
        F.struct(one.alias("product_number"), two.alias("companion_number")),
        F.struct(two.alias("product_number"), one.alias("companion_number")),
    )
    ranked = Window.partitionBy("product_number").orderBy(F.col("orders_together").desc(), "companion_number")
    kept = (
        pairs.select(F.inline(both_ways), "orders_together")
        .withColumn("position", F.row_number().over(ranked))
        .where(F.col("position") <= k)
    )
    return kept.join(orders, "product_number").select(
        "product_number", "companion_number", "position", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"),
    )


def repurchase_chances(sales: DataFrame) -> DataFrame:
    """The chance that a new customer buys again within so many days (Kaplan-Meier estimate).

    A customer returns with the first order date after the very first. Those who have not
    returned are watched until the latest date of all sales and count as long as they are
    watched. One row per number of days on which customers returned.

    Only the first two dates of each customer move on, so frequent buyers cost no more than
    others, and what follows has at most one row per number of days.
    """
    bought = sales.select("sls_cust_id", F.col("sls_order_dt").alias("day")).where("sls_cust_id is not null and day is not null")
    nth = F.row_number().over(Window.partitionBy("sls_cust_id").orderBy("day"))
    starts = bought.distinct().withColumn("nth", nth).where("nth <= 2")
    customers = starts.groupBy("sls_cust_id").agg(F.min("day").alias("first"), F.max("day").alias("second"))
    latest = bought.agg(F.max("day")).first()[0]
    back = F.col("second") > F.col("first")
    watched = F.datediff(F.when(back, F.col("second")).otherwise(F.lit(latest).cast("date")), "first")
    days = customers.groupBy(watched.alias("days")).agg(
        F.count(F.lit(1)).alias("watched"), F.count_if(back).alias("returned")
    )
    # The rows are as few as the days between the first and the last sale.
    still = days.withColumn("at_risk", F.sum("watched").over(Window.orderBy(F.desc("days"))))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return still.where("returned > 0").select("days", "at_risk", "returned", (1 - stayed_away).alias("chance"))


def price_outliers(sales: DataFrame, k: float = 1.5) -> DataFrame:
    """Sales lines priced more than ``k`` quartile ranges outside the quartiles of their product.

    Lines are counted per product and price before they move. The quartiles come from these
    counts, so a best seller takes as many rows as it has prices. The same counts tell which
    prices lie outside, and only lines with such a price are looked up again.
    """
    priced = sales.withColumn("product_number", match_key("sls_prd_key")).where(
        "product_number is not null and sls_price is not null"
    )
    counts = priced.groupBy("product_number", "sls_price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_number")
    up_to = F.sum("n").over(product.orderBy("sls_price"))
    placed = counts.withColumns({"up_to": up_to, "lines": F.sum("n").over(product)})

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("up_to") * 4 >= F.col("lines") * quarters, F.col("sls_price"))).over(product)

    spread = (F.col("q3").cast("double") - F.col("q1")) * F.lit(float(k))
    bounds = placed.withColumns({"q1": quartile(1), "q3": quartile(3)}).withColumns(
        {"low": F.col("q1") - spread, "high": F.col("q3") + spread}
    )
    outside = bounds.where("sls_price < low or sls_price > high").select("product_number", "sls_price", "low", "high")
    return priced.join(outside, ["product_number", "sls_price"]).select(
        F.col("sls_ord_num").alias("order_number"), "product_number", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_price").alias("price"), "low", "high",
    )


def customer_segments(sales: DataFrame, segments: int = 5, starts: int = 10) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they buy.

    K-means over the logarithms of the three figures, each scaled to mean 0 and standard
    deviation 1; the best of ``starts`` random starts is kept. Segment 1 has the highest
    average sales amount. With fewer distinct points than segments, each point is one.
    Lines without a customer or an order date are left out.
    """
    shared_dir(sales.sparkSession)
    customers = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.max("sls_order_dt").alias("last_order_date"),
            F.countDistinct(match_key("sls_ord_num")).alias("orders"),
            F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales_amount"),
        )
        .checkpoint()
    )
    placed = customers.withColumn("point", _scaled_figures(customers)).checkpoint()
    nearest = _nearest(_centres(placed, segments, starts))
    grouped = placed.withColumn("group", nearest)
    averages = grouped.groupBy("group").agg(F.avg("sales_amount").alias("average"))  # a row per segment
    ranks = averages.select("group", F.row_number().over(Window.orderBy(F.desc("average"), "group")).alias("segment"))
    return grouped.join(F.broadcast(ranks), "group").select(*customers.columns, "segment")


def _scaled_figures(customers: DataFrame) -> Column:
    """Days since the last order, orders and amount as logarithms of mean 0 and deviation 1."""
    latest = customers.agg(F.max("last_order_date")).first()[0]
    figures = [
        F.log1p(F.datediff(F.lit(latest).cast("date"), F.col("last_order_date"))),
        F.log1p(F.col("orders")),
        F.log1p(F.greatest(F.col("sales_amount"), F.lit(0))),
    ]
    measured = [f(x) for x in figures for f in (F.avg, F.stddev_pop, F.min, F.max)]
    found = customers.agg(*[m.alias(f"m{i}") for i, m in enumerate(measured)]).first()
    scaled = []
    for i, figure in enumerate(figures):
        mean, deviation, low, high = found[4 * i : 4 * i + 4]
        scaled.append(F.lit(0.0) if low == high else (figure - mean) / deviation)
    return F.array(*scaled)


def _centres(placed: DataFrame, segments: int, starts: int) -> list[list[float]]:
    """The centres of the best k-means result, or all points if there are too few."""
    points = placed.groupBy("point").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    some = points.limit(segments).collect()
    if len(some) < segments:
        return sorted(r["point"] for r in some)
    vectors = points.select(array_to_vector("point").alias("features"), "weight")
    # Random starts pick different points, since each point is one row here.
    models = [
        KMeans(k=segments, initMode="random", seed=seed, weightCol="weight", maxIter=100, tol=1e-6).fit(vectors)
        for seed in range(starts)
    ]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    return [centre.tolist() for centre in best.clusterCenters()]


def _nearest(centres: list[list[float]]) -> Column:
    """The number, from 1, of the centre nearest to ``point``."""
    if not centres:
        return F.lit(1).cast("bigint")
    distances = F.array(
        *[sum(((F.col("point")[i] - x) * (F.col("point")[i] - x) for i, x in enumerate(c)), F.lit(0.0)) for c in centres]
    )
    return F.array_position(distances, F.array_min(distances))
