"""A stored gold star that follows its deliveries, changing only what each one touches.

Dimension rows keep their surrogate keys for good. A delivery changes the attributes of a
customer or product in place, so facts that refer to it need no change. Older facts are
corrected only where a dimension gains or loses rows for the customer or product they name: a
customer who arrives after the sale, a product that becomes known, a code that matches more
ERP rows than before.

The fact is stored by quarter of the order date, with the delivered customer and product of
each sale. A refresh rewrites the quarters that have new or corrected facts and leaves the
files of all others alone. Applying a delivery again under its number gives the same star, so
a stopped refresh is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.text import match_key, split_composite_key
from stratum.operators.joins import broadcast_if_few
from stratum.operators.keys import dense_key
from stratum.plans import gold, jobs, silver
from stratum.plans.layers import RunClock
from stratum.plans.warehouse import Warehouse
from stratum.sources.schemas import FEEDS, GOLD
from stratum.sources.staged import staged_sales

CUSTOMERS, PRODUCTS, FACT = "dim_customers", "dim_products", "sales_by_quarter"
ERP_FEEDS = ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")


class StarRefresh:
    """The star of one warehouse. All deliveries are read by the date of ``clock``."""

    def __init__(self, wh: Warehouse, clock: RunClock):
        self.wh, self.clock = wh, clock
        wh.create_layers()

    def apply(self, delivery: dict[str, DataFrame], number: int) -> None:
        """Bring the star up to date with delivery ``number`` (from 0, each once, in order).

        Customers, product versions and sales add to what was delivered before. An ERP table
        is delivered whole and replaces the last one; feeds that are left out stay as they are.
        """
        for name in ERP_FEEDS:
            if name in delivery:
                self.wh.replace("bronze", name, delivery[name], FEEDS[name])
        customers = self._refresh_customers(delivery)
        products = self._refresh_products(delivery, number)
        self._refresh_fact(delivery.get("crm_sales_details"), number, products, customers)
        self._publish()

    # Dimensions -------------------------------------------------------------------------

    def _refresh_customers(self, delivery: dict[str, DataFrame]) -> DataFrame:
        """Update the customer dimension; returns the customers with rows gained or lost."""
        delivered = delivery.get("crm_cust_info")
        if delivered is not None:
            jobs.upsert_customers(self.wh, delivered, self.clock.load_ts)
        current = jobs.cleansed_current_customers(self.wh)
        member = F.col("customer_id")
        touched = None
        if delivered is not None and not delivery.keys() & {"erp_cust_az12", "erp_loc_a101"}:
            touched = _members(delivered, F.col("cst_id"))
            current = current.join(touched, current["cst_id"] == touched["member"], "left_semi")
        demographics = silver.silver_demographics(self.wh.read("bronze", "erp_cust_az12"), self.clock.as_of, self.clock.load_ts)
        locations = silver.silver_locations(self.wh.read("bronze", "erp_loc_a101"), self.clock.load_ts)
        rows = gold.customer_rows(current, demographics, locations)
        return self._merge(CUSTOMERS, "customer_key", rows, member, touched)

    def _refresh_products(self, delivery: dict[str, DataFrame], number: int) -> DataFrame:
        """Update the product dimension; returns the product numbers with rows gained or lost."""
        delivered = delivery.get("crm_prd_info")
        if delivered is not None:
            self.wh.replace_parts("bronze", "product_versions", delivered.withColumn("delivery", F.lit(number)), "delivery")
        versions = self.wh.read("bronze", "product_versions").drop("delivery")
        touched = None
        if delivered is not None and "erp_px_cat_g1v2" not in delivery:
            touched = _members(delivered, _product_number())
            versions = versions.withColumn("member", _product_number()).join(touched, "member", "left_semi").drop("member")
        categories = silver.silver_categories(self.wh.read("bronze", "erp_px_cat_g1v2"), self.clock.load_ts)
        rows = gold.product_rows(silver.silver_products(versions, self.clock.load_ts), categories)
        return self._merge(PRODUCTS, "product_key", rows, match_key("product_number"), touched)

    def _merge(self, table: str, key: str, rows: DataFrame, member: Column, touched: DataFrame | None) -> DataFrame:
        """Replace the dimension rows of the ``touched`` members (None: all) by ``rows``.

        The nth row of a member takes over the key of its nth stored row, and rows beyond the
        stored ones get new keys. Returns the members whose number of rows changed, and
        whether each was ``known``, that is, had rows before.
        """
        columns = [f.name for f in GOLD[table].fields if f.name != key]
        in_member = Window.partitionBy("member").orderBy(*[F.col(c).asc_nulls_first() for c in columns])
        fresh = rows.select(*columns, member.alias("member")).withColumn("nth", F.row_number().over(in_member)).checkpoint()
        if not self.wh.exists("star", table):
            stored = old = fresh.limit(0).withColumn(key, F.lit(None).cast("bigint"))
        else:
            stored = self.wh.read("star", table)
            old = stored if touched is None else stored.join(touched, "member", "left_semi")
        pair = [fresh["member"].eqNullSafe(old["member"]), fresh["nth"] == old["nth"]]
        keyed = fresh.join(old.select("member", "nth", key), pair, "left").select(fresh["*"], key).checkpoint()
        highest = stored.agg(F.max(key)).first()[0] or 0
        new = dense_key(keyed.where(F.col(key).isNull()).drop(key), "position")
        new = new.withColumn(key, F.col("position") + highest).drop("position")
        merged = keyed.where(F.col(key).isNotNull()).unionByName(new)
        lost = old.join(fresh.select("member", "nth"), pair, "left_anti").select("member", F.lit(True).alias("known"))
        # A member without stored rows gets a new first row.
        changed = new.select("member", (F.col("nth") > 1).alias("known")).unionByName(lost).where("member is not null")
        changed = changed.groupBy("member").agg(F.min("known").alias("known")).checkpoint()
        if touched is not None:
            merged = merged.unionByName(stored.join(touched, "member", "left_anti"))
        self.wh.replace("star", table, merged.select(key, *columns, "member", "nth"))
        return changed

    # Fact -------------------------------------------------------------------------------

    def _refresh_fact(self, delivered: DataFrame | None, number: int, products: DataFrame, customers: DataFrame) -> None:
        """Add the delivered sales, and look up anew those of changed products and customers."""
        lines, kept = [], None
        if delivered is not None:
            new = silver.silver_sales(staged_sales(delivered), self.clock.load_ts).withColumn("delivery", F.lit(number))
            lines.append(new)
        if self.wh.exists("star", FACT):
            stored = self.wh.read("star", FACT)
            # Only facts that miss a key can name a product or customer that is new in its dimension.
            waiting = (F.col("product_key").isNull() & F.col("sls_prd_key").isNotNull()) | (
                F.col("customer_key").isNull() & F.col("sls_cust_id").isNotNull()
            )
            missing = _marked(stored.where(waiting), products, customers, number)
            found = _marked(stored.where(~waiting), products.where("known"), customers.where("known"), number)
            # One fact row stands for its line; others come from further matches of the line.
            columns = [c for c in stored.columns if c not in ("product_key", "customer_key", "leading", "quarter")]
            for marked in (missing, found):
                lines.append(marked.where(F.col("stale") & F.col("leading") & (F.col("delivery") != number)).select(*columns))
            kept = [marked.where(~F.col("stale")).select(*stored.columns) for marked in (missing, found)]
        if not lines:
            return
        lines = reduce(DataFrame.unionByName, lines).checkpoint()
        # Of several rows of a member, the first one carries the line.
        lookups = [
            self.wh.read("star", table).withColumn(key, F.struct(F.col(key).alias("key"), (F.col("nth") == 1).alias("first")))
            for table, key in ((PRODUCTS, "product_key"), (CUSTOMERS, "customer_key"))
        ]
        product, customer = F.col("product_key"), F.col("customer_key")
        facts = gold.sales_with_keys(lines, *lookups).select(
            *lines.columns, product["key"].alias("product_key"), customer["key"].alias("customer_key"),
            (F.coalesce(product["first"], F.lit(True)) & F.coalesce(customer["first"], F.lit(True))).alias("leading"),
            _quarter("sls_order_dt").alias("quarter"),
        )
        in_place = None
        if kept is not None:
            touched = lines.select(_quarter("sls_order_dt").alias("quarter")).distinct()  # a row per quarter
            rewritten = F.col("quarter").isin([r["quarter"] for r in touched.collect()])
            missing, in_place = [rows.where(rewritten) for rows in kept]
            facts = facts.unionByName(missing)
        self.wh.replace_parts("star", FACT, facts, "quarter", in_place)

    # Results ----------------------------------------------------------------------------

    def _publish(self) -> None:
        """One view for each object of the star, with the columns of a full build."""
        spark = self.wh.spark
        fact = "sls_ord_num order_number, product_key, customer_key, sls_order_dt order_date, sls_ship_dt shipping_date, " \
               "sls_due_dt due_date, sls_sales sales_amount, sls_quantity quantity, sls_price price"
        for name, table, columns in (
            (CUSTOMERS, CUSTOMERS, ", ".join(GOLD[CUSTOMERS].names)), (PRODUCTS, PRODUCTS, ", ".join(GOLD[PRODUCTS].names)),
            ("fact_sales", FACT, fact),
        ):
            if self.wh.exists("star", table):
                spark.sql(f"CREATE OR REPLACE VIEW {self.wh.name('gold', name)} AS SELECT {columns} FROM {self.wh.name('star', table)}")

    def fact_with_ids(self) -> DataFrame:
        """The stored fact with the product and customer ids that its keys stand for."""
        return with_ids(*[self.wh.read("gold", name) for name in ("fact_sales", PRODUCTS, CUSTOMERS)])


def _marked(facts: DataFrame, products: DataFrame, customers: DataFrame, number: int) -> DataFrame:
    """The facts, ``stale`` where delivery ``number`` or a listed product or customer is theirs."""
    products = products.select(F.col("member").alias("product"), F.lit(True).alias("other_product"))
    customers = customers.select(F.col("member").alias("sls_cust_id"), F.lit(True).alias("other_customer"))
    return (
        facts.withColumn("product", match_key("sls_prd_key"))
        .join(broadcast_if_few(products), "product", "left")
        .join(broadcast_if_few(customers), "sls_cust_id", "left")
        .withColumn("stale", F.coalesce("other_product", "other_customer", F.col("delivery") == number))
    )


def _members(delivered: DataFrame, member: Column) -> DataFrame:
    """The customers or products that a delivery names."""
    named = delivered.select(member.alias("member")).where("member is not null").distinct().checkpoint()
    return broadcast_if_few(named)


def _product_number() -> Column:
    """The product number of a delivered product key, as sales name it."""
    return match_key(split_composite_key("prd_key")[1])


def _quarter(date: str) -> Column:
    """The quarter of a date as year and quarter, e.g. 20243; 0 without a date."""
    return F.coalesce(F.year(date) * 10 + F.quarter(date), F.lit(0))


def with_ids(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """A sales fact with its surrogate keys replaced by the ids they stand for."""
    return (
        fact.join(broadcast_if_few(products.select("product_key", "product_id")), "product_key", "left")
        .join(customers.select("customer_key", "customer_id"), "customer_key", "left")
        .select(
            "order_number", "product_id", "customer_id", "order_date", "shipping_date", "due_date",
            "sales_amount", "quantity", "price",
        )
    )
