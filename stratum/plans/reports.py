"""Profiles and reconciliation reports over the feeds and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import compact_date
from stratum.functions.measures import repaired_price, repaired_sales
from stratum.functions.text import decode_codes, decode_synonyms, line_break_label, match_key, standardize_country
from stratum.operators.keys import latest_per_key
from stratum.operators.profiling import column_profile, heavy_hitters, value_counts, value_mapping
from stratum.plans import silver as silver_rules
from stratum.plans.gold import gold_gender
from stratum.sources.schemas import FEED_NAMES

# Coded silver columns whose domains are reviewed, by feed table.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def domains(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of each coded silver column with row counts."""
    parts = [
        value_counts(silver_tables[table].select(column), [column]).select(
            F.lit(table).alias("table_name"), "column_name", "value", "rows"
        )
        for table, column in CODED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_breaks(raw_demographics: DataFrame) -> DataFrame:
    """Each delivered gender value labelled by whether it carries a CR or an LF."""
    return raw_demographics.select("gen", line_break_label("gen").alias("line_break_check"))


def spelling_map(raw_demographics: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """Each raw gender and country spelling beside the label its silver rule gives."""
    gen = value_mapping(
        raw_demographics, "gen", decode_synonyms("raw_value", silver_rules.ERP_GENDER)
    ).select(F.lit("gen").alias("source_column"), "raw_value", "clean_value", "rows")
    cntry = value_mapping(
        raw_locations, "cntry", standardize_country("raw_value", silver_rules.COUNTRY)
    ).select(F.lit("cntry").alias("source_column"), "raw_value", "clean_value", "rows")
    return gen.unionByName(cntry)


def gender_sources(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, gold gender) combinations over the enriched rows.

    Only distinct combinations matter, so both sides are first reduced to distinct
    (code, gender) pairs, which keeps the join small however many rows share a code.
    The location join only repeats rows, so it cannot add a combination and is left
    out.
    """
    ci = customers.select(match_key("cst_key").alias("__code"), "cst_gndr").distinct()
    ca = (
        demographics.select(match_key("cid").alias("__code"), F.col("gen").alias("erp_gen"))
        .where(F.col("__code").isNotNull())
        .distinct()
    )
    joined = ci.join(ca, "__code", "left")
    return joined.select(
        F.col("cst_gndr").alias("crm_gender"),
        F.col("erp_gen").alias("erp_gender"),
        gold_gender().alias("gender"),
    ).distinct()


def unmatched_keys(sales_with_keys: DataFrame) -> DataFrame:
    """Fact rows whose product or customer found no dimension row, by delivered value."""
    misses = F.array(
        F.when(F.col("product_key").isNull(), F.struct(F.lit("product").alias("dimension"), F.col("sls_prd_key").alias("value"))),
        F.when(
            F.col("customer_key").isNull(),
            F.struct(F.lit("customer").alias("dimension"), F.col("sls_cust_id").cast("string").alias("value")),
        ),
    )
    missed = sales_with_keys.select(F.explode(F.array_compact(misses)).alias("miss")).select("miss.*")
    return missed.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("lines"))


def crm_code_spellings(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Each raw marital status, gender and product line code beside its silver label."""
    codes = [
        (raw_customers, "cst_marital_status", silver_rules.MARITAL_STATUS),
        (raw_customers, "cst_gndr", silver_rules.CRM_GENDER),
        (raw_products, "prd_line", silver_rules.PRODUCT_LINE),
    ]
    parts = [
        value_mapping(df, column, decode_codes("raw_value", labels)).select(
            F.lit(column).alias("source_column"), "raw_value", "clean_value", "rows"
        )
        for df, column, labels in codes
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reconciliation(raw_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of sales line counts through the layers, with each difference explained.

    Delivered and rejected lines are counted in one pass. Each layer contributes (name, count) rows; one aggregation folds them into a
    single row, so the counts run as one job without joining anything.
    """
    def counted(df: DataFrame, **conditions) -> DataFrame:
        aggs = [F.count(F.when(cond, 1)).alias(name) for name, cond in conditions.items()]
        pairs = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("n")) for name in conditions]
        return df.agg(*aggs).select(F.explode(F.array(*pairs)).alias("__m")).select("__m.metric", "__m.n")

    everything = F.lit(True)
    metrics = (
        counted(raw_sales, raw_lines=everything, rejected_lines=compact_date("sls_order_dt").isNull())
        .unionByName(counted(silver_sales, silver_lines=everything))
        .unionByName(
            counted(
                fact,
                fact_lines=everything,
                missing_product=F.col("product_key").isNull(),
                missing_customer=F.col("customer_key").isNull(),
            )
        )
    )
    names = ["raw_lines", "rejected_lines", "silver_lines", "fact_lines", "missing_product", "missing_customer"]
    row = metrics.agg(*[F.max(F.when(F.col("metric") == name, F.col("n"))).alias(name) for name in names])
    return row.select(
        "raw_lines",
        "rejected_lines",
        "silver_lines",
        "fact_lines",
        "missing_product",
        "missing_customer",
        (F.col("fact_lines") - F.col("silver_lines")).alias("fanout_lines"),
    )


def measure_repairs(staged: DataFrame) -> DataFrame:
    """Converted lines whose sales amount or price the silver rule changes, before and after."""
    new_sales = repaired_sales("sls_sales", "sls_quantity", "sls_price")
    new_price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    rows = staged.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        F.col("sls_sales").alias("old_sales"),
        F.col("sls_price").alias("old_price"),
        new_sales.alias("new_sales"),
        new_price.alias("new_price"),
    )
    changed = ~F.col("old_sales").eqNullSafe(F.col("new_sales")) | ~F.col("old_price").eqNullSafe(
        F.col("new_price")
    )
    return rows.where(changed)


def discarded_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows the silver build does not keep: 'null_id' or 'superseded'.

    The delivered rows minus the kept rows, as a multiset: ``exceptAll`` removes one
    copy of each kept row, so when identical rows tie one is kept and the others are
    listed. The kept rows come from the per-task-limited newest-row selection and
    the difference is an aggregation over all columns, so no customer id, however
    many rows it has, is ranked in a single task.
    """
    kept = latest_per_key(raw_customers, ["cst_id"], silver_rules.customer_order())
    reason = F.when(F.col("cst_id").isNull(), F.lit("null_id")).otherwise(F.lit("superseded"))
    return raw_customers.exceptAll(kept).select(*raw_customers.columns, reason.alias("reason"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` unchanged rows, for a quick look (no order)."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return df.limit(n)


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and estimated distinct counts of every column of every feed."""
    parts = [column_profile(feeds[name], name) for name in FEED_NAMES if name in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(raw_sales: DataFrame, k: int = 20) -> DataFrame:
    """Heaviest customer and product values of the sales feed (above 1/k of the rows)."""
    return heavy_hitters(raw_sales.select("sls_cust_id", "sls_prd_key"), ["sls_cust_id", "sls_prd_key"], k)
