"""Warehouse jobs: load bronze, load silver, publish or store gold, and run it all.

Every table load is logged (rows, duration, status, error) in ``audit.load_log``.
A failed table load is logged and then raised, so a run stops at the first failed
stage; because each table is replaced all at once, every table then holds either
its previous or its new contents and a rerun from the start repairs the warehouse.
Results returned by jobs are small per-table summaries built from write metrics.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.dates import null_if_in
from stratum.operators.joins import broadcast_if_few
from stratum.operators.keys import latest_per_key
from stratum.plans import checks, gold, reports, silver
from stratum.plans.layers import RunClock, silver_frames
from stratum.plans.warehouse import TimedLoad, Warehouse, new_run_id
from stratum.sources.feed_files import MAX_ERRORS, classify_lines, file_results, rejected_lines, typed_rows
from stratum.sources.schemas import BRONZE, FEED_NAMES, FEEDS, GOLD, SILVER
from stratum.sources.staged import quarantined_sales, staged_sales

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")


@dataclass
class Run:
    """Identity and clock of one warehouse run."""

    run_id: str
    clock: RunClock

    @staticmethod
    def start(clock: RunClock | None = None) -> "Run":
        clock = clock or RunClock.now()
        return Run(new_run_id(clock.load_ts), clock)


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _load_tables(wh: Warehouse, run: Run, layer: str, loads, concurrent: bool = False) -> list[tuple[str, int, int]]:
    """Run ``(table, load)`` steps, log each, and raise the first failure after logging.

    Sequential by default, stopping at the first failure so later tables are never
    reached. With ``concurrent`` the independent loads are submitted together as
    separate Spark jobs (small tables no longer wait behind large ones); every
    outcome is logged and the first failure, in table order, is raised.
    """
    def attempt(table, load):
        timer = TimedLoad(run.run_id, layer, table)
        try:
            written, rejected = load()
        except Exception as exc:
            wh.log([timer.failed(exc)])
            return exc, None
        wh.log([timer.ok(written)])
        return None, (table, written, rejected)

    outcomes = []
    if concurrent:
        with ThreadPoolExecutor(max_workers=max(1, len(loads))) as pool:
            futures = [pool.submit(attempt, table, load) for table, load in loads]
            outcomes = [f.result() for f in futures]
    else:
        for table, load in loads:
            outcomes.append(attempt(table, load))
            if outcomes[-1][0] is not None:
                break
    for error, _ in outcomes:
        if error is not None:
            raise error
    return [done for _, done in outcomes]


# Bronze -----------------------------------------------------------------------------


def load_bronze(wh: Warehouse, feeds: dict[str, DataFrame], run: Run, concurrent: bool = True) -> DataFrame:
    """Replace the six bronze tables from the raw feeds.

    Five feeds are copied unchanged. Sales are converted from text and lines with an
    invalid order date are not written; the delivered and written rows are both
    counted during the one write. Returns table_name, rows_loaded, rows_rejected.
    The six loads are independent and by default run as simultaneous jobs; with
    ``concurrent=False`` they run in feed order and stop at the first failure.
    """
    wh.create_layers()

    def copy(name):
        return lambda: (wh.replace("bronze", name, feeds[name], BRONZE[name]), 0)

    def sales():
        seen = Observation(f"delivered_{run.run_id}")
        raw = feeds["crm_sales_details"].observe(seen, F.count(F.lit(1)).alias("rows"))
        written = wh.replace("bronze", "crm_sales_details", staged_sales(raw), BRONZE["crm_sales_details"])
        return written, int(seen.get["rows"]) - written

    loads = [(n, sales if n == "crm_sales_details" else copy(n)) for n in FEED_NAMES]
    done = _load_tables(wh, run, "bronze", loads, concurrent)
    return _summary(
        wh.spark, done, "table_name string, rows_loaded bigint, rows_rejected bigint"
    )


QUARANTINE_TABLE = "sales_quarantine"


def store_quarantine(wh: Warehouse, raw_sales: DataFrame) -> DataFrame:
    """Write the delivered sales lines the bronze load drops to ``bronze.sales_quarantine``.

    The table holds the lines unchanged with the reason ('missing', 'format',
    'calendar') and is replaced all at once; together with the bronze sales table it
    accounts for every delivered line. Returns the stored table.
    """
    wh.create_layers()
    wh.replace("bronze", QUARANTINE_TABLE, quarantined_sales(raw_sales))
    return wh.read("bronze", QUARANTINE_TABLE)


# Silver -----------------------------------------------------------------------------


def load_silver(wh: Warehouse, run: Run, concurrent: bool = True) -> DataFrame:
    """Replace the six silver tables from bronze, all stamped with the run's load time.

    The tables are independent: a failure leaves the tables already written
    correct and the failing one with its previous contents, and is raised after
    being logged. Returns table_name, rows_written. The six builds read only bronze,
    so by default they run as simultaneous jobs.
    """
    wh.create_layers()
    bronze = {name: wh.read("bronze", name) for name in FEED_NAMES}
    frames = silver_frames(bronze, run.clock)
    loads = [
        (name, (lambda n=name: (wh.replace("silver", n, frames[n], SILVER[n]), 0)))
        for name in FEED_NAMES
    ]
    done = _load_tables(wh, run, "silver", loads, concurrent)
    return _summary(wh.spark, [(t, w) for t, w, _ in done], "table_name string, rows_written bigint")


def silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("silver", name) for name in FEED_NAMES}


# Gold -------------------------------------------------------------------------------


def store_star(wh: Warehouse) -> list[tuple[str, int]]:
    """Store the star schema over silver and publish it; (object, rows) for each.

    The dimensions are stored first and the fact takes its keys from them, so keys are
    computed once per load and agree everywhere. The rows live in the ``star`` layer; the
    ``gold`` layer holds one view on each table, so a published name never disappears.
    """
    wh.create_layers()
    s = silver_tables(wh)
    builds = {
        "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "fact_sales": lambda: gold.fact_sales(
            s["crm_sales_details"], wh.read("star", "dim_products"), wh.read("star", "dim_customers")
        ),
    }
    stored = [(name, wh.replace("star", name, build(), GOLD[name])) for name, build in builds.items()]
    for name in GOLD_OBJECTS:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name('gold', name)} AS SELECT * FROM {wh.name('star', name)}")
    return stored


def publish_gold(wh: Warehouse) -> DataFrame:
    """Publish the star schema in the gold layer; returns object_name and row_count."""
    return _summary(wh.spark, store_star(wh), "object_name string, row_count bigint")


def materialize_gold(wh: Warehouse) -> DataFrame:
    """Store the star schema once for this load; returns table_name and row_count."""
    return _summary(wh.spark, store_star(wh), "table_name string, row_count bigint")


# Whole runs -------------------------------------------------------------------------


def run_warehouse(wh: Warehouse, feeds: dict[str, DataFrame], run: Run | None = None) -> DataFrame:
    """Create the layers, load bronze, load silver, publish gold; return the gold fact.

    Stops with the error of the first failed stage, leaving earlier stages' output.
    """
    run = run or Run.start()
    wh.create_layers()
    load_bronze(wh, feeds, run)
    load_silver(wh, run)
    publish_gold(wh)
    return wh.read("gold", "fact_sales")


def reset_warehouse(wh: Warehouse) -> DataFrame:
    """Empty the bronze, silver and gold layers on explicit request; layer and objects left."""
    return _summary(wh.spark, wh.reset(), "layer string, objects bigint")


def layer_counts(wh: Warehouse) -> DataFrame:
    """Rows of every bronze and silver table and every gold object: fifteen rows."""
    frames = {}
    for layer in ("bronze", "silver"):
        for name in FEED_NAMES:
            frames[f"{layer}|{name}"] = wh.read(layer, name)
    for name in GOLD_OBJECTS:
        frames[f"gold|{name}"] = wh.read("gold", name)
    counted = reports.row_counts(frames)
    parts = F.split(F.col("table_name"), r"\|")
    return counted.select(
        parts.getItem(0).alias("layer"), parts.getItem(1).alias("table_name"), F.col("row_count").alias("rows")
    )


def quality_report(wh: Warehouse, raw_sales: DataFrame, run: Run) -> DataFrame:
    """The sixteen silver quality checks after a load, with how many rows each returns.

    The counts are computed in one job and appended to ``audit.quality_report``
    with the run id. Findings on dirty input are reported, never raised.
    """
    s = silver_tables(wh)
    customers, products = s["crm_cust_info"], s["crm_prd_info"]
    sales, demo, loc, cats = s["crm_sales_details"], s["erp_cust_az12"], s["erp_loc_a101"], s["erp_px_cat_g1v2"]
    found: list[tuple[str, str, DataFrame, bool]] = [
        ("check_customer_keys", "crm_cust_info", checks.customer_keys(customers), True),
        ("check_customer_key_whitespace", "crm_cust_info", checks.customer_key_whitespace(customers), True),
        ("check_product_keys", "crm_prd_info", checks.product_keys(products), True),
        ("check_product_name_whitespace", "crm_prd_info", checks.product_name_whitespace(products), True),
        ("check_product_cost", "crm_prd_info", checks.product_cost(products), True),
        ("check_product_date_order", "crm_prd_info", checks.product_date_order(products), True),
        ("check_compact_dates", "crm_sales_details", checks.compact_dates(raw_sales), True),
        ("check_sales_date_order", "crm_sales_details", checks.sales_date_order(sales), True),
        ("check_sales_measures", "crm_sales_details", checks.sales_measures(sales), True),
        ("check_birthdates", "erp_cust_az12", checks.birthdates(demo, run.clock.as_of), True),
        ("check_category_whitespace", "erp_px_cat_g1v2", checks.category_whitespace(cats), True),
    ]
    for check, (table, column) in zip(
        ("profile_marital_status", "profile_product_line", "profile_gender", "profile_country",
         "profile_maintenance"),
        reports.CODED_COLUMNS,
    ):
        found.append((check, table, s[table].select(column).distinct(), False))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_found")).select(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "rows_found",
            F.lit(expect).alias("expect_empty"),
        )
        for name, table, df, expect in found
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rows = [tuple(r) for r in report.collect()]
    result = _summary(
        wh.spark, rows, "check_name string, table_name string, rows_found bigint, expect_empty boolean"
    )
    wh.append(
        "audit",
        "quality_report",
        result.withColumn("run_id", F.lit(run.run_id)),
        _quality_schema(),
    )
    return result


def _quality_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("check_name", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_found", T.LongType()),
            T.StructField("expect_empty", T.BooleanType()),
        ]
    )


# Maintenance jobs ---------------------------------------------------------------------

# The placeholder end date that a source writes instead of leaving the date empty.
DEFAULT_SENTINELS = (_dt.date(1900, 1, 1),)


def null_sentinel_dates(wh: Warehouse, values=DEFAULT_SENTINELS, run: Run | None = None) -> DataFrame:
    """Rewrite placeholder end dates of ``bronze.crm_prd_info`` to NULL.

    The stored table is read, rewritten to a new version and swapped in at once, so
    a failed rewrite leaves the old table; running it twice gives the same table.
    """
    run = run or Run.start()
    current = wh.read("bronze", "crm_prd_info")
    updated = current.select(
        *[null_if_in("prd_end_dt", values).alias(c) if c == "prd_end_dt" else F.col(c) for c in current.columns]
    )
    _load_tables(
        wh, run, "bronze",
        [("crm_prd_info", lambda: (wh.replace("bronze", "crm_prd_info", updated, BRONZE["crm_prd_info"]), 0))],
    )
    return wh.read("bronze", "crm_prd_info")


# Parts in which the merged customer table is stored; fixed when a table is created.
CUSTOMER_BUCKETS = 16


def upsert_customers(wh: Warehouse, delivery: DataFrame, load_ts: _dt.datetime, table: str = "customers_current") -> int:
    """Merge one customer delivery into ``silver.<table>`` by customer id.

    The stored table keeps the winning delivered row per id plus the load time of
    the delivery that wrote it. Within the delivery the best row per id is chosen;
    it replaces the stored row only when it ranks higher (newer date, then the
    tie-break), and new ids are inserted. The table is stored in buckets of the id, and
    only buckets with delivered ids are read and written anew. Of their stored rows, only
    those with a delivered id are compared; the others are copied. Returns the rows written.
    """
    order = silver.customer_order()
    bucket = F.pmod(F.xxhash64("cst_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    merged = latest_per_key(delivery, ["cst_id"], order).select(
        *FEEDS["crm_cust_info"].names, F.lit(load_ts).cast("timestamp_ntz").alias("dwh_create_date"), bucket.alias("bucket")
    )
    others = None
    if wh.exists("silver", table):
        merged = merged.checkpoint()
        touched = [r["bucket"] for r in merged.select("bucket").distinct().collect()]
        stored = wh.read("silver", table).where(F.col("bucket").isin(touched))
        delivered = broadcast_if_few(merged.select("cst_id"))
        others = stored.join(delivered, "cst_id", "left_anti").select(*stored.columns)
        known = stored.join(delivered, "cst_id", "left_semi").select(*stored.columns)
        both = known.withColumn("__new", F.lit(0)).unionByName(merged.withColumn("__new", F.lit(1)))
        merged = latest_per_key(both, ["cst_id"], order + [F.col("__new").asc()]).drop("__new")
    return wh.replace_parts("silver", table, merged, "bucket", others)


def cleansed_current_customers(wh: Warehouse, table: str = "customers_current") -> DataFrame:
    """The merged customer table with the silver customer rules applied."""
    return wh.read("silver", table).select(*silver.customer_rules(), "dwh_create_date")


# Delivered feed files ------------------------------------------------------------------


def load_feed_files(wh: Warehouse, lines: DataFrame, run: Run | None = None, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Load delivered feed files into the bronze tables, rejecting bad lines.

    The classified lines are checkpointed once into the shared folder, so all outputs read
    the same parse. The typed rows of the loaded files replace each feed's bronze table;
    sales lines are converted, and those with an invalid order date go to the quarantine.
    Rejected lines (with file, line number and reason) replace ``audit.feed_rejects``.
    Returns one row per file.
    """
    run = run or Run.start()
    wh.create_layers()
    classified = classify_lines(lines).checkpoint(eager=True)
    results = file_results(lines, classified, max_errors).checkpoint(eager=True)
    feeds = {feed: typed_rows(classified, results, feed) for feed in FEED_NAMES}
    load_bronze(wh, feeds, run)
    store_quarantine(wh, feeds["crm_sales_details"])
    _load_tables(
        wh, run, "audit", [("feed_rejects", lambda: (wh.replace("audit", "feed_rejects", rejected_lines(classified)), 0))]
    )
    return results


def warehouse_from_files(wh: Warehouse, lines: DataFrame, run: Run | None = None) -> DataFrame:
    """Build every layer from delivered feed files and return the gold fact."""
    run = run or Run.start()
    load_feed_files(wh, lines, run)
    load_silver(wh, run)
    publish_gold(wh)
    return wh.read("gold", "fact_sales")


def load_durations(wh: Warehouse, run: Run) -> DataFrame:
    """Per layer of a run without a failed load: tables, rows and seconds from first start to last end."""
    log = wh.load_log().where((F.col("run_id") == run.run_id) & F.col("layer").isin("bronze", "silver"))
    start = F.col("started_at").cast("timestamp").cast("double")
    return log.groupBy("run_id", "layer").agg(
        F.count(F.lit(1)).alias("tables_loaded"), F.sum("rows").alias("rows"),
        F.round(F.max(start + F.col("seconds")) - F.min(start)).cast("bigint").alias("seconds"),
        F.count_if(F.col("status") != "OK").alias("failed"),
    ).where("failed = 0").drop("failed")


def rerun_warehouse(wh: Warehouse, feeds: dict[str, DataFrame], run: Run | None = None) -> DataFrame:
    """Rerun the whole warehouse from the start after a stopped run, then count every table.

    No cleanup is needed first: a stopped run left every table with either its
    previous or its new complete contents, and every table is replaced again.
    Returns layer, table_name and rows for the six bronze tables, the six silver
    tables and the three gold objects.
    """
    run_warehouse(wh, feeds, run)
    return layer_counts(wh)
