"""Ready-to-run queries over a folder of delivered feed tables.

Every function takes ``(spark, feed_dir)``, reads the feeds it needs from
``feed_dir`` (one Parquet table per feed) and returns a ``DataFrame``. Checks and
reports return lazy plans (dimension keys and product end dates materialise their
key ranges while the plan is built, and the search for repeated sales lines counts
its input); jobs write their tables first and return their summaries or stored
tables. Run parameters (load time, business date) are fixed once per call with
``RunClock.now()``; the underlying builders take them explicitly.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import analytics, checks, customer_records, erasure, gold, jobs, reports, sales_insights
from stratum.plans.customer_keys import add_customer_keys, yearly_deliveries
from stratum.plans.layers import RunClock, bronze_frames, gold_frames, silver_frames
from stratum.plans.warehouse import Warehouse
from stratum.session import folder_tag, work_dir
from stratum.sources.feed_files import classify_lines, rejected_lines
from stratum.streaming import feeds as feed_stream
from stratum.streaming.deliveries import DeliveryWatch
from stratum.streaming import sales as sales_stream
from stratum.sources.feeds import read_feed, read_feeds, read_table, stream_path
from stratum.sources.schemas import FEED_NAMES
from stratum.sources.staged import staged_sales


def _silver(spark: SparkSession, feed_dir: str, clock: RunClock | None = None) -> dict[str, DataFrame]:
    return silver_frames(bronze_frames(read_feeds(spark, feed_dir)), clock or RunClock.now())


# Staged sales -------------------------------------------------------------------


def staged_sales_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered sales converted to typed rows; lines with an invalid order date dropped."""
    return staged_sales(read_feed(spark, feed_dir, "crm_sales_details"))


def sales_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered sales lines the staged load drops, with the reason, stored in their own table."""
    return jobs.store_quarantine(warehouse_for(spark, feed_dir), read_feed(spark, feed_dir, "crm_sales_details"))


# Silver ---------------------------------------------------------------------------


def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed customers: newest row per id, names trimmed, codes decoded."""
    return _silver(spark, feed_dir)["crm_cust_info"]


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed product versions with category id split off and rebuilt end dates."""
    return _silver(spark, feed_dir)["crm_prd_info"]


def silver_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed sales lines: derived order date, repaired amount and price."""
    return _silver(spark, feed_dir)["crm_sales_details"]


def silver_demographics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed ERP demographics."""
    return _silver(spark, feed_dir)["erp_cust_az12"]


def silver_locations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed ERP locations."""
    return _silver(spark, feed_dir)["erp_loc_a101"]


def silver_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed product categories."""
    return _silver(spark, feed_dir)["erp_px_cat_g1v2"]


# Gold -----------------------------------------------------------------------------


def dim_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gold customer dimension with dense surrogate keys."""
    s = _silver(spark, feed_dir)
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gold product dimension (current versions) with dense surrogate keys."""
    s = _silver(spark, feed_dir)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gold sales fact with product and customer keys."""
    return gold_frames(_silver(spark, feed_dir)).fact_sales


# Checks on the raw feeds -----------------------------------------------------------


def check_customer_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer ids that are NULL or repeat in the customer feed, with row counts."""
    return checks.customer_keys(read_feed(spark, feed_dir, "crm_cust_info"))


def check_product_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product version ids that are NULL or repeat in the product feed, with row counts."""
    return checks.product_keys(read_feed(spark, feed_dir, "crm_prd_info"))


def check_customer_key_whitespace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer codes with leading or trailing spaces."""
    return checks.customer_key_whitespace(read_feed(spark, feed_dir, "crm_cust_info"))


def check_product_name_whitespace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return checks.product_name_whitespace(read_feed(spark, feed_dir, "crm_prd_info"))


def check_compact_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered compact date texts out of shape or out of range."""
    return checks.compact_dates(read_feed(spark, feed_dir, "crm_sales_details"))


def check_sentinel_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product versions whose delivered end date is a placeholder."""
    return checks.sentinel_dates(read_feed(spark, feed_dir, "crm_prd_info"))


def check_order_date_offset(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Converted sales lines whose order date is not seven days before shipping."""
    return checks.order_date_offset(staged_sales(read_feed(spark, feed_dir, "crm_sales_details")))


def check_sales_repeats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales lines delivered more than once, identical in every column."""
    return checks.sales_repeats(read_feed(spark, feed_dir, "crm_sales_details"))


def check_customer_padding(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer codes, names, marital status and gender delivered with padding."""
    return checks.customer_padding(read_feed(spark, feed_dir, "crm_cust_info"))


def check_bronze_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct inconsistent sales, quantity and price triples before the silver repair."""
    return checks.sales_measures(staged_sales(read_feed(spark, feed_dir, "crm_sales_details")))


def check_sales_sentinel_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Converted sales lines whose order date is a placeholder."""
    return checks.sales_sentinel_dates(staged_sales(read_feed(spark, feed_dir, "crm_sales_details")))


# Checks on the cleansed layer ---------------------------------------------------------


def check_category_whitespace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed category rows with padded category, subcategory or maintenance text."""
    return checks.category_whitespace(_silver(spark, feed_dir)["erp_px_cat_g1v2"])


def check_product_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed product versions with a missing or negative cost."""
    return checks.product_cost(_silver(spark, feed_dir)["crm_prd_info"])


def check_product_date_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed product versions that end before they start."""
    return checks.product_date_order(_silver(spark, feed_dir)["crm_prd_info"])


def check_sales_date_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed sales lines ordered after shipping or after the due date."""
    return checks.sales_date_order(_silver(spark, feed_dir)["crm_sales_details"])


def check_ship_after_due(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed sales lines shipped after their due date."""
    return checks.ship_after_due(_silver(spark, feed_dir)["crm_sales_details"])


def check_sales_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct sales, quantity and price triples still inconsistent after cleansing."""
    return checks.sales_measures(_silver(spark, feed_dir)["crm_sales_details"])


def check_birthdates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct cleansed birth dates that are implausibly old or in the future."""
    clock = RunClock.now()
    return checks.birthdates(_silver(spark, feed_dir, clock)["erp_cust_az12"], clock.as_of)


def check_category_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category ids used by cleansed products that the category feed lacks."""
    return checks.category_orphans(
        _silver(spark, feed_dir)["crm_prd_info"], read_feed(spark, feed_dir, "erp_px_cat_g1v2")
    )


def category_ids_not_in(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleansed products whose category id is NOT IN the category feed (SQL semantics)."""
    return checks.category_ids_not_in(
        _silver(spark, feed_dir)["crm_prd_info"], read_feed(spark, feed_dir, "erp_px_cat_g1v2")
    )


def check_join_fanout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers multiplied by the ERP enrichment joins."""
    s = _silver(spark, feed_dir)
    return checks.join_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def check_erp_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """ERP customer codes repeated in cleansed demographics or locations."""
    s = _silver(spark, feed_dir)
    return checks.erp_keys(s["erp_cust_az12"], s["erp_loc_a101"])


def check_erp_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """ERP demographic and location codes matching no CRM customer."""
    s = _silver(spark, feed_dir)
    return checks.erp_orphans(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def check_product_fanout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product numbers with more than one current version in the product dimension."""
    return checks.product_fanout(dim_products(spark, feed_dir))


# Profiles and reports ------------------------------------------------------------------


def profile_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct values of each coded cleansed column with row counts."""
    return reports.domains(_silver(spark, feed_dir))


def profile_line_breaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered ERP gender values labelled by carriage return or line feed."""
    return reports.line_breaks(read_feed(spark, feed_dir, "erp_cust_az12"))


def profile_value_mapping(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw ERP gender and country spellings beside their cleansed labels."""
    return reports.spelling_map(read_feed(spark, feed_dir, "erp_cust_az12"), read_feed(spark, feed_dir, "erp_loc_a101"))


def profile_crm_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw CRM marital status, gender and product line codes beside their silver labels."""
    return reports.crm_code_spellings(read_feed(spark, feed_dir, "crm_cust_info"), read_feed(spark, feed_dir, "crm_prd_info"))


def customer_gender_sources(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How CRM and ERP gender values combine into the gold gender."""
    s = _silver(spark, feed_dir)
    return reports.gender_sources(s["crm_cust_info"], s["erp_cust_az12"])


def fact_unmatched_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact lines whose product or customer found no dimension row, by delivered value."""
    s = _silver(spark, feed_dir)
    customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return reports.unmatched_keys(gold.sales_with_keys(s["crm_sales_details"], products, customers))


def sales_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales line counts from the feed through bronze, silver and the gold fact."""
    raw = read_feed(spark, feed_dir, "crm_sales_details")
    s = _silver(spark, feed_dir)
    g = gold_frames(s)
    return reports.reconciliation(raw, s["crm_sales_details"], g.fact_sales)


def sales_measure_repairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales lines whose amount or price the silver repair changes, before and after."""
    return reports.measure_repairs(staged_sales(read_feed(spark, feed_dir, "crm_sales_details")))


def customer_discarded_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer rows the silver build discards, with the reason."""
    return reports.discarded_customers(read_feed(spark, feed_dir, "crm_cust_info"))


def table_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of the six feeds and the raw feed lines."""
    tables = {name: read_table(spark, feed_dir, name) for name in (*FEED_NAMES, "feed_lines")}
    return reports.row_counts(tables)


def preview_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ten delivered sales lines, for a quick look."""
    return reports.preview(read_feed(spark, feed_dir, "crm_sales_details"), 10)


def approx_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row, NULL and estimated distinct counts of every feed column."""
    return reports.feed_profile(read_feeds(spark, feed_dir))


def approx_value_frequencies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Heaviest customer and product values of the sales feed."""
    return reports.value_frequencies(read_feed(spark, feed_dir, "crm_sales_details"), 20)


# Reports over the gold star -------------------------------------------------------------


def sales_by_category_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales lines, orders, quantity and amount per product category and order month."""
    g = gold_frames(_silver(spark, feed_dir))
    return analytics.sales_by_category_month(g.fact_sales, g.dim_products)


def customer_sales_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First and last order, orders, lines and sales amount per customer."""
    g = gold_frames(_silver(spark, feed_dir))
    return analytics.customer_sales_summary(g.fact_sales, g.dim_customers)


def sales_subtotals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by product category, customer country and month, with all subtotals."""
    g = gold_frames(_silver(spark, feed_dir))
    return analytics.sales_subtotals(g.fact_sales, g.dim_products, g.dim_customers)


# Reports over the cleansed sales ---------------------------------------------------------


def product_margins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Yearly product margins, each sale costed with the version in force on its order date."""
    s = _silver(spark, feed_dir)
    return sales_insights.product_margins(s["crm_sales_details"], s["crm_prd_info"])


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return sales_insights.bought_together(_silver(spark, feed_dir)["crm_sales_details"])


def customer_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers in five segments by how recently, how often and for how much they buy."""
    return sales_insights.customer_segments(_silver(spark, feed_dir)["crm_sales_details"])


def repurchase_chances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The chance that a new customer buys again within so many days."""
    return sales_insights.repurchase_chances(_silver(spark, feed_dir)["crm_sales_details"])


def price_outliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales lines whose price lies far outside what their product usually sells for."""
    return sales_insights.price_outliers(_silver(spark, feed_dir)["crm_sales_details"])


# Customers over time ---------------------------------------------------------------------


def customer_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which name, marital status and gender each customer had from when to when."""
    return customer_records.customer_history(read_feed(spark, feed_dir, "crm_cust_info"))


# Warehouse jobs ---------------------------------------------------------------------------


def warehouse_for(spark: SparkSession, feed_dir: str, purpose: str = "warehouse") -> Warehouse:
    """The warehouse kept for one input folder, below the session's shared work folder."""
    tag = folder_tag(feed_dir)
    return Warehouse(spark, work_dir(spark, "stratum", purpose, tag), prefix=f"{purpose}_{tag}_")


def load_bronze(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the six feeds into bronze; rows loaded and rejected per table."""
    wh = warehouse_for(spark, feed_dir)
    return jobs.load_bronze(wh, read_feeds(spark, feed_dir), jobs.Run.start())


def load_silver(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze, then refresh the six silver tables; rows written per table."""
    wh = warehouse_for(spark, feed_dir)
    run = jobs.Run.start()
    jobs.load_bronze(wh, read_feeds(spark, feed_dir), run)
    return jobs.load_silver(wh, run)


def publish_gold(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze and silver, publish the gold views; rows per gold object."""
    wh = warehouse_for(spark, feed_dir)
    run = jobs.Run.start()
    jobs.load_bronze(wh, read_feeds(spark, feed_dir), run)
    jobs.load_silver(wh, run)
    return jobs.publish_gold(wh)


def materialize_gold(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze and silver, store the gold tables; rows per stored table."""
    wh = warehouse_for(spark, feed_dir, "stored")
    run = jobs.Run.start()
    jobs.load_bronze(wh, read_feeds(spark, feed_dir), run)
    jobs.load_silver(wh, run)
    return jobs.materialize_gold(wh)


def run_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the whole warehouse from the six feeds and return the gold sales fact."""
    wh = warehouse_for(spark, feed_dir)
    return jobs.run_warehouse(wh, read_feeds(spark, feed_dir), jobs.Run.start())


def reset_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the whole warehouse, then reset it; the objects left in each layer."""
    wh = warehouse_for(spark, feed_dir, "reset")
    jobs.run_warehouse(wh, read_feeds(spark, feed_dir), jobs.Run.start())
    return jobs.reset_warehouse(wh)


def erase_inactive_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse, then erase who has not bought for three years; the customer dimension."""
    wh = warehouse_for(spark, feed_dir, "erasure")
    jobs.run_warehouse(wh, read_feeds(spark, feed_dir), jobs.Run.start())
    return erasure.erase_inactive_customers(wh)


def load_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze and silver and return the load-log rows of that run."""
    wh = warehouse_for(spark, feed_dir)
    run = jobs.Run.start()
    jobs.load_bronze(wh, read_feeds(spark, feed_dir), run)
    jobs.load_silver(wh, run)
    return wh.load_log().where(F.col("run_id") == F.lit(run.run_id))


def load_durations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze and silver and report how long each layer took in total."""
    wh = warehouse_for(spark, feed_dir)
    run = jobs.Run.start()
    jobs.load_bronze(wh, read_feeds(spark, feed_dir), run)
    jobs.load_silver(wh, run)
    return jobs.load_durations(wh, run)


def silver_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load bronze and silver, then run the sixteen silver quality checks."""
    wh = warehouse_for(spark, feed_dir)
    run = jobs.Run.start()
    feeds = read_feeds(spark, feed_dir)
    jobs.load_bronze(wh, feeds, run)
    jobs.load_silver(wh, run)
    return jobs.quality_report(wh, feeds["crm_sales_details"], run)


def null_sentinel_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the product feed as the bronze product table, then null its placeholder end dates."""
    wh = warehouse_for(spark, feed_dir, "maintenance")
    wh.create_layers()
    wh.replace("bronze", "crm_prd_info", read_feed(spark, feed_dir, "crm_prd_info"))
    return jobs.null_sentinel_dates(wh)


def silver_customers_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the customer feed delivery by delivery (one per calendar year of creation).

    Deliveries are applied in ascending year order, rows without a date last, each
    with its own load time. Returns the cleansed merged table.
    """
    wh = warehouse_for(spark, feed_dir, "upsert")
    wh.create_layers()
    table = f"customers_{uuid.uuid4().hex[:12]}"  # the history is merged from its start
    for _, delivery in yearly_deliveries(read_feed(spark, feed_dir, "crm_cust_info")):
        jobs.upsert_customers(wh, delivery, _dt.datetime.now(), table)
    return jobs.cleansed_current_customers(wh, table)


def persistent_customer_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer keys that later deliveries never change, given delivery by delivery.

    The deliveries are those of ``silver_customers_upsert``. Returns the stored keys.
    """
    wh = warehouse_for(spark, feed_dir, "keys")
    wh.create_layers()
    table = f"customer_keys_{uuid.uuid4().hex[:12]}"  # the history is numbered from its start
    for year, delivery in yearly_deliveries(read_feed(spark, feed_dir, "crm_cust_info")):
        add_customer_keys(wh, delivery, year, table)
    return wh.read("star", table)


# Delivered feed files ------------------------------------------------------------------


def csv_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse the delivered feed files into the bronze tables; one result row per file."""
    wh = warehouse_for(spark, feed_dir, "files")
    return jobs.load_feed_files(wh, read_table(spark, feed_dir, "feed_lines"))


def warehouse_from_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the whole warehouse from the delivered feed files; return the gold sales fact."""
    wh = warehouse_for(spark, feed_dir, "from_files")
    return jobs.warehouse_from_files(wh, read_table(spark, feed_dir, "feed_lines"))


def csv_reject_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every delivered feed line the file loader rejects, with the reason."""
    return rejected_lines(classify_lines(read_table(spark, feed_dir, "feed_lines")))


# Streaming -------------------------------------------------------------------------------


# Layout version of the streaming outputs. Progress and outputs of a streaming job
# belong together; a changed layout gets a new folder instead of resuming old state.
STREAM_LAYOUT = "layout-7"


def _stream_root(spark: SparkSession, feed_dir: str) -> str:
    """Folder of the streaming jobs over one input folder; each job keeps its progress
    (the streaming checkpoint) next to its outputs."""
    return work_dir(spark, "stratum", "streams", STREAM_LAYOUT, folder_tag(feed_dir))


def stream_sales_to_silver(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream delivered sales lines into an append-only silver sales folder; return its rows."""
    root = _stream_root(spark, feed_dir)
    lines = sales_stream.sales_lines(spark, stream_path(feed_dir, "crm_sales_details"))
    sales_stream.stream_to_silver(lines, f"{root}/silver_sales/rows", f"{root}/silver_sales/progress")
    return spark.read.parquet(f"{root}/silver_sales/rows")


def stream_sales_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running counts of sales quality problems over streamed sales lines."""
    root = _stream_root(spark, feed_dir)
    counts = sales_stream.CountsFolder(spark, f"{root}/sales_checks/counts")
    lines = sales_stream.sales_lines(spark, stream_path(feed_dir, "crm_sales_details"))
    sales_stream.stream_checks(lines, counts.publish, f"{root}/sales_checks/progress")
    return counts.latest()


def stream_feed_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load delivered feed files as they arrive; one result row per file."""
    root = _stream_root(spark, feed_dir)
    # The parts of a stored table come in no order: any of them may still add to a file.
    any_order = _dt.timedelta(days=36_500)
    ingest = feed_stream.FeedIngest(spark, f"{root}/feed_ingest", allowed_lateness=any_order)
    ingest.run(feed_stream.feed_line_stream(spark, stream_path(feed_dir, "feed_lines")), f"{root}/feed_ingest/progress")
    ingest.drain()  # a file that gets more lines later is loaded anew
    return ingest.results()


def overdue_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feeds whose file came late or is missing, from the feed lines watched as a stream."""
    watch = DeliveryWatch(spark, f"{_stream_root(spark, feed_dir)}/deliveries")
    watch.run(feed_stream.feed_line_stream(spark, stream_path(feed_dir, "feed_lines")))
    return watch.overdue()
