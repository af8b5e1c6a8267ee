"""Warehouse jobs: counts, atomic replacement under failure, load log, gold publishing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import norm_rows
from stratum.plans import jobs
from stratum.plans import queries as q
from stratum.plans.layers import RunClock, bronze_frames, gold_frames, silver_frames
from stratum.plans.warehouse import Warehouse
from stratum.sources.feeds import read_feeds
from stratum.sources.staged import staged_sales

CLOCK = RunClock(dt.datetime(2027, 1, 1, 3, 0, 0), dt.date(2027, 1, 1))


def _warehouse(spark, name):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"wh-{name}-"), prefix=f"t_{name}_")


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    """A warehouse after one bronze and silver load of the smallest table set."""
    wh = _warehouse(spark, "loaded")
    feeds = read_feeds(spark, small_dir)
    run = jobs.Run.start(CLOCK)
    bronze = {r["table_name"]: r for r in jobs.load_bronze(wh, feeds, run).collect()}
    silver = {r["table_name"]: r["rows_written"] for r in jobs.load_silver(wh, run).collect()}
    return wh, feeds, run, bronze, silver


def test_bronze_counts(loaded):
    wh, feeds, _, bronze, _ = loaded
    assert list(bronze) == list(feeds)
    for name, df in feeds.items():
        row = bronze[name]
        assert row["rows_loaded"] + row["rows_rejected"] == df.count()
        assert wh.read("bronze", name).count() == row["rows_loaded"]
    assert bronze["crm_sales_details"]["rows_rejected"] == (
        feeds["crm_sales_details"].count() - staged_sales(feeds["crm_sales_details"]).count()
    )
    for name in feeds:
        if name != "crm_sales_details":
            assert bronze[name]["rows_rejected"] == 0


def test_silver_counts_and_stamp(loaded):
    wh, feeds, _, _, silver = loaded
    customers = feeds["crm_cust_info"]
    assert silver["crm_cust_info"] == customers.where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    assert silver["crm_sales_details"] == wh.read("bronze", "crm_sales_details").count()
    for name in ("crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert silver[name] == wh.read("bronze", name).count()
    stamps = wh.read("silver", "erp_loc_a101").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [CLOCK.load_ts]


def test_load_log_has_one_row_per_table_load(loaded):
    wh, _, run, _, _ = loaded
    log = wh.load_log().where(F.col("run_id") == run.run_id).collect()
    assert len(log) == 12
    assert {(r["layer"], r["status"]) for r in log} == {("bronze", "OK"), ("silver", "OK")}
    assert all(r["seconds"] >= 0 and r["error"] is None for r in log)


def test_failed_table_keeps_previous_contents(spark, small_dir):
    wh = _warehouse(spark, "fail")
    feeds = read_feeds(spark, small_dir)
    jobs.load_bronze(wh, feeds, jobs.Run.start(CLOCK))
    before = norm_rows(wh.read("bronze", "erp_cust_az12").collect())
    # Made-up failure: the demographics feed raises while its table is written.
    broken = dict(feeds)
    broken["erp_cust_az12"] = feeds["erp_cust_az12"].withColumn("gen", F.raise_error(F.lit("feed unreadable")))
    broken["crm_cust_info"] = feeds["crm_cust_info"].where("cst_id IS NOT NULL")
    run = jobs.Run.start(CLOCK)
    with pytest.raises(Exception):
        jobs.load_bronze(wh, broken, run, concurrent=False)
    assert norm_rows(wh.read("bronze", "erp_cust_az12").collect()) == before
    assert wh.read("bronze", "crm_cust_info").count() == broken["crm_cust_info"].count()
    log = {r["table_name"]: r for r in wh.load_log().where(F.col("run_id") == run.run_id).collect()}
    assert log["erp_cust_az12"]["status"] == "FAILED" and "feed unreadable" in log["erp_cust_az12"]["error"]
    assert log["erp_cust_az12"]["rows"] is None
    assert "erp_loc_a101" not in log  # tables after the failure are never reached
    # A rerun from the start repairs everything.
    jobs.load_bronze(wh, feeds, jobs.Run.start(CLOCK))
    assert wh.read("bronze", "crm_cust_info").count() == feeds["crm_cust_info"].count()


def test_published_views_equal_frames(loaded):
    wh, _, _, _, _ = loaded
    counts = {r["object_name"]: r["row_count"] for r in jobs.publish_gold(wh).collect()}
    frames = gold_frames(jobs.silver_tables(wh)).frames()
    for name, frame in frames.items():
        view = wh.read("gold", name)
        assert view.columns == frame.columns
        assert norm_rows(view.collect()) == norm_rows(frame.collect())
        assert counts[name] == view.count()


def test_materialized_fact_keys_exist_in_stored_dimensions(loaded):
    wh, _, _, _, _ = loaded
    counts = {r["table_name"]: r["row_count"] for r in jobs.materialize_gold(wh).collect()}
    fact = wh.read("gold", "fact_sales")
    assert counts["fact_sales"] == fact.count()
    for key, dim in (("product_key", "dim_products"), ("customer_key", "dim_customers")):
        keys = wh.read("gold", dim).select(key)
        missing = fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti").count()
        assert missing == 0
        n = keys.count()
        assert keys.agg(F.min(key), F.max(key), F.countDistinct(key)).first() == (1, n, n)
    # The published names are views at all times; only what they show is replaced.
    assert wh.is_view("gold", "fact_sales")


def test_a_long_error_is_logged_whole(spark):
    wh = _warehouse(spark, "long_error")
    wh.create_layers()
    # Made-up failure with a text of 6,000 characters.
    def fail():
        raise ValueError("x" * 6000)
    run = jobs.Run.start(CLOCK)
    with pytest.raises(ValueError):
        jobs._load_tables(wh, run, "bronze", [("t", fail)])
    assert wh.load_log().first()["error"] == "ValueError: " + "x" * 6000


def test_files_on_disk_reach_the_gold_fact(spark):
    """Made-up delivery: one customer, one product, two good sales lines and two bad ones."""
    from pathlib import Path

    from stratum.sources.text_files import read_delivered_files

    root = Path(tempfile.mkdtemp(prefix="delivery-"))
    files = {
        "source_crm/cust_info.csv": ["id,key,first,last,marital,gender,created", "7,CU7, Ann ,Li,M,F,2020-01-02"],
        "source_crm/prd_info.csv": ["id,key,name,cost,line,start,end", "1,AA-BB-P1,Bike,5,M ,2019-01-01,"],
        "source_crm/sales_details.csv": [
            "ord,prd,cust,order,ship,due,sales,qty,price", "SO1,P1,7,20200105,20200112,20200120,10,2,5",
            "SO2,P9,8,20200105,20200112,20200120,,3,4", "SO3,P1,7,0,20200112,20200120,10,2,5", "SO4,P1",
        ],
        "source_erp/px_cat_g1v2.csv": ["id,cat,subcat,maintenance", "AA_BB,Bikes,Road,Yes"],
    }
    for name, lines in files.items():
        (root / "drop_1" / name).parent.mkdir(parents=True, exist_ok=True)
        (root / "drop_1" / name).write_text("\r\n".join(lines) + "\r\n")
    wh = _warehouse(spark, "files")
    fact = jobs.warehouse_from_files(wh, read_delivered_files(spark, str(root)), jobs.Run.start(CLOCK))
    order, ship, due = dt.date(2020, 1, 5), dt.date(2020, 1, 12), dt.date(2020, 1, 20)
    assert sorted(tuple(r) for r in fact.collect()) == [
        ("SO1", 1, 1, order, ship, due, 10, 2, 5), ("SO2", None, None, order, ship, due, 12, 3, 4),
    ]
    assert [r["sls_ord_num"] for r in wh.read("bronze", jobs.QUARANTINE_TABLE).collect()] == ["SO3"]
    assert [r["reason"] for r in wh.read("audit", "feed_rejects").collect()] == ["field_count"]
    assert wh.read("bronze", "erp_loc_a101").count() == 0


def test_null_sentinel_dates_is_idempotent(loaded):
    wh, feeds, _, _, _ = loaded
    first = jobs.null_sentinel_dates(wh).collect()
    second = jobs.null_sentinel_dates(wh).collect()
    assert norm_rows(first) == norm_rows(second)
    assert len(first) == feeds["crm_prd_info"].count()
    assert not any(r["prd_end_dt"] == dt.date(1900, 1, 1) for r in first)


def test_upsert_by_year_equals_full_build(spark, small_dir):
    wh = _warehouse(spark, "upsert")
    wh.create_layers()
    customers = read_feeds(spark, small_dir)["crm_cust_info"]
    year = F.year("cst_created_date")
    years = sorted(r[0] for r in customers.select(year).where(year.isNotNull()).distinct().collect())
    stamps = {}
    for i, y in enumerate(years):
        stamps[y] = dt.datetime(2027, 1, 1) + dt.timedelta(hours=i)
        jobs.upsert_customers(wh, customers.where(year == y), stamps[y])
    stamps[None] = dt.datetime(2027, 2, 1)
    jobs.upsert_customers(wh, customers.where(F.col("cst_created_date").isNull()), stamps[None])
    merged = jobs.cleansed_current_customers(wh)
    full = silver_frames(bronze_frames(read_feeds(spark, small_dir)), CLOCK)["crm_cust_info"]
    assert norm_rows(merged.drop("dwh_create_date").collect()) == norm_rows(full.drop("dwh_create_date").collect())
    # Each row carries the load time of the delivery that wrote it: the winning row's year.
    for r in merged.collect():
        created = r["cst_created_date"]
        assert r["dwh_create_date"] == stamps[created.year if created else None]


def test_upsert_leaves_other_buckets_alone(spark, small_dir):
    wh = _warehouse(spark, "buckets")
    wh.create_layers()
    customers = read_feeds(spark, small_dir)["crm_cust_info"]
    jobs.upsert_customers(wh, customers, dt.datetime(2027, 1, 1))

    def files():
        rows = wh.read("silver", "customers_current").select("bucket", F.input_file_name()).distinct().collect()
        return {(r[0], r[1]) for r in rows}

    before = files()
    one = customers.where("cst_id is not null").limit(1).withColumn("cst_created_date", F.lit(dt.date(2030, 1, 1)))
    assert jobs.upsert_customers(wh, one, dt.datetime(2027, 1, 2)) < wh.read("silver", "customers_current").count()
    assert len({bucket for bucket, _ in before - files()}) == 1
    newest = wh.read("silver", "customers_current").where("cst_created_date = DATE'2030-01-01'")
    assert newest.count() == 1


def test_quality_report(loaded):
    wh, feeds, run, _, _ = loaded
    report = {r["check_name"]: r for r in jobs.quality_report(wh, feeds["crm_sales_details"], run).collect()}
    assert len(report) == 16
    assert sum(r["expect_empty"] for r in report.values()) == 11
    assert report["check_customer_keys"]["rows_found"] == 0
    domain = wh.read("silver", "erp_loc_a101").select("cntry").distinct().count()
    assert report["profile_country"]["rows_found"] == domain


def test_replace_switches_versions_and_columns(spark):
    wh = _warehouse(spark, "versions")
    wh.create_layers()
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert wh.replace("bronze", "t", first) == 1
    old_location = wh.location("bronze", "t")
    second = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert wh.replace("bronze", "t", second) == 2
    assert wh.location("bronze", "t") != old_location
    assert wh.read("bronze", "t").count() == 2
    # The previous version is still complete in its own folder.
    assert spark.read.parquet(old_location).count() == 1
    widened = spark.createDataFrame([(3, "c", 1.5)], "id bigint, v string, w double")
    wh.replace("bronze", "t", widened)
    assert wh.read("bronze", "t").columns == ["id", "v", "w"]


def test_quarantine_and_bronze_sales_account_for_every_line(loaded):
    wh, feeds, _, _, _ = loaded
    stored = jobs.store_quarantine(wh, feeds["crm_sales_details"])
    assert wh.exists("bronze", jobs.QUARANTINE_TABLE)
    delivered = feeds["crm_sales_details"].count()
    assert stored.count() + wh.read("bronze", "crm_sales_details").count() == delivered
    assert {r["reason"] for r in stored.select("reason").distinct().collect()} <= {"missing", "format", "calendar"}


def test_concurrent_bronze_failure_keeps_previous_contents(spark, small_dir):
    wh = _warehouse(spark, "concurrent")
    feeds = read_feeds(spark, small_dir)
    jobs.load_bronze(wh, feeds, jobs.Run.start(CLOCK))
    before = norm_rows(wh.read("bronze", "crm_prd_info").collect())
    # Made-up failure: the product feed raises while its table is written.
    broken = dict(feeds)
    broken["crm_prd_info"] = feeds["crm_prd_info"].withColumn("prd_nm", F.raise_error(F.lit("cut off")))
    run = jobs.Run.start(CLOCK)
    with pytest.raises(Exception):
        jobs.load_bronze(wh, broken, run)
    assert norm_rows(wh.read("bronze", "crm_prd_info").collect()) == before
    log = {r["table_name"]: r["status"] for r in wh.load_log().where(F.col("run_id") == run.run_id).collect()}
    assert log.pop("crm_prd_info") == "FAILED"
    assert set(log.values()) == {"OK"} and len(log) == 5


def test_reset_empties_the_layers_and_nothing_else(spark, small_dir):
    wh = q.warehouse_for(spark, small_dir, "resettest")
    assert [tuple(r) for r in jobs.reset_warehouse(wh).collect()] == [("bronze", 0), ("silver", 0), ("gold", 0)]
    fact = norm_rows(jobs.run_warehouse(wh, read_feeds(spark, small_dir)).collect())
    spark.sql(f"CREATE TABLE {wh.name('silver', 'left_over')} USING parquet AS SELECT 1 AS x")
    spark.sql(f"CREATE VIEW {wh.name('bronze', 'a_view')} AS SELECT 1 AS x")
    stored, logged = wh.location("star", "fact_sales"), wh.load_log().count()
    assert spark.read.parquet(stored).count() > 0
    for _ in range(2):
        assert [tuple(r) for r in jobs.reset_warehouse(wh).collect()] == [("bronze", 0), ("silver", 0), ("gold", 0)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(stored)
    assert wh.load_log().count() == logged
    assert norm_rows(jobs.run_warehouse(wh, read_feeds(spark, small_dir)).collect()) == fact
