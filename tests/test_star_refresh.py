"""A star refreshed delivery by delivery against full builds of all that was delivered."""

from __future__ import annotations

import uuid

from comparing import norm_rows
from pyspark.sql import functions as F
from stratum.plans.layers import RunClock, bronze_frames, gold_frames, silver_frames
from stratum.plans.queries import warehouse_for
from stratum.plans.star_refresh import CUSTOMERS, ERP_FEEDS, FACT, PRODUCTS, StarRefresh, _marked, with_ids
from stratum.sources.feeds import read_feeds


def test_each_delivery_gives_the_star_of_a_full_build(spark, small_dir):
    feeds, clock = read_feeds(spark, small_dir), RunClock.now()
    # The first part lacks customers and products that its sales name; 'again' repeats the second.
    late = {name: F.pmod(F.xxhash64(*feeds[name].columns[:1]), F.lit(3)) == 0 for name in feeds if name not in ERP_FEEDS}
    first = {name: df.where(~late[name]) if name in late else df for name, df in feeds.items()}
    second = {name: feeds[name].where(late[name]) for name in late}
    star = StarRefresh(warehouse_for(spark, small_dir, f"star_{uuid.uuid4().hex[:8]}"), clock)
    keys = {}
    for number, delivery, delivered in ((0, first, first), (1, second, feeds), (1, second, feeds)):
        star.apply(delivery, number)
        full = gold_frames(silver_frames(bronze_frames(delivered), clock))
        expected = with_ids(full.fact_sales, full.dim_products, full.dim_customers)
        assert norm_rows(star.fact_with_ids().collect()) == norm_rows(expected.collect())
        for table, key, frame in ((CUSTOMERS, "customer_key", full.dim_customers), (PRODUCTS, "product_key", full.dim_products)):
            rows = star.wh.read("gold", table)
            assert norm_rows(rows.drop(key).collect()) == norm_rows(frame.drop(key).collect())
            known = {(r.member, r.nth): r[key] for r in star.wh.read("star", table).collect()}
            assert len(set(known.values())) == len(known)
            # Keys stay with their customer or product.
            assert all(known[m] == k for m, k in keys.get(table, {}).items() if m in known)
            keys[table] = known


def test_untouched_quarters_keep_their_files(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    ship = F.col("sls_ship_dt")
    star = StarRefresh(warehouse_for(spark, small_dir, f"star_{uuid.uuid4().hex[:8]}"), RunClock.now())
    star.apply(feeds | {"crm_sales_details": feeds["crm_sales_details"].where(ship < "20230101")}, 0)

    def files():
        found = star.wh.read("star", FACT).select("quarter", F.input_file_name().alias("file")).distinct()
        return {r.quarter: r.file for r in found.where("quarter < 20224").collect()}

    before = files()
    star.apply({"crm_sales_details": feeds["crm_sales_details"].where(ship >= "20230201")}, 1)
    assert before and files() == before


def test_stored_facts_are_not_shuffled_to_find_those_a_delivery_changes(spark):
    facts = spark.createDataFrame(
        [("A1 ", 1, 0), ("a2", 2, 0), ("a3", None, 0), (None, 4, 1)], "sls_prd_key string, sls_cust_id bigint, delivery int"
    )
    products, customers = spark.createDataFrame([("A1",)], "member string"), spark.createDataFrame([(2,)], "member bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = _marked(facts, products, customers, 1)
        assert {r.sls_prd_key: r.stale for r in marked.collect()} == {"A1 ": True, "a2": True, "a3": False, None: True}
        assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_known_products_that_match_more_or_fewer_categories_correct_their_facts(spark, small_dir):
    feeds, clock = read_feeds(spark, small_dir), RunClock.now()
    star = StarRefresh(warehouse_for(spark, small_dir, f"star_{uuid.uuid4().hex[:8]}"), clock)
    categories, locations = feeds["erp_px_cat_g1v2"], feeds["erp_loc_a101"]
    doubled = {"erp_px_cat_g1v2": categories.unionByName(categories), "erp_loc_a101": locations.unionByName(locations.limit(500))}
    star.apply(feeds, 0)
    for number, delivery in ((1, doubled), (2, {name: feeds[name] for name in doubled})):
        star.apply(delivery, number)
        full = gold_frames(silver_frames(bronze_frames(feeds | delivery), clock))
        expected = with_ids(full.fact_sales, full.dim_products, full.dim_customers)
        assert norm_rows(star.fact_with_ids().collect()) == norm_rows(expected.collect())
