"""Streaming jobs give the batch results, however the input is split into arrivals."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from comparing import norm_rows
from stratum.plans import checks
from stratum.plans.layers import RunClock, silver_frames, bronze_frames
from stratum.sources.feed_files import classify_lines, file_results, typed_rows
from stratum.sources.feeds import read_feed, read_feeds, read_table
from stratum.streaming import feeds as feed_stream
from stratum.streaming import sales as sales_stream


def _arrivals(df, folder, pieces=4):
    """Write ``df`` as several Parquet files, each a separate arrival."""
    df.repartition(pieces).write.parquet(folder)


def test_silver_sales_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-silver-")
    raw = read_feed(spark, small_dir, "crm_sales_details")
    _arrivals(raw, f"{work}/in")
    lines = sales_stream.sales_lines(spark, f"{work}/in")
    sales_stream.stream_to_silver(lines, f"{work}/out", f"{work}/progress")
    # A restart with nothing new must not write anything again.
    sales_stream.stream_to_silver(sales_stream.sales_lines(spark, f"{work}/in"), f"{work}/out", f"{work}/progress")
    streamed = spark.read.parquet(f"{work}/out").drop("dwh_create_date")
    batch = silver_frames(bronze_frames(read_feeds(spark, small_dir)), RunClock.now())["crm_sales_details"]
    assert norm_rows(streamed.collect()) == norm_rows(batch.drop("dwh_create_date").collect())


def test_small_files_share_a_micro_batch(spark, small_dir):
    """A stream takes as many files at a time as fit in a batch, unless told how many."""
    work = tempfile.mkdtemp(prefix="stream-batches-")
    for name, read in (("crm_sales_details", sales_stream.sales_lines), ("feed_lines", feed_stream.feed_line_stream)):
        _arrivals(read_table(spark, small_dir, name), f"{work}/{name}")
        for limit, batches in ((None, {0}), (2, {0, 1})):
            seen = set()
            query = read(spark, f"{work}/{name}", files_per_batch=limit).writeStream.foreachBatch(lambda df, n: seen.add(n))
            query.option("checkpointLocation", f"{work}/{name}-{limit}").trigger(availableNow=True).start().awaitTermination()
            assert seen == batches


def test_sales_checks_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-checks-")
    raw = read_feed(spark, small_dir, "crm_sales_details")
    _arrivals(raw, f"{work}/in", pieces=3)
    counts = sales_stream.CountsFolder(spark, f"{work}/counts")
    sales_stream.stream_checks(sales_stream.sales_lines(spark, f"{work}/in"), counts.publish, f"{work}/progress")
    sales_stream.stream_checks(sales_stream.sales_lines(spark, f"{work}/in"), counts.publish, f"{work}/progress")
    got = {r["check_name"]: r["rows_found"] for r in counts.latest().collect()}
    silver = silver_frames(bronze_frames(read_feeds(spark, small_dir)), RunClock.now())["crm_sales_details"]
    assert got["order_date_rejected"] == raw.count() - silver.count()
    assert got["sales_date_order"] == checks.sales_date_order(silver).count()
    assert got["sales_measures"] == checks.sales_measures_offending(silver).count()


def test_feed_ingest_stream_equals_batch_and_skips_seen_files(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-feeds-")
    lines = read_table(spark, mid_dir, "feed_lines")
    # Files arrive in order of arrival time, each split over two Parquet parts, so
    # one file's lines reach the loader in several micro-batches.
    arrivals = lines.groupBy("file_name").agg(F.max("received_at").alias("t")).orderBy("t").collect()
    files = [r["file_name"] for r in arrivals]
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).repartition(2).write.parquet(f"{work}/in/arrival_{i:02d}")
    ingest = feed_stream.FeedIngest(spark, f"{work}/out")
    stream = feed_stream.feed_line_stream(spark, f"{work}/in/*", files_per_batch=1)
    ingest.run(stream, f"{work}/progress")
    # The first file delivered again, as a new arrival: it must not load twice.
    lines.where(F.col("file_name") == files[0]).write.parquet(f"{work}/in/arrival_zz")
    ingest.run(feed_stream.feed_line_stream(spark, f"{work}/in/*", files_per_batch=1), f"{work}/progress")
    ingest.drain()
    expected = file_results(lines, classify_lines(lines))
    assert norm_rows(ingest.results().collect()) == norm_rows(expected.collect())
    loaded = ingest.bronze("crm_cust_info").count()
    sales = expected.where(F.col("file_name").contains("sales_details")).agg(F.sum("loaded_rows")).first()[0]
    assert ingest.bronze("crm_sales_details").count() + ingest.quarantine().count() == sales
    expected_cust = expected.where(F.col("file_name").contains("cust_info")).agg(F.sum("loaded_rows")).first()[0]
    assert loaded == expected_cust


def test_step_store_shows_one_committed_attempt_per_step(spark):
    from stratum.streaming.steps import StepStore

    store = StepStore(spark, tempfile.mkdtemp(prefix="steps-"))
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    # Step 0: a stopped attempt (no commit), then a committed one.
    store.write("out", rows, 0, "a1")
    store.write("out", rows.limit(1), 0, "a2")
    store.commit(0, "a2")
    assert sorted(r["v"] for r in store.read("out").collect()) == [1]
    # A replay of step 0 that commits again does not double the rows.
    store.write("out", rows.limit(1), 0, "a3")
    store.commit(0, "a3")
    assert store.read("out").count() == 1
    # The running attempt of step 1 is visible to itself before it commits.
    store.write("out", rows, 1, "b1")
    assert store.read("out").count() == 1
    assert store.read("out", current=(1, "b1")).count() == 3
    assert store.is_committed(0) and not store.is_committed(1)


def test_a_file_may_arrive_over_two_runs(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-two-runs-")
    lines = read_table(spark, mid_dir, "feed_lines").where(F.col("file_name").contains("loc_a101"))
    for half in (0, 1):
        lines.where(F.col("line_no") % 2 == half).write.parquet(f"{work}/in/part_{half}")
        ingest = feed_stream.FeedIngest(spark, f"{work}/out")
        ingest.run(feed_stream.feed_line_stream(spark, f"{work}/in/*"), f"{work}/progress")
    ingest.drain()
    expected = file_results(lines, classify_lines(lines))
    assert norm_rows(ingest.results().collect()) == norm_rows(expected.collect())


def test_tables_stored_as_folders_of_parts(spark, small_dir):
    from stratum.plans import queries as q

    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("crm_sales_details", "feed_lines"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for query in (q.stream_sales_to_silver, q.stream_sales_checks, q.stream_feed_ingest):
        whole, parts = (query(spark, d).drop("dwh_create_date").collect() for d in (small_dir, folder))
        assert whole and norm_rows(whole) == norm_rows(parts)


def test_lines_that_come_after_a_run_still_count(spark, small_dir):
    """The query over half of a file's lines, and again when the others and repeats have come."""
    from stratum.plans import queries as q
    from stratum.sources.schemas import FEED_NAMES
    from stratum.sources.staged import quarantined_sales, staged_sales

    folder = tempfile.mkdtemp(prefix="late-lines-")
    lines = read_table(spark, small_dir, "feed_lines")
    expected = file_results(lines, classify_lines(lines))
    for part in (F.col("line_no") % 2 == 0, F.col("line_no") % 4 != 2):
        lines.where(part).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
        found = q.stream_feed_ingest(spark, folder).collect()
    assert norm_rows(found) == norm_rows(expected.collect())
    assert norm_rows(q.stream_feed_ingest(spark, folder).collect()) == norm_rows(found)
    ingest = feed_stream.FeedIngest(spark, f"{q._stream_root(spark, folder)}/feed_ingest")
    classified = classify_lines(lines)
    for feed in FEED_NAMES:
        rows = typed_rows(classified, expected, feed)
        if feed == "crm_sales_details":
            assert norm_rows(ingest.quarantine().collect()) == norm_rows(quarantined_sales(rows).collect())
            rows = staged_sales(rows)
        assert norm_rows(ingest.bronze(feed).collect()) == norm_rows(rows.collect())
