"""The feed-file parser agrees with plain SQL and follows its rules on hand-made lines."""

from __future__ import annotations

import datetime as dt

from comparing import assert_same_rows, rows_of
from stratum.plans import queries as q
from stratum.plans import expected_sql as ref
from stratum.sources.feed_files import classify_lines, file_results, typed_rows


def test_rejects_match_sql(spark, mid_dir):
    assert_same_rows(q.csv_reject_rows(spark, mid_dir), mid_dir, ref.CSV_REJECT_ROWS_SQL)


def test_load_matches_sql(spark, mid_dir):
    assert_same_rows(q.csv_load(spark, mid_dir), mid_dir, ref.CSV_LOAD_SQL)


def test_load_matches_sql_odd(spark, odd_dir):
    assert_same_rows(q.csv_load(spark, odd_dir), odd_dir, ref.CSV_LOAD_SQL)


def _lines(spark, rows):
    ts = dt.datetime(2026, 1, 5, 2, 0, 0)
    return spark.createDataFrame(
        [(f, n, line, ts) for f, n, line in rows],
        "file_name string, line_no bigint, line string, received_at timestamp_ntz",
    )


def test_rules_on_hand_made_lines(spark):
    # Made-up delivery lines exercising each rule.
    f = "drop_9/source_erp/loc_a101.csv"
    g = "drop_9/source_crm/prd_info.csv"
    lines = _lines(spark, [
        (f, 1, "CID,CNTRY\r"),
        (f, 2, "CU-1,DE\r"),
        (f, 3, "CU-2, US \r"),
        (f, 4, "CU-3\r"),
        (f, 5, "\r"),
        (f, 6, "CU-4," + "x" * 51 + "\r"),
        (f, 7, "CID,CNTRY\r"),
        (f, 8, "CU-5,\r"),
        (g, 1, "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r"),
        (g, 2, " 7 ,AB-CD-K,Name , 12,R ,2020-01-01,\r"),
        (g, 3, "x,AB-CD-K,Name,1,R,2020-01-01,\r"),
        (g, 4, "8,AB-CD-K,Name,1,R,2020-02-30,\r"),
        (g, 5, 'prd_id,"a,b",c,d,e,f,g\r'),
    ])
    classified = classify_lines(lines)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in classified.collect()}
    assert reasons[(f, 2)] is None and reasons[(f, 3)] is None and reasons[(f, 8)] is None
    assert reasons[(f, 4)] == "field_count" and reasons[(f, 5)] == "field_count"
    assert reasons[(f, 6)] == "too_long"
    assert reasons[(f, 7)] is None  # a repeated header of an all-text feed is a valid row
    assert reasons[(g, 2)] is None
    assert reasons[(g, 3)] == "type" and reasons[(g, 4)] == "type"
    assert reasons[(g, 5)] == "field_count"  # quotes do not protect commas
    results = {r["file_name"]: r for r in file_results(lines, classified, max_errors=10).collect()}
    assert results[f]["data_lines"] == 7 and results[f]["rejected_rows"] == 3
    assert results[f]["loaded_rows"] == 4 and results[f]["status"] == "loaded"
    strict = {r["file_name"]: r for r in file_results(lines, classified, max_errors=2).collect()}
    assert strict[f]["status"] == "failed" and strict[f]["loaded_rows"] == 0
    locs = sorted(rows_of(typed_rows(classified, file_results(lines, classified), "erp_loc_a101")), key=str)
    assert ("CU-2", " US ") in locs and ("CU-5", None) in locs and ("CID", "CNTRY") in locs
    prd = rows_of(typed_rows(classified, file_results(lines, classified), "crm_prd_info"))
    assert prd == [(7, "AB-CD-K", "Name ", 12, "R ", dt.date(2020, 1, 1), None)]


def test_delivered_files_round_trip(spark, mid_dir):
    import os
    import tempfile

    from comparing import norm_rows
    from stratum.sources.feeds import read_table
    from stratum.sources.text_files import read_delivered_files

    lines = read_table(spark, mid_dir, "feed_lines")
    root = tempfile.mkdtemp(prefix="deliveries-")
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines.select("file_name", "line_no", "line").collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, numbered in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("\n".join(text for _, text in sorted(numbered)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits per file
    try:
        read_back = read_delivered_files(spark, root)
        assert norm_rows(read_back.select("file_name", "line_no", "line").collect()) == norm_rows(
            lines.select("file_name", "line_no", "line").collect()
        )
        loaded = file_results(read_back, classify_lines(read_back))
        assert norm_rows(loaded.collect()) == norm_rows(file_results(lines, classify_lines(lines)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
