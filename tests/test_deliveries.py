"""The watch over feed files against plain SQL, in any order of arrival and over restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from comparing import assert_same_rows, rows_of
from stratum.plans import expected_sql as ref
from stratum.plans import queries as q
from stratum.sources.schemas import FEED_FILES
from stratum.streaming.deliveries import DeliveryWatch
from stratum.streaming.feeds import LINE_SCHEMA, feed_line_stream

START = dt.datetime(2026, 1, 5, 2)
FEEDS = list(FEED_FILES)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    feed_dir = request.getfixturevalue(folder)
    assert_same_rows(q.overdue_feeds(spark, feed_dir), feed_dir, ref.OVERDUE_FEEDS_SQL)
    # Watching again finds nothing new.
    assert_same_rows(q.overdue_feeds(spark, feed_dir), feed_dir, ref.OVERDUE_FEEDS_SQL)


def test_missing_then_late(spark):
    """Made-up arrivals: a missing feed is reported once due, and gets its time when it comes."""
    folder = tempfile.mkdtemp(prefix="deliveries-")

    def arrive(*files):
        rows = [(name, n, "line", at(minutes + n)) for name, minutes in files for n in (0, 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(f"{folder}/in")
        # A new watch each time, as after a restart.
        watch = DeliveryWatch(spark, f"{folder}/out")
        watch.run(feed_line_stream(spark, f"{folder}/in"))
        return sorted(rows_of(watch.overdue()))

    on_time = [(f"a/{feed}", 5 * n) for n, feed in enumerate(FEEDS[:4])]
    assert arrive(*on_time) == []
    assert arrive((f"a/{FEEDS[4]}", 30)) == [("a", FEEDS[5], at(30), None)]  # exactly when due is in time
    assert arrive((f"a/{FEEDS[5]}", 45)) == [("a", FEEDS[5], at(30), at(45))]
    # Repeated lines change nothing. Files of other feeds only move the clock.
    assert arrive((f"a/{FEEDS[5]}", 50), ("b/readme.txt", 10), ("loose", 12)) == [("a", FEEDS[5], at(30), at(45))]
    # An earlier first file, seen last, moves the due time of its delivery.
    assert arrive((f"a/{FEEDS[0]}", -10)) == [("a", FEEDS[4], at(20), at(30)), ("a", FEEDS[5], at(20), at(45))]
    waiting = arrive((f"b/{FEEDS[0]}", 21))
    assert [r[1] for r in waiting if r[0] == "b"] == []
    assert [r[1:] for r in arrive(("c/other", 60)) if r[0] == "b"] == [(f, at(51), None) for f in sorted(FEEDS[1:])]


def test_nothing_has_arrived(spark):
    assert rows_of(DeliveryWatch(spark, tempfile.mkdtemp(prefix="deliveries-")).overdue()) == []
