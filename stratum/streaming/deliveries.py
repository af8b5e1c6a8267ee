"""Watch feed files arrive and report those that are late or missing.

Every delivery should bring the same feeds. They are all due a fixed time after its first
file. The clock is the latest arrival seen in the whole input, so a replay of old lines
gives the same report as watching them live.

A micro-batch leaves one small row per file: its first and last arrival in that batch. The
report takes the earliest and latest of them. Lines may therefore come in any order and any
number of times, and a batch that a restart repeats changes nothing. That is also why no
watermark is used: it would drop the late lines that this report is about.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.schemas import FEED_FILES

DUE_AFTER = _dt.timedelta(minutes=30)

ARRIVALS = "file_name string, first_at timestamp_ntz, last_at timestamp_ntz"


def overdue_feeds(arrivals: DataFrame, feeds: Sequence[str] = tuple(FEED_FILES), limit: _dt.timedelta = DUE_AFTER) -> DataFrame:
    """Feeds that came after they were due, or have not come though their time has passed.

    ``arrivals`` holds ``file_name``, ``first_at`` and ``last_at``, any number of rows per
    file. What stands before the first '/' of a file name is the delivery, the rest the feed,
    in any case, as the file loader reads it.
    Files of other feeds only move the clock. Returns ``delivery``, ``feed``, ``due_at`` and
    ``arrived_at`` (NULL while missing); a file that comes exactly when due is in time.
    """
    parts = F.split("file_name", "/", 2)
    files = arrivals.groupBy(parts[0].alias("delivery"), F.lower(F.get(parts, F.lit(1))).alias("feed")).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    came = files.where(F.col("feed").isin(*feeds))
    # A delivery has one entry per feed at most, so its map is small.
    deliveries = came.groupBy("delivery").agg(
        (F.min("first_at") + F.lit(limit)).alias("due_at"),
        F.map_from_entries(F.collect_list(F.struct("feed", "first_at"))).alias("came"),
    )
    clock = files.agg(F.max("last_at").alias("now"))  # one row
    expected = deliveries.crossJoin(F.broadcast(clock)).withColumn("feed", F.explode(F.array(*map(F.lit, feeds))))
    arrived = F.try_element_at("came", F.col("feed"))
    return expected.select("delivery", "feed", "due_at", arrived.alias("arrived_at"), "now").where(
        F.coalesce("arrived_at", "now") > F.col("due_at")
    ).drop("now")


class DeliveryWatch:
    """A stream of feed lines, kept as the arrival times of their files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Note when the files of one micro-batch arrived."""
        seen = batch.groupBy("file_name").agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
        seen.write.mode("append").parquet(f"{self.root}/arrivals")

    def run(self, stream: DataFrame) -> None:
        """Process everything available, going on where the last run stopped."""
        query = (
            stream.writeStream.option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self.process)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def arrivals(self) -> DataFrame:
        try:
            return self.spark.read.schema(ARRIVALS).parquet(f"{self.root}/arrivals")
        except AnalysisException:  # nothing has arrived yet
            return self.spark.createDataFrame([], ARRIVALS)

    def overdue(self, limit: _dt.timedelta = DUE_AFTER) -> DataFrame:
        """The report as of the latest arrival; it may be read at any time, also while lines stream in."""
        return overdue_feeds(self.arrivals(), limit=limit)
