"""Streaming feed-file ingestion: load delivered files as they arrive.

Lines of delivered files arrive as Parquet files in a landing folder. A file's lines may come
in any order, spread over several micro-batches and runs, and whether a file loads at all
depends on all of its lines (the error budget):

1. each micro-batch classifies its lines with the batch rules of
   ``stratum.sources.feed_files`` and stages them (``staged/seq=N``);
2. a file with new lines is due once a later arrival time has been seen (minus an allowed
   lateness), or when ``drain`` says that the input is used up for now;
3. all staged lines of the files due are loaded in one step: their typed rows go to
   ``bronze/<feed>``, rejected lines to ``rejects`` and one result row per file to ``files``.

No file is ever closed. If more of its lines come later, it is loaded anew from all of them,
and readers take each file from the last step that loaded it. A line that comes again under
the same file name and line number counts once.

Outputs are kept per step attempt and become visible only when the step commits
(``stratum.streaming.steps``), so a restart that replays a step neither loses nor
duplicates a file, and nothing is overwritten. Micro-batch N is step 2N; the drain after
micro-batch N is step 2N + 1.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.feed_files import MAX_ERRORS, classify_lines, file_results, rejected_lines, typed_rows
from stratum.sources.schemas import FEED_NAMES
from stratum.sources.staged import quarantined_sales, staged_sales
from stratum.streaming.arrivals import file_stream
from stratum.streaming.steps import StepStore

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def feed_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Delivered feed lines as a stream of the Parquet files appearing in ``folder``."""
    return file_stream(spark, LINE_SCHEMA, folder, file_glob, files_per_batch)


class FeedIngest:
    """The streaming file loader and its outputs under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_errors: int = MAX_ERRORS,
        allowed_lateness: _dt.timedelta = _dt.timedelta(0),
    ):
        self.spark = spark
        self.steps = StepStore(spark, root)
        self.max_errors = max_errors
        self.lateness_seconds = int(allowed_lateness.total_seconds())

    # Steps ------------------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the lines of one micro-batch, then load the files that are due."""
        seq, attempt = 2 * batch_id, StepStore.new_attempt()
        lines = batch.persist()
        try:
            self.steps.write("staged", classify_lines(lines, keep=("received_at",)), seq, attempt)
            # A small index of the files each step saw, so later steps find a file's lines
            # without scanning every staged line.
            opened = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
            self.steps.write("opened", opened, seq, attempt)
        finally:
            lines.unpersist()
        self._load(seq, attempt, drain=False)

    def drain(self) -> None:
        """Load every file with new lines, complete or not."""
        opened = self.steps.read("opened")
        if opened is None:
            return
        seq = opened.agg(F.max("seq")).first()[0] + 1
        if not self.steps.is_committed(seq):
            self._load(seq, StepStore.new_attempt(), drain=True)

    def _load(self, seq: int, attempt: str, drain: bool) -> None:
        """Load the files that are due, then commit the step (also when there are none)."""
        opened = self.steps.read("opened", current=(seq, attempt))
        if opened is not None:
            self._load_files(opened.where(F.col("seq") <= F.lit(seq)), seq, attempt, drain)
        self.steps.commit(seq, attempt)

    def _loaded(self) -> DataFrame | None:
        """Each loaded file with the last step that loaded it."""
        done = self.steps.read("files")
        return None if done is None else done.groupBy("file_name").agg(F.max("seq").alias("seq"))

    def _load_files(self, opened: DataFrame, seq: int, attempt: str, drain: bool) -> None:
        files = opened.groupBy("file_name").agg(F.max("received_at").alias("received_at"), F.max("seq").alias("last_lines"))
        loaded = self._loaded()
        if loaded is not None:
            before = loaded.where(F.col("seq") < seq).withColumnRenamed("seq", "loaded")
            files = files.join(before, "file_name", "left").where("loaded is null or loaded < last_lines")
        if not drain:
            horizon = opened.agg(F.max("received_at")).first()[0]
            limit = horizon - _dt.timedelta(seconds=self.lateness_seconds)
            files = files.where(F.col("received_at") < F.lit(limit))
        steps = [r["seq"] for r in opened.join(files.select("file_name"), "file_name", "left_semi")
                 .select("seq").distinct().collect()]
        if not steps:
            return
        staged = self.steps.read("staged", current=(seq, attempt)).where(F.col("seq").isin(steps)).drop("seq")
        pending = staged.join(files.select("file_name"), "file_name", "left_semi").dropDuplicates(
            ["file_name", "line_no"]
        ).persist()
        try:
            results = file_results(files.select("file_name"), pending, self.max_errors).persist()
            source = ("file_name",)
            for feed in FEED_NAMES:
                rows = typed_rows(pending, results, feed, source)
                if feed == "crm_sales_details":
                    self.steps.write("quarantine", quarantined_sales(rows, source), seq, attempt)
                    rows = staged_sales(rows, source)
                self.steps.write(f"bronze/{feed}", rows, seq, attempt)
            self.steps.write("rejects", rejected_lines(pending), seq, attempt)
            self.steps.write("files", results, seq, attempt)
            results.unpersist()
        finally:
            pending.unpersist()

    def run(self, stream: DataFrame, progress: str) -> None:
        """Process everything available. Files that may still grow wait; see ``drain``."""
        query = (
            stream.writeStream.option("checkpointLocation", progress)
            .foreachBatch(self.process)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # Outputs ----------------------------------------------------------------------------

    def _output(self, part: str) -> DataFrame:
        """The rows of every file from the last step that loaded it."""
        rows = self.steps.read(part)
        if rows is None:
            raise FileNotFoundError(f"no committed output in {part}")
        return rows.join(self._loaded(), ["file_name", "seq"], "left_semi").drop("seq")

    def results(self) -> DataFrame:
        return self._output("files")

    def bronze(self, feed: str) -> DataFrame:
        return self._output(f"bronze/{feed}").drop("file_name")

    def quarantine(self) -> DataFrame:
        """Sales lines with an invalid order date, with the reason."""
        return self._output("quarantine").drop("file_name")

    def rejects(self) -> DataFrame:
        return self._output("rejects")
