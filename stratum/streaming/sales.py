"""Streaming sales: cleanse lines into silver as they arrive, and keep running checks.

Sales lines arrive as Parquet files in a landing folder. Both jobs use Structured
Streaming with a checkpoint in the shared folder: progress is committed per
micro-batch, so a restart resumes after the last committed batch, never losing or
repeating a line. The same column rules as the batch build are applied, so the
streamed silver rows equal the batch silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.measures import measures_inconsistent
from stratum.plans import silver
from stratum.sources.schemas import FEEDS
from stratum.sources.staged import convert_sales, staged_sales
from stratum.streaming.arrivals import file_stream
from stratum.streaming.steps import StepStore


def sales_lines(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Delivered sales lines as a stream of the Parquet files appearing in ``folder``."""
    return file_stream(spark, FEEDS["crm_sales_details"], folder, file_glob, files_per_batch)


def cleansed_sales(lines: DataFrame) -> DataFrame:
    """Silver sales rows of a stream (or batch) of delivered lines, stamped with the write time."""
    return staged_sales(lines).select(
        *silver.sales_rules(), F.localtimestamp().cast("timestamp_ntz").alias("dwh_create_date")
    )


def stream_to_silver(lines: DataFrame, output: str, progress: str) -> None:
    """Append cleansed sales lines to the Parquet folder ``output`` until the input is drained.

    The file sink records each committed batch in its own log, so together with the
    checkpoint at ``progress`` every line is written exactly once, also across
    restarts.
    """
    query = (
        cleansed_sales(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


CHECK_NAMES = ("order_date_rejected", "sales_date_order", "sales_measures")


def check_flags(lines: DataFrame) -> DataFrame:
    """Per line: dropped by the staged load, or, once cleansed, failing a sales check."""
    converted = convert_sales(lines)
    valid = F.col("sls_order_dt").isNotNull()
    cleansed = converted.select(valid.alias("__valid"), *silver.sales_rules())
    date_bad = F.coalesce(
        (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")),
        F.lit(False),
    )
    return cleansed.select(
        (~F.col("__valid")).alias("order_date_rejected"),
        (F.col("__valid") & date_bad).alias("sales_date_order"),
        (F.col("__valid") & measures_inconsistent("sls_sales", "sls_quantity", "sls_price")).alias("sales_measures"),
    )


def running_counts(lines: DataFrame) -> DataFrame:
    """One running row of counts per check (a stateful global aggregation)."""
    flags = check_flags(lines)
    return flags.agg(*[F.count(F.when(F.col(c), 1)).alias(c) for c in CHECK_NAMES])


def as_rows(counts: DataFrame) -> DataFrame:
    """The one-row counts as (check_name, rows_found) rows."""
    pairs = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("rows_found")) for c in CHECK_NAMES]
    return counts.select(F.explode(F.array(*pairs)).alias("__c")).select("__c.check_name", "__c.rows_found")


def stream_checks(lines: DataFrame, publish, progress: str) -> None:
    """Maintain the running check counts; each batch hands the complete counts to ``publish``.

    ``publish(batch_df, batch_id)`` should replace its target, so a replayed batch
    leaves the same result. The aggregation state lives in the checkpoint, so a
    restart does not count a line twice.
    """
    query = (
        running_counts(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", progress)
        .foreachBatch(lambda df, batch_id: publish(as_rows(df), batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class CountsFolder:
    """Durable home of the running counts: one committed attempt per micro-batch.

    The newest committed batch holds the current counts. A replayed batch writes a
    new attempt instead of overwriting, and the counts outlive the session.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.steps = StepStore(spark, root)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        attempt = StepStore.new_attempt()
        self.steps.write("counts", rows, batch_id, attempt)
        self.steps.commit(batch_id, attempt)

    def latest(self) -> DataFrame:
        recorded = self.steps.read("counts")
        if recorded is None:
            raise FileNotFoundError("no committed counts yet")
        newest = recorded.agg(F.max("seq").alias("seq"))
        return recorded.join(F.broadcast(newest), "seq").select("check_name", "rows_found")
