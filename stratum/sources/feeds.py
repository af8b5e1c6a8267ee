"""Reading the six raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.sources.schemas import FEED_NAMES, FEEDS


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One raw feed, read with its declared schema (columns outside it are not read)."""
    schema = FEEDS[name]
    return spark.read.schema(schema).parquet(feed_path(feed_dir, name))


def read_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """All six raw feeds by table name."""
    return {name: read_feed(spark, feed_dir, name) for name in FEED_NAMES}


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Any delivered table of the folder as stored (e.g. the raw feed lines)."""
    return spark.read.parquet(feed_path(feed_dir, name))


def stream_path(feed_dir: str, name: str) -> str:
    """A path under which a stream finds a table stored as one file or as a folder of parts.

    A pattern that only the table's own name matches: streams take plain paths for folders.
    """
    return f"{feed_dir.rstrip('/')}/{name}.parque[t]"
