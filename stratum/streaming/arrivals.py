"""Files arriving in a folder, read as a stream in micro-batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bytes of files in one micro-batch. Each batch costs some seconds besides its rows.
BATCH_BYTES = 1 << 30


def file_stream(
    spark: SparkSession, schema: T.StructType, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet files appearing in ``folder``, up to ``BATCH_BYTES`` or ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
