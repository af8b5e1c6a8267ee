"""Delivered feed files on storage, read as feed lines.

A delivery is a folder of CSV files (``<delivery>/<source>/<file>.csv``). Each file
becomes the line table the file loader parses: ``file_name`` (the path's last
``depth`` segments), ``line_no`` (1-based), ``line`` exactly as received (a trailing
CR is kept: lines are split on LF only) and ``received_at`` (the file's modification
time).

Files are read in parallel splits. A split knows its file and its start offset, so
line numbers are each line's position within its split plus the number of lines in
the file's earlier splits, so a large file is never numbered by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_files(
    spark: SparkSession,
    root: str,
    file_glob: str = "*.[cC][sS][vV]",
    depth: int = 3,
) -> DataFrame:
    """All delivered files below ``root`` as (file_name, line_no, line, received_at)."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(root)
    )
    segments = "/".join([r"[^/]+"] * depth)
    lines = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), rf"({segments})$", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        # Increases in reading order within a split, which is the order of its lines.
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    per_split = lines.groupBy("file_name", "__split").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "file_name", "__split", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    in_split = Window.partitionBy("file_name", "__split").orderBy("__pos")
    numbered = lines.withColumn("__rn", F.row_number().over(in_split)).join(offsets, ["file_name", "__split"])
    return numbered.select(
        "file_name",
        (F.col("__offset") + F.col("__rn")).cast("bigint").alias("line_no"),
        "line",
        "received_at",
    )
