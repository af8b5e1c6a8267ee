"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratum.session import shared_dir

#: Keeps digits, a-z and all non-ASCII bytes, lower-cases A-Z and blanks the rest.
WORD_BYTES = bytes(
    b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128
    else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null text is empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of digits, letters and non-ASCII."""
    return text.translate(WORD_BYTES).split()


def query_blocks(items: DataFrame, text_col: str, block_bytes: int, row_bytes: int = 0) -> Iterator[pa.Table]:
    """The distinct rows of a query set in blocks of about ``block_bytes``, one at a time.

    A row counts as its text plus ``row_bytes``. Rows are dealt by a hash of all their
    columns and the deal is stored, so the blocks are disjoint and only one of them is
    ever held here.
    """
    shared_dir(items.sparkSession)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + row_bytes
    total = items.agg(F.sum(size)).first()[0] or 0
    n_blocks = -(-total // block_bytes)
    dealt = items.distinct().withColumn("block_of_row", F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)))
    if n_blocks > 1:
        dealt = dealt.repartition("block_of_row").checkpoint()
    for block in range(n_blocks):
        yield dealt.where(F.col("block_of_row") == block).drop("block_of_row").toArrow()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def joined_sha256(values: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)
