"""Feed files delivered as raw text lines: parse, type, reject, and load.

A delivered file is the set of lines sharing ``file_name``; its feed is the path
below the delivery folder (``drop_0001/source_crm/cust_info.csv`` is the customer
feed). Line 1 is the header and is skipped. Every other line, after removing one
trailing CR, is split on every comma (quotes are ordinary characters) and checked
against the feed's declared columns:

- ``field_count``: the number of fields differs from the feed's column count;
- ``type``: a non-empty field is not a valid integer (optional sign then digits) or
  ``yyyy-MM-dd`` date, surrounding spaces allowed;
- ``too_long``: a text field is longer than 50 characters.

The first matching reason wins. Empty fields become NULL and text keeps its spaces.
A file with more than ``max_errors`` rejected lines is failed and loads nothing.

All of it is column expressions over the line table, evaluated per line in the scan
stage; only the per-file counts need a (partially aggregated) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.schemas import FEED_FILES, FEEDS

# Longest text a field may hold.
MAX_TEXT = 50
# Rejected lines a file may have and still load.
MAX_ERRORS = 10


def feed_of(file_name: Column) -> Column:
    """The feed table a delivered file belongs to (NULL for an unknown path)."""
    path = F.lower(F.regexp_extract(file_name, r"^[^/]*/(.*)$", 1))
    expr = None
    for suffix, table in FEED_FILES.items():
        cond = path == F.lit(suffix)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _field(i: int) -> Column:
    return F.element_at(F.col("__fields"), i + 1)


def _valid(field: Column, data_type: T.DataType) -> Column:
    """True when a non-empty field reads as its column type."""
    v = F.trim(field)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return v.rlike(r"^[+-]?[0-9]+\z") & v.try_cast(data_type).isNotNull()
    if isinstance(data_type, T.DateType):
        return v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def _typed(field: Column, data_type: T.DataType) -> Column:
    """The field's value in its column type; empty gives NULL, text keeps its spaces."""
    empty = field.isNull() | (field == F.lit(""))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        value = F.trim(field).try_cast(data_type)
    elif isinstance(data_type, T.DateType):
        value = F.try_to_date(F.trim(field), "yyyy-MM-dd")
    else:
        value = field
    return F.when(~empty, value)


def _reason_for(schema: T.StructType, max_text: int) -> Column:
    n = len(schema.fields)
    type_bad = F.lit(False)
    too_long = F.lit(False)
    for i, f in enumerate(schema.fields):
        field = _field(i)
        non_empty = field != F.lit("")
        if isinstance(f.dataType, T.StringType):
            too_long = too_long | (F.length(field) > F.lit(max_text))
        else:
            type_bad = type_bad | (non_empty & ~_valid(field, f.dataType))
    return (
        F.when(F.size(F.col("__fields")) != F.lit(n), F.lit("field_count"))
        .when(type_bad, F.lit("type"))
        .when(too_long, F.lit("too_long"))
    )


def classify_lines(lines: DataFrame, max_text: int = MAX_TEXT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every data line (line 1 excluded) with its feed, split fields and reject reason.

    Columns: file_name, line_no, line, the ``keep`` columns, feed, __fields (array of
    text) and reason (NULL when the line is good). Lines of a file whose path names
    no known feed get the reason 'unknown_feed'.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "line",
        *keep,
        feed_of(F.col("file_name")).alias("feed"),
        F.split(body, ",", -1).alias("__fields"),
    )
    reason = None
    for table, schema in FEEDS.items():
        cond = F.col("feed") == F.lit(table)
        r = _reason_for(schema, max_text)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    reason = reason.otherwise(F.lit("unknown_feed"))
    return parsed.withColumn("reason", reason)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, the line as received and the reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_results(lines: DataFrame, classified: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """One row per delivered file: data lines, loaded and rejected rows, status.

    Files with only a header line still get a row (zero data lines).
    """
    files = lines.select("file_name").distinct()
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
    )
    joined = files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
    )
    failed = F.col("rejected_rows") > F.lit(max_errors)
    return joined.select(
        "file_name",
        "data_lines",
        F.when(failed, F.lit(0)).otherwise(F.col("data_lines") - F.col("rejected_rows")).cast("bigint").alias(
            "loaded_rows"
        ),
        "rejected_rows",
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
    )


def typed_rows(classified: DataFrame, results: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good lines of loaded files of one feed, typed with its declared schema, and the ``keep`` columns."""
    schema = FEEDS[feed]
    loaded = results.where(F.col("status") == F.lit("loaded")).select("file_name")
    good = classified.where((F.col("feed") == F.lit(feed)) & F.col("reason").isNull()).join(
        loaded, "file_name", "left_semi"
    )
    return good.select(*keep, *[_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
