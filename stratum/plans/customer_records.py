"""Who a customer record is and was: one person under several ids, and a record's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.text import match_key
from stratum.operators.components import components
from stratum.operators.keys import dense_key
from stratum.operators.similar_names import similar_pairs
from stratum.plans import silver


def customer_records(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cleansed customers as records to match: ``record_id``, names and each known birth date.

    A customer with several birth dates has a row for each; one without any has one row.
    """
    born = (
        demographics.select(match_key("cid").alias("code"), F.col("bdate").alias("birth_date"))
        .where("code is not null and birth_date is not null")
        .distinct()
    )
    return (
        customers.withColumn("code", match_key("cst_key"))
        .join(born, "code", "left")
        .select(
            F.col("cst_id").cast("string").alias("record_id"), F.col("cst_firstname").alias("first_name"),
            F.col("cst_lastname").alias("last_name"), "birth_date",
        )
    )


def matched_persons(records: DataFrame) -> DataFrame:
    """Give records of the same person one id, despite misspelt names.

    Two records match if they share a birth date and their lower-cased names are at most two
    edits apart. Records connected by matches are one person, whose id is the lowest record id.
    A record without a birth date or name matches none and keeps its own id.

    Records that share both name and birth date are one point from the start, so many equal
    ones cost no more than one. Only different names of one birth date are compared, and of
    those only names with a common piece.
    """
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    own = records.select("record_id", name.alias("name"), "birth_date").checkpoint()
    known = own.where("name is not null and birth_date is not null")
    points = dense_key(known.select("birth_date", "name").distinct(), "point", [F.col("birth_date"), F.col("name")]).checkpoint()
    placed = known.join(points, ["birth_date", "name"]).select("record_id", "point")
    first = placed.groupBy("record_id").agg(F.min("point").alias("first_point"))
    # A record with several birth dates connects their points.
    bridges = placed.join(first, "record_id").select(F.col("point").alias("a"), F.col("first_point").alias("b")).where("a > b")
    found = components(similar_pairs(points, "point", "name", "birth_date").unionByName(bridges))
    person = F.coalesce("component", "first_point").alias("person")
    grouped = first.join(found, F.col("first_point") == F.col("node"), "left").select("record_id", person)
    lowest = grouped.groupBy("person").agg(F.min("record_id").alias("person_id"))
    return (
        own.select("record_id").distinct()
        .join(grouped.join(lowest, "person").select("record_id", "person_id"), "record_id", "left")
        .select("record_id", F.coalesce("person_id", "record_id").alias("person_id"))
    )


def customer_history(deliveries: DataFrame) -> DataFrame:
    """Which name, marital status and gender each customer had from when to when.

    ``deliveries`` are customer rows as delivered. A customer's state on a date is the row the
    silver build would choose among those of that date, cleansed; rows without a date come
    first. States that follow each other with equal values are one range, which lasts until
    the day before the next one begins.

    One row per customer and date is chosen before rows move, so a customer delivered very
    often brings no more rows to its task than it has dates.
    """
    same_day = Window.partitionBy("cst_id", "cst_created_date").orderBy(
        *[F.col(c).asc_nulls_last() for c in silver.CUSTOMER_TIE_BREAK]
    )
    states = (
        deliveries.where(F.col("cst_id").isNotNull())
        .withColumn("nth", F.row_number().over(same_day))
        .where("nth = 1")
        .select(*silver.customer_rules())
    )
    values = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_created_date").asc_nulls_first())
    value = F.struct(*values)
    ranges = states.withColumn("same", F.lag(value).over(by_date).eqNullSafe(value)).where("not same")
    return ranges.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"), F.col("cst_created_date").alias("valid_from"),
        F.date_sub(F.lead("cst_created_date").over(by_date), 1).alias("valid_to"),
    )
