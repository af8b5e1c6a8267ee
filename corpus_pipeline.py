"""Clean, deduplicate, decontaminate and pack a text collection for training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns the
documents it keeps, with their columns; the last returns the packed sequences. ``run``
applies them to the documents of a folder and stores what each step returns as Parquet in
the shared work folder, from which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import decontamination, language_id, line_dedup, packing, simhash
from stratum.llm.queries import PACKING_TOKENIZER, tokenizer_path
from stratum.llm.texts import read_table
from stratum.session import shared_dir

#: Documents whose best language gets a lower mean probability are in none of them.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach.

    A document without letters goes, and so does one whose language is a mere guess.
    """
    model = language_id.train_language_model(docs.where(~language_id.held_out(docs["doc_id"])))
    marked = docs.withColumn("language_of_row", language_id.language(docs["text"], model))
    known = (F.col("language_of_row.lang_pred") != language_id.UNKNOWN) & (
        F.col("language_of_row.score") >= MIN_LANGUAGE_SCORE
    )
    return marked.where(known).drop("language_of_row")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share from all but one of them."""
    found = line_dedup.without_repeated_lines(docs)
    changed = F.col("deduped.n_dropped") > 0
    text = F.when(changed, F.col("deduped.text")).otherwise(F.col("text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.char_length("deduped.text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns(new).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Of rows that repeat this id with an equal fingerprint one stays. Documents without an
    id are grouped like any other; one of them stays if no document of its group has an id.
    """
    kept = simhash.near_duplicates(docs).where("kept").select(F.struct("doc_id", "value").alias("key")).distinct()
    key = "near_duplicate_key_of_row"
    value = simhash.fingerprints(docs["text"])
    marked = docs.withColumn(key, F.struct(docs["doc_id"].cast("long").alias("doc_id"), value.alias("value")))
    return marked.join(kept, marked[key] == kept["key"], "left_semi").dropDuplicates([key]).drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, token ids included."""
    return packing.pack(docs, tokenizer_path(PACKING_TOKENIZER), with_ids=True)


STAGES = [
    ("language ID", known_language),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    stored = f"{shared_dir(spark)}/corpus-{os.urandom(8).hex()}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
