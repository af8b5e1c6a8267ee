"""Ready-to-run queries of the text operators over the tables of a folder.

Each function takes ``(spark, folder)``, reads the whole table it is meant for and returns
one row per input row, or per piece where documents are packed. Token counts and packing
take the folder of tokenizer files from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import (
    archives, decontamination, exact_dups, language_id, lexical_search, line_dedup,
    manifest, packing, secret_scan, simhash, token_counts, vector_dups,
)
from stratum.llm.texts import joined_sha256, read_table
from stratum.session import shared_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Dice coefficient from which a passage is taken for a licence notice, maybe a reworded one.
SIMILAR_WORDING = 0.8


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.aggregate("m.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return decontamination.with_benchmark_matches(docs, read_table(spark, folder, "benchmark"), "m").select(
        "doc_id", "m.n_words", words.alias("n_hit"), F.size("m.items").cast("long").alias("n_items"),
        joined_sha256(F.array_sort("m.items.item")).alias("items_sha256"),
        (F.size("m.spans") > 0).alias("contaminated"), "m.spans", F.col("m.items").alias("longest_matches"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by kind, a digest of the basic kinds and all spans."""
    docs = read_table(spark, folder, "documents")
    basic = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", secret_scan.secret_spans(docs["text"]).alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        joined_sha256(listed(basic)).alias("base_sha256"),
        F.concat_ws(",", listed(F.col("found"))).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by links of at least 0.95 cosine."""
    found = vector_dups.near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The exact token count of each document, and how much of it fits 1,024 tokens."""
    docs = read_table(spark, folder, "documents")
    counted = token_counts.token_counts(docs["text"], tokenizer_path(COUNTING_TOKENIZER), TOKEN_LIMIT)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), counted.alias("t")).select(
        "doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "t.fits_chars",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when long lines shared by five documents or more go."""
    found = line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.held_out(docs["doc_id"])
    model = language_id.train_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.language(docs["text"], model).alias("l")
    ).select("doc_id", "held_out", "l.lang_pred", "l.score")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def converted_pages(legacy: DataFrame) -> DataFrame:
    """Legacy archives converted to WARC files in the shared folder, and what those hold.

    Returns one row per record: ``page_id`` (the id it came with), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and for revisits ``refers_to``, the id of the
    record that has the payload.
    """
    spark = legacy.sparkSession
    folder = f"{shared_dir(spark)}/warc-{os.urandom(8).hex()}"
    archives.write_warc(archives.mark_revisits(archives.convert_arc(legacy)), folder)
    read = archives.read_warc(spark, folder, payloads=False).drop("payload").checkpoint()
    responses = read.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("source_id").alias("refers_to")
    ).distinct()
    return read.join(responses, "refers_to_id", "left").select(
        F.col("source_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return lexical_search.best_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the manifest of all documents, tried on partly altered texts.

    A fifth of the documents, by the CRC-32 of the id, are presented with A-Z lower-cased.
    """
    docs = read_table(spark, folder, "documents")
    known = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 5 == 0, F.lit(False))
    leaf = manifest.row_digest(*known, docs["text"])
    claimed = manifest.row_digest(*known, F.translate(docs["text"], capitals, capitals.lower()))
    return manifest.proved_rows(docs, leaf, F.when(altered, claimed).otherwise(leaf))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by equal texts; of each group the one with the largest id stays."""
    return exact_dups.exact_duplicates(read_table(spark, folder, "documents"))
