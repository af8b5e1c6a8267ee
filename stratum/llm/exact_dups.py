"""Exact duplicate texts: an extendible-hash index of all texts on shared files.

Texts are indexed by a 64-bit hash. The index directory starts with one bucket for all
hashes. As long as a bucket holds more bytes than it should, it is split by the next bit of
the hash, and the directory doubles whenever that bit is new to it. Each bucket is a range of
hashes and belongs to one task. The task reads its texts in the order of their hashes, tells
texts that share a hash apart by their bytes, chained one after the other, and writes an entry
for each to the index, without the text. Groups are then counted over the entries.

Copies that come close together in the table are made one entry before they are sent, so a
text that holds a large share of all rows takes little room in its bucket.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stratum.session import shared_dir

#: Bytes of text that a bucket should hold at most.
BUCKET_BYTES = 1 << 20
#: Bits of the hash that the directory can tell apart. Buckets of this depth may hold more.
MAX_DEPTH = 18

ENTRIES = "hash long, chain int, text_sha256 string, entry long, doc_ids array<long>"


def grow_directory(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The bucket of each directory slot, numbered by its first slot.

    ``sizes`` has the bytes of texts by the leading bits of their hashes; their number is a
    power of two. Slots are given for as many bits as ``sizes`` has.
    """
    depth, deepest = 0, len(sizes).bit_length() - 1
    local = np.zeros(1, np.int64)  # bits that the bucket of each slot has used
    while depth < deepest:
        overfull = (local == depth) & (sizes.reshape(len(local), -1).sum(axis=1) > bucket_bytes)
        if not overfull.any():
            break
        local, depth = np.repeat(local + overfull, 2), depth + 1
    slots, unused = np.arange(len(sizes)), deepest - np.repeat(local, len(sizes) // len(local))
    return slots >> unused << unused


def _merged(batches: Iterator[pa.RecordBatch], directory: np.ndarray, depth: int) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text of a batch, with its bucket and all ids, the largest last."""
    entry = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids, texts, hashes = batch.column(0).to_pylist(), batch.column(1), batch.column(2)
        rows: dict[bytes, list[int]] = {}
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            rows.setdefault(text, []).append(row)
        firsts = pa.array([same[0] for same in rows.values()], pa.int64())
        hashes = hashes.take(firsts)
        slots = hashes.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - depth)
        held = [sorted((ids[r] for r in same), key=lambda i: (i is not None, i or 0)) for same in rows.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(directory[slots.astype(np.int64)]), hashes, texts.take(firsts),
                pa.array(range(entry, entry + len(held)), pa.int64()), pa.array(held, pa.list_(pa.int64())),
            ],
            ["bucket", "hash", "text", "entry", "doc_ids"],
        )
        entry += len(held)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries sorted by hash and text, numbered by their text among those with its hash."""
    last_hash = last_text = digest = None
    chain = 0
    for batch in batches:
        chains, digests = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if key != last_hash or text != last_text:
                chain = chain + 1 if key == last_hash else 0
                last_hash, last_text, digest = key, text, hashlib.sha256(text).hexdigest()
            chains.append(chain)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(chains, pa.int32()), pa.array(digests, pa.string()), batch.column(2), batch.column(3)],
            ["hash", "chain", "text_sha256", "entry", "doc_ids"],
        )


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all texts to ``folder`` and return its entries.

    An entry stands for some rows with the same text: ``hash`` and ``chain`` name the text,
    ``doc_ids`` are the ids of the rows, in ascending order with missing ones first.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    slot = F.shiftrightunsigned("hash", 64 - MAX_DEPTH)
    found = rows.groupBy(slot.alias("slot")).agg(F.sum(F.octet_length("text")).alias("bytes")).toArrow()
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    sizes[found["slot"].to_numpy()] = found["bytes"].to_numpy()
    directory = grow_directory(sizes, BUCKET_BYTES)
    merged = rows.mapInArrow(
        lambda b: _merged(b, directory, MAX_DEPTH),
        "bucket long, hash long, text string, entry long, doc_ids array<long>",
    )
    owned = merged.repartition("bucket").sortWithinPartitions("hash", "text", "entry")
    owned.select("hash", "text", "entry", "doc_ids").mapInArrow(_chained, ENTRIES).write.parquet(folder)
    return docs.sparkSession.read.schema(ENTRIES).parquet(folder)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows whose texts are equal byte for byte.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id with the text),
    ``group_size``, ``kept`` and ``text_sha256``. One row of each group is kept: one with the
    largest id, or any if none has an id. A null text is empty. Other columns are not read. An
    empty table gives an empty result.
    """
    entries = build_index(docs, f"{shared_dir(docs.sparkSession)}/texts-{os.urandom(8).hex()}", id_col, text_col)
    last = F.element_at("doc_ids", -1)
    groups = entries.groupBy("hash", "chain").agg(
        F.sum(F.size("doc_ids")).alias("group_size"),
        F.max(F.struct(last.isNotNull().alias("known"), last.alias("doc_id"), "entry")).alias("keeper"),
    )
    rows = entries.join(groups, ["hash", "chain"]).select(
        F.posexplode("doc_ids").alias("nth", "doc_id"), F.size("doc_ids").alias("n"),
        "group_size", "keeper", "entry", "text_sha256",
    )
    kept = (F.col("entry") == F.col("keeper.entry")) & (F.col("nth") == F.col("n") - 1)
    return rows.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")
