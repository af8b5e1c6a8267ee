"""Repeated lines: range-partitioned line hashes, streamed in the order of their documents.

Every long line becomes a 128-bit hash with its document and position. The hashes are
range-partitioned and sorted by hash and then by document, the largest id first, so one
very common line still spreads over many tasks. A task streams each hash's documents: the
first one keeps the line, and the others lose it once enough documents hold it. Only the
first and last hash of a partition can reach into other partitions; their documents are
counted over all of them. The result is a compressed bitmap per document that says which
lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.texts import utf8
from stratum.session import shared_dir

SPACES = b" \t\n\v\f\r"
ROWS_AT_ONCE = 100_000


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends and with A-Z lower-cased."""
    return line.strip(SPACES).lower()


def _hashed(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row per document and distinct long line: its hash and positions."""
    for batch in batches:
        out: list[tuple] = []
        doc_ids, versions = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for doc_id, version, text in zip(doc_ids, versions, utf8(batch.column(2))):
            lines = text.split(b"\n")
            places: dict[bytes, list[int]] = {}
            for at, line in enumerate(lines):
                if len(line) >= min_chars:
                    key = line_key(line)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                        places.setdefault(key, []).append(at)
            for key, at in places.items():
                out.append((doc_id, version, len(lines), at, xxhash.xxh3_128_digest(key)))
        if out:
            doc_id, version, n, at, digest = zip(*out)
            halves = np.frombuffer(b"".join(digest), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_id, pa.int64()), pa.array(version, pa.int64()),
                    pa.array(n, pa.int32()), pa.array(at, pa.list_(pa.int32())),
                    pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                ],
                ["doc_id", "version", "n_lines", "places", "high", "low"],
            )


def _streamed(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows whose lines go, and unsettled rows of the partition's first and last hash.

    Every batch is cut into whole hashes; the rows of the last one wait for more. Those of
    the first hash are passed on at once, however many there are.
    """

    def settle(rows: pa.Table, opens: np.ndarray) -> pa.RecordBatch:
        high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
        doc = rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        new_hash = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        new_doc = new_hash | np.concatenate([[True], doc[1:] != doc[:-1]])
        group = np.cumsum(new_hash) - 1
        docs = np.bincount(group, weights=new_doc)[group]
        first = doc == doc[np.flatnonzero(new_hash)][group]
        out = opens | ((docs >= min_docs) & ~first)
        marked = rows.append_column("unsettled", pa.array(opens)).filter(pa.array(out))
        return marked.combine_chunks().to_batches()

    first = None
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if first is None:
            first = (batch["high"][0].as_py(), batch["low"][0].as_py())
        if sum(map(len, held)) < ROWS_AT_ONCE:
            continue
        rows = pa.Table.from_batches(held)
        high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
        in_first = (high == first[0]) & (low == first[1])
        last = (high == high[-1]) & (low == low[-1])
        whole = len(rows) if in_first[-1] else int(np.argmax(last))
        yield from settle(rows.slice(0, whole), in_first[:whole]) if whole else ()
        held = rows.slice(whole).to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
        ends = [first, (high[-1], low[-1])]
        yield from settle(rows, np.any([(high == h) & (low == l) for h, l in ends], axis=0))


def _bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """Compressed bits of the lines to keep, the first line in the highest bit."""
    out = []
    for n, gone in zip(n_lines.to_pylist(), dropped.to_pylist()):
        keep = np.ones(n, bool)
        keep[gone] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = 40, min_docs: int = 5,
) -> DataFrame:
    """Which lines of each document to keep when lines that many documents share go.

    Lines are compared without white space at their ends and with A-Z lower-cased. One of
    at least ``min_chars`` code points that stands in at least ``min_docs`` documents is
    kept only in the document with the largest id. Returns a row per document that loses
    lines: ``doc_id``, ``version`` (a hash of its text), ``keep`` (a compressed bitmap).
    ``kept_text`` applies it.

    Rows that repeat an id count as one document, and so do all rows without an id, which
    rank last. Null, empty and blank texts lose nothing. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    lines = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[text_col]).alias("version"),
        docs[text_col].alias("text"),
    ).mapInArrow(
        lambda b: _hashed(b, min_chars),
        "doc_id long, version long, n_lines int, places array<int>, high long, low long",
    ).checkpoint()
    order = ["high", "low", F.desc_nulls_last("doc_id"), "version"]
    seen = lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _streamed(b, min_docs), lines.schema.add("unsettled", "boolean")
    ).checkpoint()
    shared = (
        seen.where("unsettled").groupBy("high", "low", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("high", "low").agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    # At most two hashes per partition can be unsettled.
    late = seen.where("unsettled").join(F.broadcast(shared), ["high", "low"]).where(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    gone = seen.where("not unsettled").select("doc_id", "version", "n_lines", "places").unionByName(
        late.select("doc_id", "version", "n_lines", "places")
    ).distinct()
    bitmap = F.arrow_udf(_annotated(_bitmap), "binary")
    return gone.groupBy("doc_id", "version", "n_lines").agg(
        F.flatten(F.collect_list("places")).alias("dropped")
    ).select("doc_id", "version", bitmap("n_lines", "dropped").alias("keep"))


def _annotated(function):
    """Arrow functions are recognised by real types, not by their names."""
    function.__annotations__ = {k: pa.Array for k in function.__annotations__}
    return function


def _kept(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    """The texts without dropped lines, and their numbers of lines and dropped lines."""
    out, n_lines, n_dropped = [], [], []
    for text, keep in zip(utf8(texts), keeps.to_pylist()):
        lines = text.split(b"\n")
        n_lines.append(len(lines))
        if keep is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
            lines = [line for line, kept in zip(lines, bits.tolist()) if kept]
        n_dropped.append(n_lines[-1] - len(lines))
        out.append(b"\n".join(lines))
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text left by a keep bitmap (null: all of it), with line counts.

    Returns ``text``, ``n_lines`` (before dropping) and ``n_dropped``. A null text is empty.
    """
    return F.arrow_udf(_annotated(_kept), "text string, n_lines long, n_dropped long")(text, keep)


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = 40, min_docs: int = 5,
) -> DataFrame:
    """The documents, all columns kept, with a struct column ``deduped``: see ``kept_text``."""
    keeps = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    same = docs[id_col].cast("long").eqNullSafe(keeps["doc_id"]) & (
        F.xxhash64(docs[text_col]) == keeps["version"]
    )
    return docs.join(keeps, same, "left").select(
        *[docs[c] for c in docs.columns], kept_text(docs[text_col], keeps["keep"]).alias("deduped")
    )
