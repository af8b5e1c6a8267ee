"""Near-duplicate texts: 64-bit SimHash fingerprints linked by a binary trie self-join.

A fingerprint bit is 1 if it is set in over half of the hashes of the text's word
shingles. Two fingerprints that differ in at most ``max_bits`` bits agree in at least one
of ``max_bits + 1`` blocks of bits. So every distinct fingerprint is sent once per block,
rotated so that this block comes first, and only fingerprints with an equal first block
meet. There, a binary trie over them is joined with itself: pairs of nodes go down
together, the differing bits add up, and a pair is dropped as soon as they exceed the
budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.components import local_roots
from stratum.llm.texts import utf8
from stratum.operators.components import components
from stratum.session import shared_dir

BITS = 64
HASH_SEED = 42
#: Rows of whole groups that a task joins at a time.
ROWS_AT_ONCE = 200_000
#: Groups with more fingerprints than this are split into pairs of subtrees.
SPLIT_ABOVE = 20_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of one UTF-8 text; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long with the same 64 bits."""

    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x, shingle_words) for x in utf8(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "long")(text)


def trie_pairs(
    values: np.ndarray, groups: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values in the same group that differ in at most ``max_bits`` bits.

    ``values`` are unsigned 64-bit numbers, sorted inside each group; ``groups`` holds the
    first row of each group and the number of rows at the end. A trie node is a run of
    rows with equal leading bits; all node pairs of one depth are taken at once.
    """
    lo, hi = groups[:-1], groups[1:]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    a0, a1, b0, b1, bits = lo, hi, lo, hi, np.zeros(len(lo), np.int8)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_cut, b_cut = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        pairs = [
            (a0, a_cut, b0, b_cut, bits), (a_cut, a1, b_cut, b1, bits),
            (a0, a_cut, b_cut, b1, bits + 1),
            (a_cut[other], a1[other], b0[other], b_cut[other], bits[other] + 1),
        ]
        a0, a1, b0, b1, bits = (np.concatenate(x) for x in zip(*pairs))
        live = (a1 > a0) & (b1 > b0) & (bits <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, bits = a0[live], a1[live], b0[live], b1[live], bits[live]
    return a0, b0


def _joined(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the ids of a partition sorted by group and value, group by group."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        group, value, node = (rows[c].to_numpy() for c in ("place", "value", "node"))
        value = value.view(np.uint64)
        order = np.lexsort((value, group))
        group, value, node = group[order], value[order], node[order]
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        left, right = trie_pairs(value, np.append(starts, len(group)), max_bits)
        root = local_roots(len(node), left, right)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            group = rows["place"].to_numpy()
            whole = int(np.argmax(group == group[-1]))  # rows before the last group
            if whole:
                yield links(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def _places(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per block of bits, rotated and placed with its equals there.

    A block shared by many fingerprints is split by the next bits: a subtree of those
    meets itself and every subtree within the bit budget, each pair in a place of its own.
    """
    blocks = max_bits + 1
    width = BITS // blocks
    turned = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftleft("value", i * width).bitwiseOR(
                F.shiftrightunsigned("value", BITS - i * width) if i else F.lit(0)
            ).alias("value"),
        )
        for i in range(blocks)
    ]
    rows = prints.select("node", F.explode(F.array(*turned)).alias("t")).select("node", "t.*")
    rows = rows.withColumn("head", F.shiftrightunsigned("value", BITS - width))
    counts = rows.groupBy("block", "head").count().where(F.col("count") > SPLIT_ABOVE)
    deep = F.least(F.lit(16), F.ceil(F.log2(F.col("count") / SPLIT_ABOVE)) + 2).cast("int")
    rows = rows.join(counts.select("block", "head", deep.alias("deep")), ["block", "head"], "left")
    own = F.expr(f"shiftrightunsigned(shiftleft(value, {width}), 64 - deep)")
    near = F.expr(
        "flatten(transform(sequence(0, deep), i -> transform(sequence(0, deep), j -> "
        "if(i = deep, 0L, shiftleft(1L, i)) ^ if(j = deep, 0L, shiftleft(1L, j)))))"
        if max_bits == 2 else "transform(sequence(0L, shiftleft(1L, deep) - 1), x -> x)"
    )
    near = F.array_distinct(F.filter(near, lambda x: F.bit_count(x) <= max_bits))
    pairs = F.transform(
        near, lambda x: F.xxhash64("block", "head", F.least(own, own.bitwiseXOR(x)), x)
    )
    places = F.when(F.col("deep").isNull(), F.array(F.xxhash64("block", "head"))).otherwise(pairs)
    return rows.select("node", "value", F.explode(places).alias("place"))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct fingerprint: ``value`` and a long id ``node``.
    Fingerprints linked over others of the same place may be joined by fewer links than
    there are pairs, but always stay connected.
    """
    placed = _places(prints, max_bits).repartition("place").sortWithinPartitions("place")
    return placed.mapInArrow(lambda rows: _joined(rows, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``value`` (the fingerprint as a long),
    ``component_id``, the smallest id in the row's group, and ``kept``, whether the row
    stands for its group: it has that id and, of the fingerprints that come with it there,
    the smallest. Rows that repeat an id and fingerprint are all returned alike.

    A null or blank text has fingerprint zero and is linked like any other. A row without
    an id gets the smallest id of its group, or null if no row there has one. A repeated id
    links nothing by itself. Other columns are not read. An empty table gives an empty
    result.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(
        docs[id_col].cast("long").alias("doc_id"), fingerprints(docs[text_col], shingle_words).alias("value")
    ).checkpoint()
    firsts = own.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    found = components(fingerprint_links(firsts.select("value", F.col("value").alias("node")), max_bits))
    grouped = firsts.join(found, F.col("value") == F.col("node"), "left").select(
        "value", "first_id", F.coalesce("component", "value").alias("group")
    )
    groups = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.min(F.struct(F.isnull("first_id"), "first_id", "value"))["value"].alias("kept_value"),
    )
    classes = grouped.join(groups, "group").select("value", "component_id", "kept_value")
    kept = (F.col("value") == F.col("kept_value")) & F.col("doc_id").eqNullSafe(F.col("component_id"))
    return own.join(classes, "value").select("doc_id", "value", "component_id", kept.alias("kept"))
