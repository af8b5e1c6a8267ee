"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Rows are leaves. The leaves of each group of rows, in the order of their ids, form a tree in
which every ``fanout`` consecutive nodes are hashed to one; the groups' roots form one more
tree. Trees are built in aligned blocks of leaves, many at a time. A builder
appends the nodes of its block to a log in the order in which they are complete, each right
after the last node below it. A node's place in the log then follows from the sizes of the
subtrees before it (``place_in_log``), so proofs find the siblings of a node in the log
without any links between nodes. The roots of a tree's blocks are the leaves of its next
tier, until one root is left.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, functions as F

from stratum.operators.keys import dense_key
from stratum.session import shared_dir

LOG = "tree long, block long, many boolean, n_leaves int, log binary, root string"
#: For each level from a node to the root: the siblings left and right of the node there.
SIBLINGS = "array<struct<before:string,after:string>>"
HEX = "S64"


def sha256_hex(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


def row_digest(*columns: Column) -> Column:
    """The digest of a row: SHA-256 of its columns, each as byte count, ':' and text, '-' if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Shape:
    """How many nodes are hashed to one, and how many levels a builder adds to a full block."""

    fanout: int = 16
    levels: int = 3

    @property
    def block(self) -> int:
        """The leaves of a full block."""
        return self.fanout**self.levels

    def above(self, n_leaves: int) -> int:
        """How many levels a tree of so many leaves has above them."""
        levels = 0
        while n_leaves > 1:
            n_leaves, levels = -(-n_leaves // self.fanout), levels + 1
        return levels

    def place(self, level: int, index: np.ndarray, n_leaves: int) -> np.ndarray:
        """Where nodes of a level stand in the log of a block of ``n_leaves`` leaves.

        Before a node come all nodes that end at an earlier leaf: one of each size for every
        so many leaves. Of nodes that end at the same leaf, lower ones come first.
        """
        last = np.minimum((index + 1) * self.fanout**level, n_leaves) - 1
        place = last + level
        while last.any():
            last = last // self.fanout
            place = place + last
        return place

    def log(self, leaves: np.ndarray, levels: int) -> np.ndarray:
        """The leaves of a block and ``levels`` levels above them in the order of completion."""
        nodes = [leaves]
        for _ in range(levels):
            below = nodes[-1]
            runs = (below[i : i + self.fanout].tobytes() for i in range(0, len(below), self.fanout))
            nodes.append(np.array([sha256_hex(run) for run in runs], HEX))
        log = np.empty(sum(map(len, nodes)), HEX)
        for level, made in enumerate(nodes):
            log[self.place(level, np.arange(len(made)), len(leaves))] = made
        return log

    def siblings(self, log: np.ndarray, n_leaves: int, levels: int, leaf: int) -> list[tuple[bytes, bytes]]:
        """From the leaf up, what stands before and after its node among the nodes hashed with it."""
        found, size = [], n_leaves
        for level in range(levels):
            node = leaf // self.fanout**level
            first = node - node % self.fanout
            run = log[self.place(level, np.arange(first, min(first + self.fanout, size)), n_leaves)]
            found.append((run[: node - first].tobytes(), run[node - first + 1 :].tobytes()))
            size = -(-size // self.fanout)
        return found


def folded(digest: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a node's digest and its siblings give."""
    for before, after in path:
        digest = sha256_hex(before + digest + after)
    return digest


def _build(rows: pa.Table, shape: Shape) -> pa.Table:
    """The leaves of one block, with their places, made into its log."""
    rows = rows.sort_by("place")
    leaves = np.array(rows["digest"].cast(pa.binary()).to_pylist(), HEX)
    many = rows["n_nodes"][0].as_py() > shape.block
    log = shape.log(leaves, shape.levels if many else shape.above(len(leaves)))
    return pa.table(
        {
            "tree": rows["tree"][:1], "block": rows["block"][:1], "many": pa.array([many]),
            "n_leaves": pa.array([len(leaves)], pa.int32()),
            "log": pa.array([log.tobytes()], pa.binary()), "root": pa.array([log[-1].decode()]),
        }
    )


def _blocks(nodes: DataFrame, shape: Shape) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {shape.block}"))


def _write_tiers(nodes: DataFrame, largest: int, folder: str, shape: Shape) -> list[DataFrame]:
    """The logs of all trees, tier by tier; the last tier has one block for each tree.

    ``nodes``: ``tree``, ``place`` (from 0), ``digest`` and ``n_nodes``, the nodes of the tree.
    """
    tiers = []
    while True:
        path = f"{folder}/tier={len(tiers)}"
        _blocks(nodes, shape).groupBy("tree", "block").applyInArrow(lambda rows: _build(rows, shape), LOG).write.parquet(path)
        tiers.append(nodes.sparkSession.read.schema(LOG).parquet(path))
        if largest <= shape.block:
            return tiers
        largest = -(-largest // shape.block)
        n_blocks = tiers[-1].groupBy("tree").agg(F.count("*").alias("n_nodes"))
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest")).join(n_blocks, "tree")


def _opened(row: dict, shape: Shape) -> tuple[np.ndarray, int, int]:
    """A block's log, its leaves and its levels."""
    n_leaves = row["n_leaves"]
    return np.frombuffer(row["log"], HEX), n_leaves, shape.levels if row["many"] else shape.above(n_leaves)


def _passed_down(batches: Iterator[pa.RecordBatch], shape: Shape) -> Iterator[pa.RecordBatch]:
    """For each leaf of a block, its siblings up to the root of everything."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            log, n_leaves, levels = _opened(row, shape)
            paths = [
                [{"before": a.decode(), "after": b.decode()} for a, b in shape.siblings(log, n_leaves, levels, leaf)]
                + row["above"]
                for leaf in range(n_leaves)
            ]
            first = row["block"] * shape.block
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["tree"]] * n_leaves, pa.int64()),
                    pa.array(range(first, first + n_leaves), pa.int64()), pa.array(paths, kind),
                ],
                ["tree", "place", "above"],
            )


def _with_paths(tier: DataFrame, above: DataFrame) -> DataFrame:
    """The blocks of a tier, each with the siblings above its root."""
    return tier.join(above.withColumnRenamed("place", "block"), ["tree", "block"])


def _descend(tiers: list[DataFrame], above: DataFrame, shape: Shape) -> DataFrame:
    """From the siblings of each tree's root to those of every leaf of the lowest tier given."""
    for tier in reversed(tiers):
        above = _with_paths(tier, above).mapInArrow(
            lambda b: _passed_down(b, shape), f"tree long, place long, above {SIBLINGS}"
        )
    return above


def _proved(leaves: pa.Table, block: pa.Table, shape: Shape) -> pa.Table:
    """The proof of each leaf of a block, and the root that its claimed digest folds to."""
    leaves, row = leaves.sort_by("place"), block.to_pylist()[0]
    log, n_leaves, levels = _opened(row, shape)
    top = [(x["before"].encode(), x["after"].encode()) for x in row["above"]]
    proofs, roots = [], []
    for leaf, claimed in enumerate(leaves["claimed"].cast(pa.binary()).to_pylist()):
        first = leaf - leaf % shape.fanout
        if leaf == first:  # a run shares all siblings above its own nodes
            run = log[shape.place(0, np.arange(first, min(first + shape.fanout, n_leaves)), n_leaves)].tobytes()
            path = shape.siblings(log, n_leaves, levels, leaf)[1:] + top
            later = b"".join(a + b for a, b in path)
        at = 64 * (leaf - first)
        own = [(run[:at], run[at + 64 :])] if levels else []
        proofs.append(sha256_hex(b"".join(a + b for a, b in own) + later).decode())
        roots.append(folded(claimed, own + path).decode())
    return pa.table(
        {
            "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": pa.array([row["subroot"]] * len(leaves)),
            "proof_sha256": pa.array(proofs), "folded_root": pa.array(roots),
        }
    )


def proved_rows(
    docs: DataFrame, leaf: Column, claimed: Column,
    id_col: str = "doc_id", group_col: str = "source", shape: Shape = Shape(),
) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's claimed digest against it.

    ``leaf`` is the digest of a row when the manifest is made and ``claimed`` the digest of
    what is later presented as that row. Returns per row ``doc_id``, ``leaf``, ``subroot`` (the
    root of its group), ``root``, ``proof_sha256`` (the digest of all siblings that prove the
    row, from the leaf up and from left to right), ``folded_root`` (what ``claimed`` and these
    siblings give) and ``verified``, whether that is the root.

    Groups are ordered by the bytes of their names, rows without a group forming the first.
    In a group, rows without an id come first, and rows that repeat an id are ordered by their
    digests. An empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/manifest-{os.urandom(8).hex()}"
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[group_col].cast("string").alias("source"),
        leaf.alias("digest"), claimed.alias("claimed"),
    )
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.col("digest"), F.col("claimed")]
    dense_key(rows, "nth", order).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = rows.groupBy("source").agg(F.min("nth").alias("first"), F.count("*").alias("n_nodes"))
    groups = dense_key(groups, "tree", [F.col("first")]).checkpoint()
    n_groups, largest = groups.agg(F.count("*"), F.max("n_nodes")).first()
    if not n_groups:
        names = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
        return rows.select("doc_id", *[F.col("digest").alias(c) for c in names], F.lit(True).alias("verified"))
    leaves = rows.join(groups.withColumnRenamed("source", "group"), F.col("source").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("nth") - F.col("first")).alias("place"), "n_nodes", "doc_id", "digest", "claimed"
    )
    tiers = _write_tiers(leaves.select("tree", "place", "digest", "n_nodes"), largest, f"{folder}/groups", shape)
    subroots = tiers[-1].select("tree", F.col("root").alias("subroot"))
    top = _write_tiers(
        subroots.select(
            F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
            F.col("subroot").alias("digest"), F.lit(n_groups).alias("n_nodes"),
        ),
        n_groups, f"{folder}/top", shape,
    )
    root = top[-1].first()["root"]
    nothing_above = spark.createDataFrame([(0, 0, [])], f"tree long, place long, above {SIBLINGS}")
    above = _descend(top, nothing_above, shape).select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "above"
    )
    blocks = _with_paths(tiers[0], _descend(tiers[1:], above, shape)).join(subroots, "tree")
    proved = (
        _blocks(leaves, shape).groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInArrow(
            lambda rows, block: _proved(rows, block, shape),
            "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string",
        )
    )
    return proved.select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
