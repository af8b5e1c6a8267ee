"""The manifest against a plain tree of hashes, and proofs of altered rows."""

from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import numpy as np
import pytest

from pyspark.sql import functions as F

from stratum.llm import manifest as m
from stratum.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout=16):
    """The root, and for each node the siblings beside its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % fanout
            path.append((nodes[run:i], nodes[i + 1 : run + fanout]))
        nodes, at = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)], [i // fanout for i in at]
    return nodes[0], paths


def plain(rows, fanout=16):
    """``rows``: (id, group, leaf, claimed)."""
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    rows = sorted(rows, key=lambda r: (first(r[1]), first(r[0]), r[2], r[3]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    built = [tree([r[2] for r in g], fanout) for g in groups]
    root, tops = tree([b[0] for b in built], fanout)
    out = []
    for group, (subroot, paths), top in zip(groups, built, tops):
        for (i, _, leaf, digest), path in zip(group, paths):
            path = path + top
            for before, after in path:
                digest = sha("".join([*before, digest, *after]))
            proof = sha("".join(x for before, after in path for x in [*before, *after]))
            out.append((i, leaf, subroot, root, proof, digest, digest == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout, levels", [(2, 1), (2, 2), (3, 2), (16, 3)])
def test_plain_tree(spark, fanout, levels):
    """Groups of one row up to several tiers of blocks, with missing and repeated ids."""
    sizes = {None: 3, "": 1, "a": 9, "é": 17, "z": 2}
    rows = [(i, g, sha(f"{g}{i}"), sha(f"{g}{i}{'x' * (i % 3 == 0)}")) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no id"), sha("no id")), rows[5], (2, "a", sha("other"), sha("other"))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, digest string, place string").repartition(3)

    found = m.proved_rows(docs, F.col("digest"), F.col("place"), shape=m.Shape(fanout, levels)).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, fanout)


def test_odd_documents(spark, odd_dir, odd_documents):
    rows = []
    for r in odd_documents.collect():
        values = [r.doc_id, r.source, r.lang, r.n_chars]
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None
        text = "".join(c.lower() if c.isascii() else c for c in r.text) if altered else r.text
        rows.append((r.doc_id, r.source, row_digest(*values, r.text), row_digest(*values, text)))
    found = queries.document_manifest(spark, odd_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted(map(tuple, found.collect()), key=str)
    assert found == plain(rows) and {r[-1] for r in found} == {True, False}


def test_empty_table(spark, nothing):
    assert m.proved_rows(nothing, F.sha2("text", 256), F.sha2("text", 256), group_col="lang").count() == 0


def test_places_follow_completion():
    """Each node comes after all nodes below it, and the places have no gaps."""
    for n in (1, 2, 16, 17, 255, 256, 257, 4096):
        sizes = [n]
        while sizes[-1] > 1:
            sizes.append(-(-sizes[-1] // 16))
        places = [m.Shape().place(level, np.arange(size), n).tolist() for level, size in enumerate(sizes)]
        assert sorted(p for level in places for p in level) == list(range(sum(sizes)))
        for below, above in zip(places, places[1:]):
            assert all(below[min((i + 1) * 16, len(below)) - 1] == p - 1 for i, p in enumerate(above))
