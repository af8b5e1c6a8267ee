"""Equal texts against a plain grouping, and the index directory."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from stratum.llm import exact_dups as e
from stratum.llm import queries


def plain(rows):
    """(doc_id, keep_id, group_size, text_sha256) of every row."""
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def check(found, rows):
    """All rows are grouped rightly and one of each group is kept, with the group's largest id."""
    found = found.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == plain(rows)
    kept = [r for r in found if r.kept]
    assert len({r.text_sha256 for r in kept}) == len(kept) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 100])
def test_made_up_documents(spark, documents, monkeypatch, bucket_bytes):
    monkeypatch.setattr(e, "BUCKET_BYTES", bucket_bytes)
    check(e.exact_duplicates(documents), [(r.doc_id, r.text) for r in documents.collect()])


def test_texts_with_one_hash_are_told_apart(spark, documents, monkeypatch):
    monkeypatch.setattr(e.F, "xxhash64", lambda *_: F.lit(-5).cast("long"))
    check(e.exact_duplicates(documents), [(r.doc_id, r.text) for r in documents.collect()])


def test_odd_documents(spark, odd_dir, odd_documents):
    found = queries.equal_documents(spark, odd_dir)
    assert found.dtypes == [
        ("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")
    ]
    check(found, [(r.doc_id, r.text) for r in odd_documents.collect()])


def test_empty_table(nothing):
    assert e.exact_duplicates(nothing).count() == 0


def test_directory_splits_only_overfull_buckets():
    sizes = np.array([9, 9, 1, 1, 1, 1, 1, 30])
    assert e.grow_directory(sizes, 10).tolist() == [0, 1, 2, 2, 4, 4, 6, 7]
    assert e.grow_directory(sizes, 100).tolist() == [0] * 8
