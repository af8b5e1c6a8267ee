"""Fingerprints and their groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from stratum.llm import simhash as s


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id that each (id, fingerprint) reaches."""
    root = {i: i for i, _ in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in prints:
        for j, y in prints:
            if (x ^ y).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in root}


def test_documents(documents, nothing):
    rows = [r for r in s.near_duplicates(documents).collect() if r.doc_id is not None]
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(r.value % 2**64 == plain_fingerprint(texts[r.doc_id]) for r in rows)
    groups = plain_groups([(r.doc_id, r.value % 2**64) for r in rows])
    assert all(r.component_id == groups[r.doc_id] for r in rows)
    assert len(rows) == documents.where("doc_id is not null").count()
    assert s.near_duplicates(nothing).count() == 0


def test_groups_with_missing_and_repeated_ids(spark):
    """One row, or its repeats, stands for each group; a repeated id links no other texts."""
    one, two, three = ("stone bridge over the river", "an old mill by the lake", "seven ships at sea")
    rows = [(5, one), (5, two), (3, one), (None, two), (None, three), (None, three), (9, None), (9, " ")]
    found = s.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {plain_fingerprint(t): t for t in (one, two, three, None)}
    assert sorted(((r.doc_id, names[r.value % 2**64], r.component_id, r.kept) for r in found), key=str) == sorted([
        (5, one, 3, False), (3, one, 3, True), (5, two, 5, True), (None, two, 5, False),
        (None, three, None, True), (None, three, None, True), (9, None, 9, True), (9, None, 9, True),
    ], key=str)


@pytest.mark.parametrize("split_above", [20_000, 20])
def test_close_fingerprints(spark, monkeypatch, split_above):
    """Chains of near fingerprints, joined over whole blocks and over split ones."""
    monkeypatch.setattr(s, "SPLIT_ABOVE", split_above)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(6)}
    while len(values) < 500:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64) ^ (rng.random() < 0.7) << rng.randrange(64) ^ (rng.random() < 0.5) << rng.randrange(64))
    prints = list(enumerate(sorted(values)))
    rows = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for i, v in prints], "node long, value long")
    found = {r.node: r.component for r in s.components(s.fingerprint_links(rows)).collect()}
    groups = plain_groups(prints)
    assert {i: found.get(i, i) for i, _ in prints} == groups and len(set(groups.values())) > 1


def test_trie_pairs_are_all_pairs():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 10, 300).astype(np.uint64) << np.uint64(40))
    a, b = s.trie_pairs(values, np.array([0, 100, len(values)]), 2)
    wanted = {
        (i, j) for i in range(len(values)) for j in range(i + 1, len(values))
        if (i < 100) == (j < 100) and int(values[i] ^ values[j]).bit_count() <= 2
    }
    assert {tuple(sorted(x)) for x in zip(a.tolist(), b.tolist())} == wanted and len(a) == len(wanted)
