"""Benchmark matches against a search of every window in every text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from stratum.llm import decontamination as d
from stratum.llm.queries import benchmark_contamination
from stratum.llm.texts import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def matches(item, text, least):
    """All common stretches of ``least`` words or more, as (-words, start in text, start in item)."""
    before = {}
    for at, word in enumerate(text):
        now = {n: before.get(n - 1, 0) + 1 for n, other in enumerate(item) if word == other}
        yield from ((-size, at - size + 1, n - size + 1) for n, size in now.items() if size >= least > 0)
        before = now


def plain(docs, items, window=10):
    """By document: words, hit words and each item's longest match, found by comparing every window."""
    wanted, texts = {}, [(str(i if i is not None else ""), words(t)) for i, t in items]
    for item, text in items:
        w = words(text)
        for at in range(max(min(1, len(w)), len(w) - window + 1)):
            wanted.setdefault(tuple(w[at : at + window]), set()).add(str(item if item is not None else ""))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in wanted}:
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in wanted:
                    hit |= {*range(at, at + size)}
                    found |= wanted[tuple(w[at : at + size])]
        best = {}
        for item, t in texts:
            if item in found:
                for match in matches(t, w, min(window, len(t))):
                    best[item] = min(best.get(item, match), match)
        out.append((doc_id, len(w), len(hit), [(i, m[2], m[1], -m[0]) for i, m in sorted(best.items())]))
    return sorted(out, key=str)


def found(docs, items):
    rows = d.with_benchmark_matches(docs, items, "m").select("doc_id", "m").collect()
    return sorted(
        (
            (r.doc_id, r.m.n_words, sum(s.end - s.start for s in r.m.spans), [tuple(m) for m in r.m["items"]])
            for r in rows
        ),
        key=str,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_matches_every_window(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(d, "BLOCK_BYTES", block_bytes)
    texts = [r.text for r in documents.where("text is not null").orderBy("doc_id").limit(9).collect()]
    items = [(i, t) for i, t in enumerate(texts)] + [(20, None), (21, "..."), (22, "river STONE"), (None, texts[2]), (0, texts[4])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents.select("doc_id", "text").collect()
    assert found(documents, benchmark) == plain(rows, items)


def test_given_tables(spark, odd_dir, odd_documents):
    benchmark = read_table(spark, odd_dir, "benchmark")
    rows = odd_documents.select("doc_id", "text").collect()
    expected = plain(rows, benchmark.select("item_id", "text").collect())
    assert sum(r[2] > 0 for r in expected) > 5
    assert found(odd_documents, benchmark) == expected


def test_query_columns(spark, odd_dir, odd_documents):
    items = read_table(spark, odd_dir, "benchmark").select("item_id", "text").collect()
    expected = {
        (i, n, hit, len(m), hashlib.sha256(",".join(x[0] for x in m).encode()).hexdigest(), hit > 0)
        for i, n, hit, m in plain(odd_documents.select("doc_id", "text").collect(), items)
    }
    assert {tuple(r)[:6] for r in benchmark_contamination(spark, odd_dir).collect()} == expected


def test_empty_tables(spark, documents, nothing):
    items = spark.createDataFrame([(1, "the river")], "item_id long, text string")
    assert found(nothing, items) == []
    assert all(r[2] == 0 for r in found(documents, items.limit(0)))
    clean = d.without_benchmark(documents, items)
    assert clean.columns == documents.columns and 0 < clean.count() < documents.count()
    assert clean.where(F.lower("text").rlike(r"\bthe\W+river\b")).count() == 0


def test_suffix_array_is_sorted():
    text = np.random.default_rng(2).integers(0, 3, 300)
    order = d.suffix_array(text, 300)
    assert [tuple(text[i:]) for i in order] == sorted(tuple(text[i:]) for i in range(len(text)))


def test_long_repeats_need_little_memory():
    """A word repeated 100,000 times in a text and 2,000 times in an item."""
    found = d.Benchmark([("a", b"x " * 2000), ("b", b"y " + b"x " * 50)]).find([b"x " * 100_000, b"z"])[1]
    assert found == {0: ([(0, 100_000)], {"a": (0, 0, 2000), "b": (1, 0, 50)})}
