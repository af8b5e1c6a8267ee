"""Dropped lines against a count over all lines."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from stratum.llm import line_dedup as d

SPACE = "[\x20\x09-\x0D]*"


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(rf"\A{SPACE}|{SPACE}\Z", "", line))


def plain(rows, min_chars, min_docs):
    """By document: lines, dropped lines and the text that stays."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= min_chars:
                holders[key_of(line)].add(-1 if doc_id is None else doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key_of(x), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(docs, **limits):
    rows = d.without_repeated_lines(docs, **limits).select("doc_id", "deduped.*").collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows), key=str)


@pytest.mark.parametrize("rows_at_once", [100_000, 7])
def test_made_up_lines(documents, monkeypatch, rows_at_once):
    monkeypatch.setattr(d, "ROWS_AT_ONCE", rows_at_once)
    rows = documents.select("doc_id", "text").collect()
    expected = plain(rows, 10, 5)
    assert sum(r[2] for r in expected) > 20
    assert found(documents, min_chars=10, min_docs=5) == expected


def test_given_documents(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    assert found(odd_documents) == plain(rows, 40, 5)


def test_a_line_that_all_share(spark):
    """One hash fills several partitions and is still kept once."""
    line = "this very line stands in each and every document"
    docs = spark.range(3000).selectExpr("id doc_id", f"concat('{line}', '\n', id) text")
    assert found(docs.repartition(7)) == sorted(
        ((i, 2, int(i != 2999), f"{line}\n{i}" if i == 2999 else str(i)) for i in range(3000)), key=str
    )


def test_empty_table(nothing):
    assert found(nothing) == []
    assert d.without_repeated_lines(nothing).columns == [*nothing.columns, "deduped"]
