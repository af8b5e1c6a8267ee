"""Secret spans against the plain patterns run over whole texts.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from stratum.llm import secret_scan as s

PLAIN = {
    "assign": r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain(text):
    out = []
    for at, (kind, pattern) in enumerate(PLAIN.items()):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        for m in re.finditer(pattern, text or "", flags):
            if kind == "assign" and len(m[2]) >= 12 or kind == "access" and len(m[0]) >= 18 or kind == "hex" and len(m[0]) >= 16:
                out.append((m.start(), at, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def basic(text):
    return [x for x in s.secrets((text or "").encode()) if x[0] != "checked"]


def test_random_texts():
    rng = random.Random(3)
    parts = [
        "password", "Token", "SECRET", "api_key", "apikey", "é", "ſecret", " ", "=", ":", '"', "\n", "AKIA", "akia",
        "0123456789abcdef", "ABCDEF", "deadbeef", "longvalue+/x", "x", "Zz9", "'", "passwd", "_", "K",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert basic(text) == plain(text), text


def test_given_documents(odd_documents):
    rows = odd_documents.select("text", s.secret_spans(odd_documents["text"]).alias("found")).collect()
    assert any(r.found for r in rows)
    for r in rows:
        assert [tuple(x) for x in r.found if x.kind != "checked"] == plain(r.text)


def test_checksum_decides():
    body = b"Ab3" * 10
    good = b"ghp_" + body + s.base62_crc(body)
    assert [x[0] for x in s.secrets(b"see " + good + b".")] == ["checked"]
    assert s.secrets("é ".encode() + good)[0][1:] == (2, 42)
    assert s.secrets(b"ghp_" + body + b"000000") == []


def test_odd_rows(documents, nothing):
    assert nothing.select(s.secret_spans(nothing["text"]).alias("found")).collect() == []
    rows = documents.select("text", s.secret_spans(documents["text"]).alias("found")).collect()
    assert all([tuple(x) for x in r.found] == plain(r.text) for r in rows)
