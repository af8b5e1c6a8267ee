"""Queries over a folder of tables against their definitions, computed row by row."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import xxhash

from stratum.llm import queries as q


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def first(df, columns):
    return Counter(tuple(r)[:columns] for r in df.collect())


def test_repeated_lines(spark, odd_dir, odd_documents):
    texts = texts_of(odd_documents)

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    expected = Counter()
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        expected[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert shared and first(q.repeated_lines(spark, odd_dir), 4) == expected


def test_document_tokens(spark, odd_dir, odd_documents, tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    library.no_truncation()
    library.no_padding()
    expected = Counter()
    for i, text in texts_of(odd_documents).items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        expected[i, len(text.encode()), n, n > 1024] += 1
    assert first(q.document_tokens(spark, odd_dir), 4) == expected


def test_near_documents(spark, odd_dir, odd_documents):
    prints = {}
    for i, text in texts_of(odd_documents).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = Counter()
    for i in prints:
        reach, todo = {i}, [i]
        while todo:
            at = prints[todo.pop()]
            new = {j for j, p in prints.items() if j not in reach and (p ^ at).bit_count() <= 2}
            reach |= new
            todo += new
        expected[i, f"{prints[i]:016x}", min(reach)] += 1
    assert first(q.near_documents(spark, odd_dir), 3) == expected
