"""Packed sequences: every token once, gapless windows within the capacity."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stratum.llm import packing as p


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_token_lies_in_one_piece(documents, tokenizers, capacity):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    wanted = sorted(
        tuple(encode(r.text or "", add_special_tokens=False).ids) + (2,) for r in documents.collect()
    )
    pieces = p.pack(documents, path, capacity=capacity, with_ids=True).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        windows[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.doc_tokens].append((r.start, tuple(r.ids)))
    for window in windows.values():
        ends = [a + n for a, n in sorted(window)]
        assert [a for a, _ in sorted(window)] == [0, *ends[:-1]] and ends[-1] <= capacity
    got = []
    for (_, total), parts in texts.items():
        for ids in zip(*[iter(sorted(parts))] * -(-total // capacity)) if len({s for s, _ in parts}) == len(parts) else _split(parts):
            got.append(sum((x for _, x in ids), ()))
    assert sorted(got) == wanted


def _split(parts):
    """The parts of a row that occurs twice, apart."""
    parts = sorted(parts)
    return parts[::2], parts[1::2]


def test_words_one_by_one_equal_whole_texts(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rng = random.Random(8)
    parts = ["Été", "straße", "İ", "Σας", "it's", "don't", ",", ".", " ", " ", "\n", " ", "́", "a", "<|endoftext|>", "42", "漢", "ÿ", "..", "ǅ"]
    for _ in range(800):
        text = "".join(rng.choices(parts, k=12))
        assert np.frombuffer(p.token_ids(text.encode(), path), "<u4").tolist() == encode(text, add_special_tokens=False).ids, text


def test_windows_are_near_equal():
    rng = random.Random(4)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    windows = p.balanced_windows(sizes, 4096)
    totals = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(totals) <= 4096 and max(totals) - min(totals) < 100
    assert p.balanced_windows([3, 3, 3], 4) == [[2], [1], [0]] or len(p.balanced_windows([3, 3, 3], 4)) == 3


def test_empty_table(nothing, tokenizers):
    assert p.pack(nothing, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
