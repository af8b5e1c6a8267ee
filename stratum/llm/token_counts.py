"""Token counts by prefix dynamic programming over a byte-level BPE vocabulary.

The last token of a prefix, put after the encoding of what precedes it, gives the
encoding of the prefix, and exactly one token fits. So the exact count at every prefix of
a text follows from the counts at shorter prefixes. Counts and truncation points for any
token budget are then read off the stored counts, without encoding the text again.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, functions as F

from stratum.llm.vocabulary import byte_letters, open_tokenizer

#: All characters that the vocabulary's splitter takes as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts are encoded in these units: no token spans the end of a word before white space.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PLAIN_UNIT = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]*)")
LEADING_SPACE = re.compile(f"[{SPACE}]+")
#: Units whose counts a Python process remembers.
REMEMBERED_UNITS = 500_000
NEVER = 1 << 40


class PrefixCounts(dict):
    """Token counts of units of text; ``pieces`` has the count at every prefix of their pieces."""

    def __init__(self, path: str):
        super().__init__()
        self.splitter = open_tokenizer(path).pre_tokenizer
        model = json.loads(open_tokenizer(path).to_str())
        letters = {letter: byte for byte, letter in byte_letters().items()}
        raw = {x: bytes(map(letters.__getitem__, x)) for x in model["model"]["vocab"]}
        self.ids = {raw[x]: number for x, number in model["model"]["vocab"].items()}
        self.longest = max(map(len, self.ids))
        pairs = [[model["model"]["vocab"][x] for x in pair] for pair in model["model"]["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, ((a, b), pair) in enumerate(zip(pairs, model["model"]["merges"])):
            self.made.setdefault(self.ids[raw[pair[0]] + raw[pair[1]]], (a, b, rank))
        self.special = [t["content"] for t in model["added_tokens"]]
        self.any_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pieces: dict[str, list[int]] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one end of a token while it is merged, each with the rank that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found = [(token, NEVER)]
            if token in self.made:
                inner = self._edge(self.made[token][side], side)
                found = inner[:-1] + [(inner[-1][0], self.made[token][2]), (token, NEVER)]
            self.edges[token, side] = found
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE never merges across the border between two neighbouring tokens.

        Merges happen in the order of their ranks, the leftmost first. A merge across the
        border needs both symbols beside it at that moment.
        """
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            across = self.ranks.get((ends[i][0], starts[j][0]), NEVER)
            if across < ends[i][1] and across <= starts[j][1]:
                return False
            if ends[i][1] == starts[j][1] == NEVER:
                return True
            if ends[i][1] <= starts[j][1]:
                i += 1
            else:
                j += 1

    def _piece(self, piece: str) -> list[int]:
        """The count at every prefix of a piece that the splitter leaves whole."""
        found = self.pieces.get(piece)
        if found is None:
            raw = piece.encode()
            last, counts = [0] * (len(raw) + 1), [0] * (len(raw) + 1)
            number, apart = self.ids.get, self.apart
            for end in range(1, len(raw) + 1):
                token = number(raw[:end]) if end <= self.longest else None
                start = 0 if token is not None else end
                while start:  # the last token is mostly short
                    start -= 1
                    token = number(raw[start:end])
                    if token is None:
                        continue
                    border = last[start] << 20 | token
                    if border not in apart:
                        apart[border] = self._stay_apart(last[start], token)
                    if apart[border]:
                        break
                last[end], counts[end] = token, counts[start] + 1
            ends = range(1, len(raw) + 1) if piece.isascii() else accumulate(len(c.encode()) for c in piece)
            found = self.pieces[piece] = [counts[end] for end in ends]
        return found

    def _split(self, unit: str) -> list[str]:
        """The pieces that are encoded on their own."""
        plain = PLAIN_UNIT.fullmatch(unit)
        if plain:
            return [plain[1], plain[2]] if plain[2] else [plain[1]]
        return [unit[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(unit)]

    def table(self, unit: str) -> list[int]:
        """The count at every prefix of a unit."""
        counts: list[int] = []
        for piece in self._split(unit):
            base = counts[-1] if counts else 0
            inner = self._piece(piece)
            if piece in ("'re", "'ve", "'ll"):  # cut short, these are an apostrophe and a letter
                inner = [1, 2, inner[2]]
            counts += [base + x for x in inner]
        space = LEADING_SPACE.match(unit)
        if space:  # white space at the end of a prefix is one piece
            counts[: space.end()] = self._piece(space[0])
        return counts

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED_UNITS:
            for known in (self, self.pieces, self.apart):
                known.clear()
        total = self[unit] = sum(self._piece(piece)[-1] for piece in self._split(unit))
        return total

    def prefixes(self, text: str) -> np.ndarray:
        """The exact number of tokens at every prefix of a text, by code points."""
        counts: list[int] = []
        base = at = 0
        for special in self.any_special.finditer(text):
            base = self._extend(counts, text[at : special.end()], base)
            # Only the last letter makes the special string one token.
            base = counts[special.start() - 1] + 1 if special.start() else 1
            counts[-1] = base
            at = special.end()
        self._extend(counts, text[at:], base)
        return np.array(counts, np.int64)

    def _extend(self, counts: list[int], text: str, base: int) -> int:
        """Add the counts of ordinary text that follows ``base`` tokens; returns the new total."""
        for unit in UNIT.findall(text):
            counts += [base + x for x in self.table(unit)]
            base = counts[-1]
        return base

    def count(self, text: str, budget: int) -> tuple[int, int]:
        """The tokens of a text, and its longest prefix of at most ``budget`` tokens."""
        if self.any_special.search(text):
            counts = self.prefixes(text)
            return int(counts[-1]), int(np.flatnonzero(np.append(0, counts) <= budget)[-1])
        units = UNIT.findall(text)
        totals = [*map(self.__getitem__, units)]
        total = sum(totals)
        if total <= budget:
            return total, len(text)
        past = next(i for i, x in enumerate(accumulate(totals)) if x > budget)
        before = sum(totals[:past])
        inside = [i for i, x in enumerate(self.table(units[past]), 1) if before + x <= budget]
        return total, sum(map(len, units[:past])) + (inside[-1] if inside else 0)


@lru_cache(maxsize=1)
def _counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def _texts(texts: pa.Array) -> list[str]:
    return [x or "" for x in texts.to_pylist()]


def token_counts(text: Column, tokenizer: str, budget: int) -> Column:
    """The exact tokens of each text, and how much of it fits a token budget.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library that every
    executor can open. Returns ``n_tokens`` and ``fits_chars``, the length in code points
    of the longest prefix of at most ``budget`` tokens. Special strings inside a text are
    one token each. A null or empty text has no tokens.
    """

    def count(texts: pa.Array) -> pa.Array:
        counts = _counts(tokenizer)
        rows = [counts.count(x, budget) for x in _texts(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["n_tokens", "fits_chars"]
        )

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "n_tokens long, fits_chars long")(text)


def prefix_token_counts(text: Column, tokenizer: str) -> Column:
    """The exact token count at every prefix of each text: element i for i code points.

    Stored once, the array answers any later budget: the count of a truncated text is an
    element, and the longest text within a budget the last element that does not exceed
    it. A null or empty text has an empty array.
    """

    def count(texts: pa.Array) -> pa.Array:
        counts = _counts(tokenizer)
        return pa.array([counts.prefixes(x) for x in _texts(texts)], pa.list_(pa.int64()))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "array<long>")(text)
