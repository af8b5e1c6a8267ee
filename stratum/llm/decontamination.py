"""Benchmark decontamination: verbatim benchmark passages found by suffix arrays.

Each batch of training texts is a shard with a suffix array over its words. Every
benchmark suffix is binary-searched in it, cut to the window length, which gives all
places of the shard where the passage stands word for word. Places that go on side by side
in the text and in one item are one match, so each item gets its longest match with its place.

A passage can only stand where enough consecutive words occur in the benchmark at all, so
the suffix array holds just those stretches of the shard. The benchmark is the query set:
it is handled in blocks of bounded size, each held against all texts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, functions as F

from stratum.llm.texts import query_blocks, utf8, words_of

WINDOW_WORDS = 10
#: Benchmark text that one search holds at a time.
BLOCK_BYTES = 4 << 20

MATCHES = (
    "struct<n_words:long,spans:array<struct<start:long,end:long>>,"
    "items:array<struct<item:string,item_start:long,start:long,words:long>>>"
)
#: Place in the item, place in the text and words of a match.
Match = tuple[int, int, int]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words or more.

    Prefix doubling: the rank of a suffix by twice as many words follows from its own
    rank and that of the suffix which starts where its known words end.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    known = 1
    while known < depth and len(rank) and rank.max() < len(rank) - 1:
        after = np.zeros(len(rank), np.int64)
        after[:-known] = rank[known:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


class Benchmark:
    """Benchmark items as distinct windows of word numbers, to be searched in shards."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS):
        self.items, self.window = items, window
        self.numbers: dict[bytes, int] | None = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window, "numbers": None}

    def _prepare(self) -> None:
        """Number the benchmark's words from 1 and list its distinct windows.

        A window keeps its places in the items laid end to end, with a gap before each.
        """
        self.numbers = {}
        places: dict[tuple[int, ...], list[int]] = {}
        firsts, end = [], 1
        for _, text in self.items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(min(len(ids), 1), len(ids) - self.window + 1)):
                places.setdefault(tuple(ids[at : at + self.window]), []).append(end + at)
            firsts.append(end)
            end += len(ids) + 1
        self.firsts, self.end = np.array(firsts, np.int64), end
        self.places = [np.array(p, np.int64) for p in places.values()]
        self.lengths = np.array([len(w) for w in places], np.int64)
        self.windows = np.zeros((len(places), self.window), np.int64)
        for row, window in enumerate(places):
            self.windows[row, : len(window)] = window

    def _bound(self, text: np.ndarray, order: np.ndarray, past: bool) -> np.ndarray:
        """For each window, how many sorted suffixes lie before it (``past``: or start with it)."""
        lo, hi = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(order))
        columns = np.arange(self.window)
        within = columns < self.lengths[:, None]
        while (open_ := lo < hi).any():
            mid = np.minimum((lo + hi) // 2, len(order) - 1)
            there = text[order[mid][:, None] + columns]
            differs = (there != self.windows) & within
            first = differs.argmax(1)
            rows = np.arange(len(first))
            below = np.where(
                differs[rows, first], there[rows, first] < self.windows[rows, first], past
            )
            lo = np.where(open_ & below, mid + 1, lo)
            hi = np.where(open_ & ~below, mid, hi)
        return lo

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, tuple[list, dict[str, Match]]]]:
        """Word counts of a shard's texts, and by row of each hit text its spans and each item's match."""
        if self.numbers is None:
            self._prepare()
        parts, sizes = [], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            words = words_of(text)
            sizes[row] = len(words)
            parts.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))  # texts do not run into each other
        if not len(self.windows) or not parts:
            return sizes, {}
        ids = np.concatenate(parts)
        known = np.diff(np.concatenate([[False], ids > 0, [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        long_enough = ends - starts >= self.lengths.min()
        starts, runs = starts[long_enough], (ends - starts)[long_enough] + 1
        if not len(starts):
            return sizes, {}
        offsets = np.cumsum(runs) - runs
        place = np.arange(runs.sum()) + np.repeat(starts - offsets, runs)
        order = suffix_array(ids[place], self.window)
        text = np.concatenate([ids[place], np.zeros(self.window, np.int32)])
        lo, hi = self._bound(text, order, False), self._bound(text, order, True)
        window = np.repeat(np.arange(len(lo)), hi - lo)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
        start = place[order[lo[window] + nth]]
        return sizes, self._by_text(sizes, start, window)

    def _by_text(self, sizes: np.ndarray, start: np.ndarray, window: np.ndarray) -> dict:
        """Merge the occurrences into the spans of their texts and the longest match per item."""
        if not len(start):
            return {}
        by_start = np.argsort(start, kind="stable")
        start, window = start[by_start], window[by_start]
        firsts = np.cumsum(sizes + 1) - (sizes + 1)
        row = np.searchsorted(firsts, start, side="right") - 1
        reach = np.maximum.accumulate(start + self.lengths[window])
        opens = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
        closes = np.append(opens[1:], len(start)) - 1
        found: dict[int, tuple[list, dict[str, Match]]] = {}
        for r, a, b in zip(row[opens].tolist(), start[opens].tolist(), reach[closes].tolist()):
            base = int(firsts[r])
            found.setdefault(r, ([], {}))[0].append((a - base, b - base))
        ends = np.append(np.flatnonzero(np.diff(row)) + 1, len(row))
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            r = int(row[a])
            self._longest(start[a:b] - firsts[r], window[a:b], found[r][1])
        return found

    def _longest(self, start: np.ndarray, window: np.ndarray, best: dict[str, Match]) -> None:
        """Put each item's longest match with one text into ``best``.

        A window at some place of an item goes on the match that ended with the window one
        word before, in the text and in the item. One number per place is remembered, so
        passages repeated in both need no more memory.
        """
        size, seen = np.zeros(self.end, np.int64), np.full(self.end, -2)
        top = np.zeros((3, len(self.items)), np.int64)
        for at, w in zip(start.tolist(), window.tolist()):
            place = self.places[w]
            runs = np.where(seen[place - 1] == at - 1, size[place - 1], 0) + 1
            size[place], seen[place] = runs, at
            words, item = runs - 1 + self.lengths[w], np.searchsorted(self.firsts, place, side="right") - 1
            # The longest comes first for each item, of equal ones that earlier in the item.
            order = np.lexsort((place, -words, item))
            order = order[np.diff(item[order], prepend=-1) > 0]
            order = order[words[order] > top[2, item[order]]]
            behind = runs[order] - 1
            top[:, item[order]] = place[order] - behind - self.firsts[item[order]], at - behind, words[order]
        for i in np.flatnonzero(top[2]).tolist():
            _keep_longer(best, self.items[i][0], tuple(top[:, i].tolist()))


def _keep_longer(best: dict[str, Match], item: str, match: Match) -> None:
    """Keep an item's longest match, of equal ones the first in the text, then in the item."""
    best[item] = min(best.get(item, match), match, key=lambda m: (-m[2], m[1], m[0]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans in which those that touch or overlap are one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _searcher(block: Benchmark):
    """A column function that adds the matches of one benchmark block to earlier ones."""

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        sizes, found = block.find(utf8(texts))
        rows = []
        for row, (size, old) in enumerate(zip(sizes.tolist(), earlier.to_pylist())):
            spans, best = found.get(row, ([], {}))
            if old and old["items"]:
                spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                for m in old["items"]:
                    _keep_longer(best, m["item"], (m["item_start"], m["start"], m["words"]))
            rows.append({
                "n_words": size,
                "spans": [{"start": a, "end": b} for a, b in spans],
                "items": [
                    {"item": i, "item_start": m[0], "start": m[1], "words": m[2]} for i, m in sorted(best.items())
                ],
            })
        return pa.array(rows, earlier.type)

    search.__annotations__ = {"texts": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, MATCHES)


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, column: str, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add to each document its word count and the benchmark passages in it, as ``column``.

    ``spans`` are the words covered by occurrences of benchmark windows: ``window``
    consecutive words of an item, or a whole shorter item. ``items`` holds, by item id, the
    longest verbatim match of every item with such an occurrence: its first word in the item
    and in the text, counted from 0, and its words. Ids are strings; an item without one
    counts as ''. A null text has no words, and items without words match nothing. Rows, ties
    and other columns are left alone. An empty benchmark finds nothing.

    One block of the benchmark is held at a time; if there are several, the documents are
    stored in the shared folder between them.
    """
    items = benchmark.select(
        F.coalesce(benchmark[item_col].cast("string"), F.lit("")).alias("item"),
        benchmark[item_text_col].cast("binary").alias("text"),
    ).where("text is not null")
    marked, searched = docs.withColumn(column, F.lit(None).cast(MATCHES)), False
    for block in query_blocks(items, "text", BLOCK_BYTES):
        if searched:
            marked = marked.checkpoint()
        found = Benchmark(list(zip(block["item"].to_pylist(), block["text"].to_pylist())), window)
        marked, searched = marked.withColumn(column, _searcher(found)(text_col, column)), True
    return marked if searched else marked.withColumn(column, _searcher(Benchmark([], window))(text_col, column))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage."""
    found = "benchmark_matches_of_row"
    marked = with_benchmark_matches(docs, benchmark, found, text_col)
    return marked.where(F.size(f"{found}.items") == 0).drop(found)
