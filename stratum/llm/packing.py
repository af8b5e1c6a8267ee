"""Sequence packing: documents fill training windows of a fixed number of tokens.

Full windows are cut off long documents at once. The rests of many documents are dealt to
windows by Karmarkar-Karp multiway differencing: partial partitions are merged so that
the fullest windows of one meet the emptiest of the other, which leaves near-equal
windows. If one exceeds the capacity, the rests are dealt anew to one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame

from stratum.llm.texts import utf8
from stratum.llm.vocabulary import PLAIN_WORD, as_letters, open_tokenizer

CAPACITY = 4096
#: Windows that are filled together; more leave less padding and take longer.
WINDOWS_AT_ONCE = 64
#: Words whose tokens a Python process remembers.
REMEMBERED_WORDS = 1_000_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


class WordIds(dict):
    """The token ids of a text's words between white space, as little-endian 32-bit bytes.

    Only for vocabularies that drop white space, so that a text's ids are those of its
    words in a row. Most words of a text have been seen before.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = open_tokenizer(path)
        alone = self.tokenizer.encode("Été ab", add_special_tokens=False).ids
        words = [self._encode(w) for w in ("Été", "ab")]
        if np.concatenate([np.frombuffer(w, "<u4") for w in words]).tolist() != alone:
            raise ValueError(f"{path} does not encode words one by one")
        splits = self.tokenizer.pre_tokenizer.pre_tokenize_str("été")
        self.whole_words = [x[0] for x in splits] == [as_letters("été".encode())]

    def _encode(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text) if self.whole_words else None
        if plain and plain[2]:
            ids = self[plain[1].lower().encode()] + self[plain[2].encode()]
        elif plain and text.islower():  # one word of the model: no need to split it again
            tokens = self.tokenizer.model.tokenize(as_letters(word))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        elif plain:
            ids = self[text.lower().encode()]
        else:
            ids = self._encode(text)
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_ids(text: bytes, path: str) -> bytes:
    """The token ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
    return b"".join(map(_word_ids(path).__getitem__, text.split()))


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` windows of near-equal totals; returns item numbers.

    A partial partition lists its windows that stand above its emptiest one, fullest
    first, by how much. The two partitions with the widest imbalance are merged next:
    their lists are laid over each other in opposite order.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        (_, _, one), (_, _, two) = heapq.heappop(heap), heapq.heappop(heap)
        meet = len(one) + len(two) - windows
        if meet <= 0:
            merged = one + two
        else:
            apart = len(one) - meet
            merged = one[:apart] + two[: len(two) - meet]
            merged += [
                (a[0] + b[0], (a[1], b[1])) for a, b in zip(one[apart:], reversed(two[-meet:]))
            ]
        merged.sort(key=lambda w: -w[0])
        if len(merged) == windows and merged[-1][0]:
            low = merged[-1][0]
            merged = [(total - low, items) for total, items in merged]
        heapq.heappush(heap, (-merged[0][0], number, merged))
        number += 1
    return [_flat(items) for _, items in heap[0][2]] if heap else []


def _flat(items) -> list[int]:
    """The item numbers of nested pairs."""
    out, left = [], [items]
    while left:
        x = left.pop()
        if isinstance(x, tuple):
            left += x
        else:
            out.append(x)
    return out


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows within the capacity; each size is at most the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = differencing(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in dealt):
            return dealt
        windows += 1


def _pack(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents of one partition, written whenever enough are together."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    sequence = TaskContext.get().partitionId() << 33
    end = np.array([end_id], "<u4").tobytes()
    rows: list[tuple] = []
    rests: list[tuple] = []
    held = 0

    def deal() -> None:
        nonlocal sequence, held
        for window in balanced_windows([r[2] for r in rests], capacity):
            offset = 0
            for item in sorted(window):
                piece = rests[item]
                rows.append((*piece[:5], sequence, offset, *piece[5:]))
                offset += piece[2]
            sequence += 1
        rests.clear()
        held = 0

    def written() -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[: len(names)]]
        if with_ids:
            ids = np.frombuffer(b"".join(r[-1] for r in rows), "<i4")
            ends = np.concatenate([[0], np.cumsum([r[2] for r in rows])]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, ids))
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            ids = token_ids(text, path) + end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                part = ids[4 * start : 4 * (start + capacity)]
                length = len(part) // 4
                piece = (doc_id, start, length, zlib.crc32(part), total, *([part] * with_ids))
                if length == capacity:
                    rows.append((*piece[:5], sequence, 0, *piece[5:]))
                    sequence += 1
                else:
                    rests.append(piece)
                    held += length
            if held >= WINDOWS_AT_ONCE * capacity:
                deal()
            if len(rows) >= 4096:
                yield written()
    deal()
    if rows:
        yield written()


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 2, capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every executor can open; it must
    drop white space. A document is its token ids followed by ``end_id``. Returns one row
    per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and, if asked for, the ``ids`` themselves.

    Only a document longer than the capacity is cut. A null or empty text is a document of
    the end id alone; repeated rows and null ids are packed like any others; other columns
    are not read; an empty table gives no pieces. Every task packs the rows it reads, so
    nothing is shuffled and a rerun task gives the same sequences.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    schema = PIECES + ", ids array<int>" * with_ids
    return rows.mapInArrow(lambda b: _pack(b, tokenizer, end_id, capacity, with_ids), schema)
