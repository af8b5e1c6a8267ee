"""Ranked lexical search: the best documents for each query of a set, by exact integer scores.

Documents are scored like BM25. A task folds the impacts of a document's terms into a
short sketch: each term hashes to a coordinate, which keeps the largest impact. Looking up
a query's weighted terms there gives a bound that the document's score never exceeds. A
batch of documents and all queries of a block are looked up at once, as one matrix product.
Each query then scores documents exactly in the order of falling bounds, until the bound
drops below the worst of its best documents so far.

The queries are handled in blocks of bounded size, each held against all documents.
"""

from __future__ import annotations

import math
import os
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, Window, functions as F

from stratum.llm.texts import query_blocks, utf8, words_of
from stratum.session import shared_dir

#: Coordinates of a sketch.
COORDINATES = 1024
#: Documents whose sketches are looked up at once.
DOCS_AT_ONCE = 256
#: Query text held at a time; a query counts as its text and its column of weights.
BLOCK_BYTES = 16 << 20

IMPACT_SCALE, TF_SCALE, LENGTH_SCALE, LENGTH_SHARE = 1_000_000_000, 1000, 8, 75

RESULT = "item_id {id}, rank int, doc_id long, score long"


def term_weight(n_docs: int, n_holding: int) -> int:
    """The weight of a term that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def length_norm(n_terms: int, n_docs: int, all_terms: int) -> int:
    """How long a document is, in percent of the mean for three quarters of it."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * n_docs // all_terms


def impact(frequency: int, norm: int) -> int:
    """What a term that stands ``frequency`` times in a document adds for each unit of weight."""
    return IMPACT_SCALE * frequency // (TF_SCALE * frequency + LENGTH_SCALE * norm)


def _counts(batches: Iterator[pa.RecordBatch], terms: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """By query term, the documents that hold it; under the null term, all documents and terms."""
    holding: Counter = Counter()
    n_docs = all_terms = 0
    for batch in batches:
        for text in utf8(batch.column(0)):
            words = words_of(text)
            n_docs += bool(words)
            all_terms += len(words)
            holding.update(terms.intersection(words))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([None, *holding], pa.binary()), pa.array([n_docs, *holding.values()], pa.int64()),
            pa.array([all_terms] + [0] * len(holding), pa.int64()),
        ],
        ["term", "docs", "terms"],
    )


class QueryBlock:
    """Queries as weighted terms, with the sketch coordinates that they look up."""

    def __init__(self, queries: list[list[bytes]], weights: dict[bytes, int], n_docs: int, all_terms: int, k: int):
        self.n_docs, self.all_terms, self.k = n_docs, all_terms, k
        self.coordinates = COORDINATES
        self.terms = {t: xxhash.xxh32_intdigest(t) % self.coordinates for t in weights}
        self.queries = [
            [(t, n * weights[t]) for t, n in Counter(words).items() if weights.get(t)] for words in queries
        ]

    def matrix(self) -> np.ndarray:
        """The weight of each sketch coordinate for each query."""
        looked_up = np.zeros((self.coordinates, len(self.queries)))
        for column, query in enumerate(self.queries):
            for term, weight in query:
                looked_up[self.terms[term], column] += weight
        return looked_up

    def impacts(self, text: bytes) -> dict[bytes, int]:
        """The impact in a document of each query term that it holds."""
        words = words_of(text)
        norm = length_norm(len(words), self.n_docs, self.all_terms) if words else 0
        return {t: impact(n, norm) for t, n in Counter(filter(self.terms.__contains__, words)).items()}


def _best(batches: Iterator[pa.RecordBatch], block: QueryBlock) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each query."""
    looked_up = block.matrix()
    # Sorted lists of (-score, no id, id), with the worst score that still enters.
    best: list[list[tuple[int, bool, int]]] = [[] for _ in block.queries]
    least = np.ones(len(block.queries))
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            some = batch.slice(at, DOCS_AT_ONCE)
            ids = some.column(0).to_pylist()
            docs = [block.impacts(text) for text in utf8(some.column(1))]
            sketches = np.zeros((len(docs), block.coordinates))
            for row, impacts in enumerate(docs):
                places = np.fromiter(map(block.terms.__getitem__, impacts), np.int64, len(impacts))
                np.maximum.at(sketches[row], places, np.fromiter(impacts.values(), float, len(impacts)))
            # All sums are whole numbers; the margin only matters where they exceed a double's.
            bounds = (sketches @ looked_up) * (1 + 1e-9)
            for query in np.flatnonzero((bounds >= least).any(axis=0)).tolist():
                found, terms = best[query], block.queries[query]
                for row in np.argsort(-bounds[:, query], kind="stable").tolist():
                    if bounds[row, query] < least[query]:
                        break
                    impacts = docs[row]
                    score = sum(weight * impacts[t] for t, weight in terms if t in impacts)
                    if score:
                        insort(found, (-score, ids[row] is None, ids[row] or 0))
                        del found[block.k :]
                        if len(found) == block.k:
                            least[query] = -found[-1][0]
    rows = [(q, None if no_id else i, -s) for q, found in enumerate(best) for s, no_id, i in found]
    columns = list(zip(*rows)) or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query item.

    Terms are runs of digits, letters and non-ASCII characters with A-Z lower-cased. A
    document's score adds, for each term of the item, repeats included, the term's weight
    (higher for rarer terms) times its impact (higher for more occurrences in a shorter
    document), all in whole numbers. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``, equal scores by ascending id; documents with score 0 are left out.

    Texts are read whole; null and blank ones have no terms but find, and are found by,
    nothing. Rows that repeat a document are all ranked; a document without an id comes
    after its equals. An item that is repeated with the same text counts once; one that
    comes with several texts is ranked for each. Other columns are not read. Without
    documents or items the result is empty.
    """
    spark = docs.sparkSession
    stored = f"{shared_dir(spark)}/ranked-{os.urandom(8).hex()}"
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    wanted = items.select(items[item_col].alias("item_id"), items[item_text_col].alias("text"))
    schema = RESULT.format(id=wanted.schema["item_id"].dataType.simpleString())
    spark.createDataFrame([], schema).write.parquet(f"{stored}/block=-1")
    for number, block in enumerate(query_blocks(wanted, "text", BLOCK_BYTES, 8 * COORDINATES)):
        queries = [words_of(x) for x in utf8(block["text"].combine_chunks())]
        terms = frozenset(t for words in queries for t in words)
        counted = texts.select("text").mapInArrow(
            lambda b, terms=terms: _counts(b, terms), "term binary, docs long, terms long"
        ).groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).toArrow()
        found = dict(zip(counted["term"].to_pylist(), zip(counted["docs"].to_pylist(), counted["terms"].to_pylist())))
        n_docs, all_terms = found.pop(None, (0, 0))
        weights = {t: term_weight(n_docs, holding) for t, (holding, _) in found.items()}
        search = QueryBlock(queries, weights, n_docs, all_terms, k)
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = texts.mapInArrow(
            lambda b, search=search: _best(b, search), "query long, doc_id long, score long"
        ).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            pa.table({"query": pa.array(range(len(queries)), pa.int64()), "item_id": block["item_id"]})
        )
        best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score").write.parquet(
            f"{stored}/block={number}"
        )
    return spark.read.schema(schema).parquet(f"{stored}/block=*")
