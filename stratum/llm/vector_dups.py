"""Near-duplicate embeddings by product quantisation.

Vectors are dealt to inverted lists by their nearest centroid and stored as short codes of
their residual in each subspace. Each vector probes its own list and all lists whose border
is near it. There, distances to the codes are sums of looked-up parts, and every pair that
the codes cannot rule out is compared by its exact cosine.

In a table of very many vectors, lists are divided once more, by the nearest of a second set of
centroids to the residual. So the centroids that every task holds stay few, while the number of
lists follows the number of vectors.

Equal vectors are one entry with a count. A large list is split into blocks of members and
of probing vectors that meet block by block; a meeting returns sums of links per vector and
just enough links to keep its groups connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.components import local_roots
from stratum.operators.components import components
from stratum.session import shared_dir

MIN_COSINE = 0.95
#: Vectors that the index is fitted on; all are indexed.
SAMPLE_ROWS = 20_000
LIST_ROWS, MAX_LISTS = 256, 2048
SUBSPACES, CODES = 16, 256
#: A list border is near within this many standard deviations of a random step between
#: two vectors at the least cosine.
BORDER_DEVIATIONS = 2.5
BLOCK_ROWS = 2048
#: Lists whose sizes are sent to every task at once; beyond, they are joined.
BROADCAST_LISTS = 100_000


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    out = np.empty(len(points), np.int64)
    for at in range(0, len(points), 4096):
        part = points[at : at + 4096]
        out[at : at + 4096] = (part @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
    return out


def _centres(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """K-means centres; a centre that loses all its points stays where it is."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(8):
        own = _nearest(points, centres)
        n = np.bincount(own, minlength=len(centres))[:, None]
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(n[:, 0])
        sums = np.zeros_like(centres)
        sums[filled] = np.add.reduceat(points[order], (np.cumsum(n) - n[:, 0])[filled])
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


@dataclass
class Cells:
    """Space divided by the nearest of some centres."""

    centres: np.ndarray

    @cached_property
    def between(self) -> np.ndarray:
        """Distances from centre to centre."""
        square = (self.centres**2).sum(1)
        return np.sqrt(np.maximum(0, square[:, None] + square - 2 * self.centres @ self.centres.T))

    def probes(self, points: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each point, and for each point and cell whether it lies within the margin."""
        square = (self.centres**2).sum(1) - 2 * points @ self.centres.T
        rows, own = np.arange(len(points)), square.argmin(1)
        to_border = (square - square[rows, own][:, None]) / (2 * self.between[own] + 1e-9)
        near = to_border <= margin
        near[rows, own] = True
        return own, near


@dataclass
class Index:
    """Centroids of the lists and of their parts, and code books of what is left in each subspace.

    Part ``p`` of list ``l`` is place ``l * n_parts + p``.
    """

    lists: Cells
    parts: Cells
    books: list[np.ndarray]
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, min_cosine: float) -> Index:
        """Fit to unit vectors; the number of places follows the number of rows to index."""
        rng = np.random.default_rng(11)
        lists = _centres(sample, int(np.clip(rows // LIST_ROWS, 1, MAX_LISTS)), rng)
        left = sample - lists[_nearest(sample, lists)]
        n_parts = int(np.clip(rows // (len(lists) * BLOCK_ROWS), 1, MAX_LISTS))
        parts = _centres(left, n_parts, rng) if n_parts > 1 else np.zeros((1, sample.shape[1]))
        left = left - parts[_nearest(left, parts)]
        books = [_centres(part, CODES, rng) for part in np.array_split(left, SUBSPACES, axis=1) if part.shape[1]]
        return cls(Cells(lists), Cells(parts), books, min_cosine)

    @property
    def n_parts(self) -> int:
        return len(self.parts.centres)

    @property
    def width(self) -> int:
        return self.lists.centres.shape[1]

    @property
    def places(self) -> int:
        return len(self.lists.centres) * self.n_parts

    def centre(self, place: int) -> np.ndarray:
        return self.lists.centres[place // self.n_parts] + self.parts.centres[place % self.n_parts]

    def margin(self, width: int) -> float:
        """How near a border must be for a partner to lie beyond it."""
        return BORDER_DEVIATIONS * np.sqrt((2 - 2 * self.min_cosine) / width)

    def probes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each vector, and the rows and places of all probes."""
        margin = self.margin(units.shape[1])
        own, near = self.lists.probes(units, margin)
        row, listed = np.nonzero(near)
        home = np.zeros(len(units), np.int64)
        rows, places = [], []
        for at in range(0, len(row), 4096):
            r, in_list = row[at : at + 4096], listed[at : at + 4096]
            part, near_parts = self.parts.probes(units[r] - self.lists.centres[in_list], margin)
            mine = own[r] == in_list
            home[r[mine]] = in_list[mine] * self.n_parts + part[mine]
            probe, to = np.nonzero(near_parts)
            rows.append(r[probe])
            places.append(in_list[probe] * self.n_parts + to)
        return home, np.concatenate(rows), np.concatenate(places)

    def visits(self, units: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each vector (row) probes each of some places (column)."""
        margin = self.margin(units.shape[1])
        out = self.lists.probes(units, margin)[1][:, places // self.n_parts]
        if self.n_parts > 1:
            for one in np.unique(places // self.n_parts):
                there = np.flatnonzero(places // self.n_parts == one)
                near = self.parts.probes(units - self.lists.centres[one], margin)[1]
                out[:, there] &= near[:, places[there] % self.n_parts]
        return out

    def encode(self, units: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of a list's members, and how far each lies from what they stand for."""
        residual = np.array_split(units - self.centre(place), SUBSPACES, axis=1)
        codes = np.stack([_nearest(r, b) for r, b in zip(residual, self.books)], axis=1)
        left = sum(((r - b[c]) ** 2).sum(1) for r, b, c in zip(residual, self.books, codes.T))
        return codes, np.sqrt(left)

    def candidates(self, units: np.ndarray, place: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Whether a probing vector (row) may reach the least cosine with a member (column).

        The distance to a member's codes is off by at most the member's own error, so no
        pair is lost here.
        """
        square = np.zeros((len(units), len(codes)), np.float32)
        residual = np.array_split(units - self.centre(place), SUBSPACES, axis=1)
        for r, book, code in zip(residual, self.books, codes.T):
            table = (r**2).sum(1)[:, None] + (book**2).sum(1) - 2 * r @ book.T
            square += table.astype(np.float32)[:, code]
        reach = np.sqrt(2 - 2 * self.min_cosine) + errors + 1e-3
        return square <= reach**2


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as double-precision rows of length one, short ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


PLACED = "place int, member boolean, node long, copies long, home int, vector array<double>"


def _placed(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """Each vector as a member of its list and as a visitor of the other lists it probes."""
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            own, row, place = index.probes(_units(part["vector"], index.width))
            taken = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(place.astype(np.int32)), pa.array(own[row] == place), taken["node"],
                    taken["copies"], pa.array(own[row].astype(np.int32)), taken["vector"],
                ],
                ["place", "member", "node", "copies", "home", "vector"],
            )


def _met(rows: pa.Table, index: Index) -> pa.Table:
    """Links between the members and visitors of one meeting.

    A pair of different lists may meet in both. It counts for the visitor in any case, and
    for the member only if that does not visit the visitor's list itself.
    """
    member = rows["role"].to_numpy() == 0
    place = rows["place"][0].as_py()
    units = _units(rows["vector"], index.width)
    sizes = rows["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    node, copies, home = (rows[c].to_numpy() for c in ("node", "copies", "home"))
    m, v = np.flatnonzero(member), np.flatnonzero(~member)
    links = np.zeros(len(rows), np.int64)
    left, right = [], []
    if len(m) and len(v):
        codes, errors = index.encode(units[m], place)
        homes, at_home = np.unique(home[v], return_inverse=True)
        visits = index.visits(units[m], homes)
        for at in range(0, len(v), 512):
            some = v[at : at + 512]
            maybe = index.candidates(units[some], place, codes, errors)
            maybe &= (node[some][:, None] != node[m]) & (sizes[some][:, None] == sizes[m])
            a, b = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
            near = maybe[np.ix_(a, b)] & (units[some[a]] @ units[m[b]].T >= index.min_cosine)
            links[some[a]] += (near.astype(float) @ copies[m[b]]).astype(np.int64)
            once = near & ~visits[b][:, at_home[at + a]].T
            links[m[b]] += (once.T.astype(float) @ copies[some[a]]).astype(np.int64)
            x, y = np.nonzero(near)
            root = local_roots(len(a) + len(b), x, len(a) + y)
            both = np.concatenate([some[a], m[b]])
            left.append(both)
            right.append(both[root])
    linked = np.flatnonzero(links)
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    a, b = a[a != b], b[a != b]
    return pa.table({
        "node": np.concatenate([node[linked], node[a]]),
        "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)]),
        "other": pa.array(np.concatenate([node[linked], node[b]])),
    })


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of at least ``min_cosine`` and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked to it) and
    ``component_id``, the smallest id reachable by links, its own included. Links of a row
    count equal vectors too. A null, zero or not wholly finite vector, or a row without an
    id, links with nothing; vectors of different length never link; rows that repeat an id
    are kept. Other columns are not read, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vector = vectors[vector_col].cast("array<double>")
    rows = vectors.select(
        vectors[id_col].cast("long").alias("vec_id"),
        F.when(usable(vector) & vectors[id_col].isNotNull(), vector).alias("vector"),
    ).select("*", F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low"))
    entries = rows.where("vector is not null").groupBy("high", "low").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    ).checkpoint()
    count, width = entries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    cut = 1_000_000 * SAMPLE_ROWS // count + 1
    sample = entries.where(F.pmod("high", F.lit(1_000_000)) < cut).select("vector").toArrow()
    if not len(sample):
        sample = entries.select("vector").limit(1).toArrow()
    index = Index.fit(_units(sample["vector"], width), count, min_cosine)

    placed = entries.select("node", "copies", "vector").mapInArrow(lambda b: _placed(b, index), PLACED)
    sizes = placed.groupBy("place").agg(
        F.ceil(F.count_if("member") / BLOCK_ROWS).cast("int").alias("members"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("visitors"),
    )
    if index.places <= BROADCAST_LISTS:
        sizes = F.broadcast(sizes)
    # A member also visits its own list.
    roles = F.when(F.col("member"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    dealt = placed.join(sizes, "place").withColumn("role", F.explode(roles))
    block = F.pmod(F.xxhash64("node"), F.when(F.col("role") == 0, F.col("members")).otherwise(F.col("visitors")))
    others = F.when(F.col("role") == 0, F.col("visitors")).otherwise(F.col("members"))
    dealt = dealt.where("members > 0").withColumn("block", block.cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), others - 1))
    ).select(
        "place", "role", "node", "copies", "home", "vector",
        F.when(F.col("role") == 0, F.col("block")).otherwise(F.col("other")).alias("i"),
        F.when(F.col("role") == 0, F.col("other")).otherwise(F.col("block")).alias("j"),
    )

    def met(group: pa.Table) -> pa.Table:
        return _met(group, index)

    met.__annotations__ = {"group": pa.Table, "return": pa.Table}
    found = dealt.groupBy("place", "i", "j").applyInArrow(
        met, "node long, links long, other long"
    ).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = entries.drop("vector").join(links, "node", "left").join(groups, "node", "left").select(
        "high", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"),
    )
    known = rows.where("vector is not null").join(classes, ["high", "low"]).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id")
    )
    return known.unionByName(rows.where("vector is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    ))
