"""Links and groups of vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from stratum.llm import vector_dups as v
from stratum.llm.texts import read_table


def plain(rows):
    """By id: linked rows and smallest id reached, from the cosines of all pairs."""
    good = [(i, np.array(x, float)) for i, x in rows if i is not None and x and None not in x and np.isfinite(x).all() and any(x)]
    out = {}
    links = {i: set() for i, _ in good}
    for i, x in good:
        for j, y in good:
            if i != j and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95:
                links[i].add(j)
    for i in sorted(links):
        reach, todo = {i}, [i]
        while todo:
            todo += [k for k in links[todo.pop()] - reach if not reach.add(k)]
        out[i] = (len(links[i]), min(reach))
    return out


@pytest.mark.parametrize("list_rows, block_rows, max_lists", [(256, 2048, 2048), (40, 16, 2048), (40, 16, 5)])
def test_near_and_equal_vectors(spark, monkeypatch, list_rows, block_rows, max_lists):
    monkeypatch.setattr(v, "MAX_LISTS", max_lists)
    monkeypatch.setattr(v, "LIST_ROWS", list_rows)
    monkeypatch.setattr(v, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(9)
    seeds = rng.normal(size=(150, 24))
    near = seeds[rng.integers(0, 12, 250)] + rng.normal(size=(250, 24)) * 0.13
    rows = [(i, x.tolist()) for i, x in enumerate([*seeds, *near, *[near[0]] * 9, *(3 * near[1:4])])]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [None] * 24), (904, [float("nan")] * 24), (905, [1.0] * 5), (906, [2.0] * 5), (None, rows[0][1])]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, node int, links int")
    found = v.near_vectors(vectors).collect()
    assert len(found) == len(rows)
    expected = plain(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert {i: got[i] for i in got if i not in expected} == {**{i: (0, i) for i in range(900, 905)}, None: (0, None)}
    links = sum(n for n, _ in expected.values())
    assert sum(got[i][0] for i in expected) >= 0.98 * links and all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(got[i] == expected[i] for i in expected) >= 0.97 * len(expected)


@pytest.mark.parametrize("max_lists, broadcast_lists", [(2048, 100_000), (6, 0)])
def test_recall_on_given_vectors(spark, monkeypatch, mid_dir, max_lists, broadcast_lists):
    """With few lists allowed, they are divided once more."""
    monkeypatch.setattr(v, "BLOCK_ROWS", 2048 if max_lists > 6 else 32)
    monkeypatch.setattr(v, "MAX_LISTS", max_lists)
    monkeypatch.setattr(v, "BROADCAST_LISTS", broadcast_lists)
    vectors = read_table(spark, mid_dir, "embeddings")
    expected = plain(vectors.select("vec_id", "embedding").collect())
    got = {r.vec_id: (r.n_links, r.component_id) for r in v.near_vectors(vectors).collect()}
    assert got == expected
    assert v.near_vectors(vectors.limit(0)).count() == 0
