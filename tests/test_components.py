"""Connected components of chains, stars and odd links."""

from __future__ import annotations

import random

from stratum.operators.components import components


def test_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)]
    links += [(7, 7), (None, 3), (200, None), (101, 100), (5, 4), (300, 299)]
    random.Random(1).shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 60)} | {300: 299}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
