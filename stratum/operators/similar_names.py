"""Pairs of texts at most two edits apart, found over shared pieces instead of all pairs.

Two edits leave at least one of three parts of a text untouched. So each text is listed
under its three parts, and looks up, for every length up to two below its own, the pieces of
itself that such an untouched part can be. Where a part may stand is known within one
character from the edits that fit before and after it, which leaves twelve look-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PARTS = MAX_EDITS + 1


def _part(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Where part ``part`` of a text of ``length`` characters stands in ``text``, moved by ``shift``."""
    start = F.floor(length * part / PARTS)
    size = F.floor(length * (part + 1) / PARTS) - start
    # A place before the first character cannot hold the part.
    return F.when(start + shift >= 0, F.substr(text, (start + shift + 1).cast("int"), size.cast("int")))


def _listed(text: Column) -> list[Column]:
    n = F.length(text)
    return [F.struct(n.alias("length"), F.lit(p).alias("part"), _part(text, n, p).alias("piece")) for p in range(PARTS)]


def _looked_up(text: Column) -> list[Column]:
    out = []
    for shorter in range(MAX_EDITS + 1):
        n = F.length(text) - shorter
        for part in range(PARTS):
            before, after = part, PARTS - 1 - part  # edits that fit before and after the part
            for shift in range(max(-before, shorter - after), min(before, shorter + after) + 1):
                piece = _part(text, n, part, shift)
                out.append(F.struct(n.alias("length"), F.lit(part).alias("part"), piece.alias("piece")))
    return out


def similar_pairs(texts: DataFrame, node: str, text: str, within: str) -> DataFrame:
    """Pairs ``(a, b)`` of nodes with the same ``within`` whose texts are at most two edits apart.

    An edit inserts, removes or replaces one character. ``texts`` has a row per node; rows
    with a NULL match nothing. Each pair is returned once, in either order.
    """
    rows = texts.select(F.col(node).alias("node"), F.col(text).alias("text"), F.col(within).alias("within")).where(
        "text is not null and within is not null"
    )
    listed = rows.select("within", F.col("node").alias("b"), F.col("text").alias("other"), F.inline(F.array(*_listed(F.col("text")))))
    looked_up = rows.select("within", F.col("node").alias("a"), "text", F.inline(F.array(*_looked_up(F.col("text")))))
    near = F.levenshtein("text", "other", MAX_EDITS) >= 0
    once = (F.length("text") > F.length("other")) | (F.col("a") < F.col("b"))
    return looked_up.join(listed, ["within", "length", "part", "piece"]).where(once & near).select("a", "b").distinct()
