"""Secret scans: keywords by Aho-Corasick, anchored patterns near them, then checksums.

One automaton pass over each text finds the keywords of all kinds. Only at a keyword an
anchored pattern is tried, so the patterns' cost follows the number of hits and not the
length of the text. Tokens that embed a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa

from pyspark.sql import Column, functions as F

from stratum.llm.texts import utf8

#: Kinds in the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
#: Hosting and package tokens: a prefix, 30 random characters and a CRC-32 of them.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
#: A-Z lower-cased and every digit as 0: few keywords then cover all runs of digits.
FOLDED = bytes(48 if 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A hexadecimal run of 16 or more starts with one of these, once folded.
HEX_STARTS = ["".join(x) for x in product("0abcdef", repeat=5)]


def base62_crc(body: bytes) -> bytes:
    """The CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body), b""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = BASE62[rest : rest + 1] + digits
    return digits


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Keywords with the kind they announce and their length."""
    found = ahocorasick.Automaton()
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for word in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"):
        found.add_word(word, ("checked", 4))
    for word in HEX_STARTS:
        found.add_word(word, ("hex", 5))
    found.make_automaton()
    return found


def _try(kind: str, text: bytes, at: int) -> tuple[int, bool]:
    """The end of the kind's match at a place (0: none) and whether it passes its checks."""
    if kind == "assign":
        m = ASSIGN.match(text, at)
        return (m.end(), len(m[1]) >= 12) if m else (0, False)
    if kind == "access":
        m = ACCESS.match(text, at)
        return (m.end(), len(m[0]) >= 18) if m else (0, False)
    if kind == "checked":
        m = CHECKED.match(text, at)
        return (m.end(), m[2] == base62_crc(m[1])) if m else (0, False)
    m = HEX.match(text, at)
    return (m.end(), True) if m else (0, False)


def secrets(text: bytes) -> list[tuple[str, int, int]]:
    """The secrets of a UTF-8 text as (kind, start, end) in code points, by start and kind.

    Matches of one kind do not overlap: the next begins at or after the end of the last,
    whether that passed its checks or not.
    """
    done = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, length) in _automaton().iter(text.translate(FOLDED).decode("latin-1")):
        at = last + 1 - length
        if at >= done[kind]:
            end, passes = _try(kind, text, at)
            if end:
                done[kind] = end
            if passes:
                spans.append((at, KINDS.index(kind), end))
    if not spans:
        return []
    spans.sort()
    if not text.isascii():
        cuts = sorted({x for at, _, end in spans for x in (at, end)})
        points, before, count = {}, 0, 0
        for cut in cuts:
            count += len(text[before:cut].decode("utf-8", "replace"))
            points[cut], before = count, cut
        spans = [(points[at], kind, points[end]) for at, kind, end in spans]
    return [(KINDS[kind], at, end) for at, kind, end in spans]


def secret_spans(text: Column) -> Column:
    """The secrets of each text: an array of (kind, start, end), ordered by start and kind.

    ``assign``: a value of 12 or more characters given to a password, secret, token or API
    key; ``access``: an access key id of 18 or more characters; ``hex``: 16 or more
    lower-case hexadecimal digits; ``checked``: a hosting or package token whose CRC-32
    holds. Places are in code points, the end exclusive. A null or empty text has none; repeats are all reported.
    """

    def scan(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secrets(x)] for x in utf8(texts)]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(span))

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long>>")(text)
