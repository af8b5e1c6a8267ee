"""Public tokenizers opened from their files, once per Python process."""

from __future__ import annotations

import re
from functools import lru_cache

from tokenizers import Tokenizer

#: A word of Latin letters, maybe with a comma or full stop behind it.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


@lru_cache(maxsize=4)
def open_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, the others take letters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def as_letters(text: bytes) -> str:
    """Bytes as a byte-level vocabulary writes them."""
    return text.decode("latin-1").translate(byte_letters())
