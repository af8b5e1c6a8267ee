"""Small made-up documents with odd rows, shared by the text operators' tests."""

from __future__ import annotations

import os
import random

import pytest

from stratum.llm.texts import read_table

SCHEMA = "doc_id long, text string, lang string, value string, node long, keep string"


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def made_up_texts() -> list[str | None]:
    """Texts of few words, so that lines, words and passages repeat; and odd ones."""
    rng = random.Random(5)
    words = ["the", "of", "river", "Stone", "élan", "käse", "x1", "und", "año", "bridge,", "..."]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(25)]
    texts: list[str | None] = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(80)
    ]
    texts += [None, "", " ", "\n\n", "x", "漢字 😀", texts[0], texts[0], texts[1] + " ", "a" * 5000]
    texts += [" ".join(rng.choices(words, k=6000)), "\t" + lines[0].upper() + "  \r\n" + lines[0]]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """The made-up texts, with a null id, a repeated row and columns whose names clash."""
    rows = [(i, t, "en" if i % 2 else None, "v", 1, "k") for i, t in enumerate(made_up_texts())]
    rows += [(None, "a text without an id", None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return read_table(spark, odd_dir, "documents")
