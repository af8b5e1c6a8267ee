"""Each stage of the corpus pipeline on small made-up documents, and all of them together."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as p

SCHEMA = "doc_id long, text string, lang string, n_chars long, key string, kept string, value long"
LETTERS = {"aa": "aeklmn", "bb": "iostuv"}
SHARED = "this made-up notice stands at the end of very many documents"
PASSAGE = "twelve made-up benchmark words in a row that no other text would hold"


def text_in(lang: str, seed: int, words: int = 80) -> str:
    """A text in one of two made-up languages that share no letter."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(words))


def row(doc_id: int | None, text: str | None, lang: str | None = None) -> tuple:
    return (doc_id, text, lang, None if text is None else len(text), "k", None, 1)


@pytest.fixture(scope="module")
def clean():
    """Documents that every stage keeps as they are."""
    return [row(i, text_in(lang, i), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, clean):
    """A folder with the tables that the pipeline reads."""
    path = str(tmp_path_factory.mktemp("corpus"))
    odd = [
        row(100, None), row(101, ""), row(102, "1234 ..."), row(103, clean[3][1]), clean[4],
        row(None, text_in("aa", 900)), row(105, f"{text_in('bb', 105)} {PASSAGE} {text_in('bb', 106)}"),
    ]
    spark.createDataFrame(clean + odd, SCHEMA).write.parquet(f"{path}/documents.parquet")
    items = [("b1", PASSAGE), ("b2", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows, folder=None) -> Counter:
    """The rows that a stage returns, whose columns must be those of its input."""
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, folder)
    assert found.schema.names == docs.schema.names
    return Counter(map(tuple, found.collect()))


def test_known_language(spark, clean):
    odd = [row(100, None), row(101, ""), row(102, "12 ... 3"), row(None, text_in("aa", 9)), clean[0]]
    assert kept(spark, p.known_language, clean + odd) == Counter(clean + odd[3:])


def test_unrepeated_lines(spark, clean):
    odd = [row(100, None), row(None, "")]
    repeated = [row(200 + i, f"line {i}\n {SHARED.upper()} \nend") for i in range(6)]
    left = [row(200 + i, f"line {i}\nend") for i in range(5)] + repeated[5:]
    assert kept(spark, p.unrepeated_lines, clean + odd + repeated) == Counter(clean + odd + left)


def test_distinct_documents(spark, clean):
    lone = row(None, text_in("aa", 901))
    copies = [row(300 + i, clean[i][1]) for i in range(9)]
    again = [clean[7], clean[7], lone, row(None, clean[8][1])]
    blank = [row(100, None), row(101, ""), row(102, " \n")]
    assert kept(spark, p.distinct_documents, copies + clean + [lone] + again + blank) == Counter(
        clean + [lone] + blank[:1]
    )


def test_repeated_id_with_other_text_stays(spark, clean):
    other = row(clean[0][0], text_in("bb", 902))
    assert kept(spark, p.distinct_documents, [*clean, other]) == Counter([*clean, other])


def test_without_benchmarks(spark, clean, folder):
    odd = [row(100, None), row(None, ""), clean[0]]
    held = [row(400, f"before, {PASSAGE.title()}! after"), row(None, PASSAGE)]
    assert kept(spark, p.without_benchmarks, clean + odd + held, folder) == Counter(clean + odd)


@pytest.mark.parametrize("stage", [stage for _, stage in p.STAGES[:-1]])
def test_no_documents(spark, folder, stage):
    assert not kept(spark, stage, [], folder)


def test_run(spark, folder, tokenizers, clean):
    """Clean documents reach the sequences whole; copies, blanks and benchmark text do not."""
    pieces = p.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in clean} | {None}
    tokens = Counter()
    for r in pieces:
        tokens[r.doc_id] += r.length
        assert len(r.ids) == r.length
    assert tokens == {r.doc_id: r.doc_tokens for r in pieces}
