"""The byte network: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np

from stratum.llm import language_id as g
from stratum.llm.texts import read_table


def test_gradients_match_differences():
    model = g.ByteGru(["a", "b", "c"], units=5)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    words = np.random.default_rng(1).integers(97, 123, (6, 4)).astype(np.uint8)
    labels = np.array([0, 1, 2, 2, 1, 0])
    _, grads = model.gradients(words, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-4, -2e-4):
            model.weights[name][at] += step
            losses.append(model.gradients(words, labels)[0])
        model.weights[name][at] += 1e-4
        assert np.isclose(grad[at], (losses[0] - losses[1]) / 2e-4, rtol=1e-3)


def test_held_out_accuracy_and_odd_texts(spark, mid_dir, documents, nothing):
    docs = read_table(spark, mid_dir, "documents")
    held_out = g.held_out(docs["doc_id"])
    model = g.train_language_model(docs.where(~held_out), steps=600)
    rows = docs.where(held_out).select("lang", g.language(docs["text"], model).alias("l")).collect()
    right = sum(r.lang == r.l.lang_pred for r in rows) / len(rows)
    assert right > 0.97, right

    odd = documents.select("text", g.language(documents["text"], model).alias("l")).collect()
    for r in odd:
        letters = any(map(str.isalpha, r.text or ""))
        assert (r.l.lang_pred == "und") == (not letters) and 0 <= r.l.score <= 1
    assert nothing.select(g.language(nothing["text"], model)).count() == 0


def test_nothing_to_learn_from(documents, nothing):
    model = g.train_language_model(nothing)
    rows = documents.select(g.language(documents["text"], model).alias("l")).collect()
    assert {r.l.lang_pred for r in rows} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, f"made up {i}", "rare" if i < 3 else "common") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert g.train_language_model(docs, sample_docs=10, steps=1).languages == ["common", "rare"]


def test_draw_limit_leaves_documents_of_any_table():
    assert g.draw_limit(3, 500) == 2**63 - 1
    for n in (10**4, 10**10, 10**15):
        assert abs((g.draw_limit(n, 500) + 2**63) * n / 2**64 - 500) < 1


def test_long_texts_and_forgotten_words_change_nothing(monkeypatch):
    """Reading in parts and forgetting words leaves every sum as it was."""
    rng = np.random.default_rng(2)
    words = ["".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(1, 60, 400)]
    texts = [" ".join(rng.choice(words, n)).encode() for n in (5, 900, 0, 40, 300)] + [b"x" * 5000]
    whole = g._Labelled(g.ByteGru(["a", "b"])).totals(texts)
    monkeypatch.setattr(g, "PART_BYTES", 2 * g.WORD_BYTES)
    monkeypatch.setattr(g, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(g, "REMEMBERED_BYTES", 20_000)
    parts = g._Labelled(g.ByteGru(["a", "b"]))
    assert np.allclose(parts.totals(texts), whole) and len(parts) < 300
    assert [w for x in texts for part in g.word_lists(x) for w in part] == [w for x in texts for w in g.letter_runs(x)]
