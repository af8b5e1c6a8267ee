"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every position a
probability per language; a document's probabilities are the means over its positions.
Its state starts anew at each word, so a word gets the same labels wherever it stands, and
each task labels a word once. The network is trained here with numpy, by backpropagation
through time over words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.texts import utf8

UNKNOWN = "und"
UNITS = 16
#: Longer runs of letters are read in parts of this many bytes.
WORD_BYTES = 24
#: Labelled documents of each language, and distinct words of each document, that training
#: may see. With many languages it sees fewer words of each document, about ALL_WORDS in total.
SAMPLE_DOCS = 500
SAMPLE_WORDS = 100
ALL_WORDS = 1_000_000
TRAIN_STEPS = 1500
BATCH_WORDS = 256
#: Words that a task looks up at a time, and bytes that its remembered words may take.
WORDS_AT_ONCE = 100_000
REMEMBERED_BYTES = 48 << 20
#: Long texts are read in parts of this many bytes, a multiple of WORD_BYTES.
PART_BYTES = WORD_BYTES << 15

#: Keeps a-z and all non-ASCII bytes, lower-cases A-Z and blanks the rest.
LETTER_BYTES = bytes(
    b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def letter_runs(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, long ones in parts."""
    words = text.translate(LETTER_BYTES).split()
    if max(map(len, words), default=0) > WORD_BYTES:
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text as ``letter_runs`` gives them, in lists of bounded size."""
    if len(text) > PART_BYTES:
        text = text.translate(LETTER_BYTES)
    start = 0
    while start < len(text):
        end = start + PART_BYTES
        if end < len(text):
            end = text.rfind(b" ", start, end) + 1 or end
        yield letter_runs(text[start:end])
        start = end


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteGru:
    """A bidirectional gated recurrent network that labels every byte of a word."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.weights = {}
        for way in ("forth", "back"):
            # Columns: update gate, reset gate, candidate.
            self.weights[f"byte_{way}"] = rng.normal(0, 0.3, (256, 3 * units))
            self.weights[f"state_{way}"] = rng.normal(0, units**-0.5, (units, 3 * units))
        self.weights["out"] = rng.normal(0, 0.1, (2 * units, len(languages)))
        self.weights["bias"] = np.zeros(len(languages))
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _run(self, words: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        """States at every position of words of equal length, and what each step computed."""
        u = self.units
        given, state = self.weights[f"byte_{way}"], self.weights[f"state_{way}"]
        n, length = words.shape
        h = np.zeros((n, u), np.float32)
        states, steps = np.empty((length, n, u), np.float32), []
        for t in range(length) if way == "forth" else range(length - 1, -1, -1):
            x, from_state = given[words[:, t]], h @ state
            gates = _sigmoid(x[:, : 2 * u] + from_state[:, : 2 * u])
            z, r = gates[:, :u], gates[:, u:]
            new = np.tanh(x[:, 2 * u :] + r * from_state[:, 2 * u :])
            steps.append((t, h, z, r, new, from_state[:, 2 * u :]))
            h = states[t] = (1 - z) * new + z * h
        return states, steps

    def label(self, words: np.ndarray) -> np.ndarray:
        """Probabilities by position, word and language for words of equal length."""
        both = np.concatenate([self._run(words, way)[0] for way in ("forth", "back")], axis=2)
        return self._softmax(both)

    def _softmax(self, both: np.ndarray) -> np.ndarray:
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all positions, and its gradients through time."""
        u = self.units
        runs = {way: self._run(words, way) for way in ("forth", "back")}
        both = np.concatenate([runs[way][0] for way in runs], axis=2)
        given = self._softmax(both)
        picked = given[:, np.arange(len(labels)), labels]
        error = given.copy()
        error[:, np.arange(len(labels)), labels] -= 1
        error /= picked.size
        grads = {"out": np.einsum("tnh,tnl->hl", both, error), "bias": error.sum((0, 1))}
        to_states = error @ self.weights["out"].T
        for i, way in enumerate(runs):
            state = self.weights[f"state_{way}"]
            by_byte, by_state = np.zeros_like(self.weights[f"byte_{way}"]), np.zeros_like(state)
            later = np.zeros((len(labels), u), np.float32)
            for t, h, z, r, new, from_state in reversed(runs[way][1]):
                d = to_states[t][:, i * u : (i + 1) * u] + later
                d_new = d * (1 - z) * (1 - new**2)
                d_z = d * (h - new) * z * (1 - z)
                d_r = d_new * from_state * r * (1 - r)
                np.add.at(by_byte, words[:, t], np.concatenate([d_z, d_r, d_new], axis=1))
                d_state = np.concatenate([d_z, d_r, d_new * r], axis=1)
                by_state += h.T @ d_state
                later = d * z + d_state @ state.T
            grads |= {f"byte_{way}": by_byte, f"state_{way}": by_state}
        return float(-np.log(picked + 1e-9).mean()), grads

    def train(self, samples: list[tuple[bytes, int]], steps: int, seed: int = 7) -> None:
        """Adam over batches of words of equal length, drawn in proportion to their number."""
        rng = np.random.default_rng(seed)
        by_length = defaultdict(list)
        for word, label in samples:
            by_length[len(word)].append((word, label))
        sets = [
            (np.frombuffer(b"".join(w for w, _ in x), np.uint8).reshape(len(x), -1), np.array([y for _, y in x]))
            for _, x in sorted(by_length.items())
        ]
        share = np.array([len(y) for _, y in sets]) / len(samples)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            words, labels = sets[rng.choice(len(sets), p=share)]
            rows = rng.integers(0, len(labels), BATCH_WORDS)
            _, grads = self.gradients(words[rows], labels[rows])
            rate = 0.01 * (1 - step / (steps + 1))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (
                    rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                ).astype(np.float32)


def _sample_words(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """Some distinct words of each document, chosen by their hash, with its language."""
    for batch in batches:
        words, languages = [], []
        for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            chosen = sorted(set(letter_runs(text)), key=xxhash.xxh32_intdigest)[:n_words]
            words += chosen
            languages += [language] * len(chosen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(languages, pa.string())], ["word", "lang"]
        )


def draw_limit(n_docs: int, sample_docs: int) -> int:
    """The signed 64-bit hash up to which about ``sample_docs`` of ``n_docs`` documents lie."""
    return min(2**63 - 1, 2**64 * sample_docs // n_docs - 2**63)


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS, steps: int = TRAIN_STEPS,
) -> ByteGru:
    """Train the network on about ``sample_docs`` documents of each language, or all if it has fewer.

    They are chosen by a hash of id and text, so a rare language is learned in any table.

    Rows without a text or language are left out. At most ``SAMPLE_WORDS`` words of a
    document come to the driver. Without any labelled words the model knows no language.
    """
    rows = labelled.select(
        labelled[text_col].alias("text"), labelled[lang_col].alias("lang"),
        F.xxhash64(labelled[id_col], labelled[text_col]).alias("draw"),
    ).where("text is not null and lang is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).collect()
    limits = [(r["lang"], draw_limit(r["n"], sample_docs)) for r in counts]
    n_words = max(1, min(SAMPLE_WORDS, ALL_WORDS // (sample_docs * max(1, len(limits)))))
    last = labelled.sparkSession.createDataFrame(limits, "lang string, last long")
    drawn = rows.join(F.broadcast(last), "lang")
    found = drawn.where("draw <= last").select("text", "lang").mapInArrow(
        lambda batches: _sample_words(batches, n_words), "word binary, lang string"
    ).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    model = ByteGru(languages)
    if languages:
        samples = sorted(zip(found["word"].to_pylist(), map(languages.index, found["lang"].to_pylist())))
        model.train(samples, steps)
    return model


class _Labelled(dict):
    """Words seen by this process, each with its row of summed probabilities and positions."""

    #: Bytes that Python takes for a remembered word besides its letters and sums, roughly.
    OVERHEAD = 150

    def __init__(self, model: ByteGru):
        super().__init__()
        self.model, self.size = model, 0
        self.sums = np.zeros((0, len(model.languages) + 1))
        self.uses = np.zeros(0, np.int64)  # texts that hold each word, as far as counted

    def forget(self) -> None:
        """Keep the half of the words that most texts hold."""
        words, best = list(self), np.sort(np.argsort(-self.uses, kind="stable")[: len(self) // 2])
        self.clear()
        self.update((words[i], row) for row, i in enumerate(best.tolist()))
        self.sums, self.uses, self.size = self.sums[best], self.uses[best], self.size // 2

    def learn(self, words: set[bytes]) -> None:
        """Label the words that are new."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        by_length = defaultdict(list)
        for word in words - self.keys():
            by_length[len(word)].append(word)
        parts = [self.sums]
        for length, new in by_length.items():
            self.size += len(new) * (self.OVERHEAD + length + self.sums.itemsize * self.sums.shape[1])
            for at in range(0, len(new), 4096):
                some = new[at : at + 4096]
                raw = np.frombuffer(b"".join(some), np.uint8).reshape(len(some), length)
                self.update(zip(some, range(len(self), len(self) + len(some))))
                parts.append(np.column_stack([self.model.label(raw).sum(0), np.full(len(some), length)]))
        self.sums = np.concatenate(parts)
        self.uses = np.concatenate([self.uses, np.zeros(len(self) - len(self.uses), np.int64)])

    def totals(self, texts: list[bytes]) -> np.ndarray:
        """The summed probabilities and the number of positions of each text.

        Words are looked up some at a time, so that memory depends on neither the number
        nor the length of the texts.
        """
        totals = np.zeros((len(texts), self.sums.shape[1]))
        waiting: list[tuple[int, list[bytes]]] = []

        def settle() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for row, words in waiting:
                places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                totals[row] += self.sums[places].sum(axis=0)
                self.uses[places] += 1
            waiting.clear()

        n_waiting = 0
        for row, text in enumerate(texts):
            for words in word_lists(text):
                waiting.append((row, words))
                n_waiting += len(words)
                if n_waiting >= WORDS_AT_ONCE:
                    settle()
                    n_waiting = 0
        settle()
        return totals


_labelled: dict[str, _Labelled] = {}


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def language(text: Column, model: ByteGru) -> Column:
    """The language of each whole text: ``lang_pred`` and ``score``, its mean probability.

    A null text or one without a letter is ``und`` with score 0. Of equal scores the first
    language in alphabetical order wins.
    """
    name = hashlib.sha1(pickle.dumps(model.weights)).hexdigest()

    def predict(texts: pa.Array) -> pa.Array:
        if name not in _labelled:
            _labelled.clear()
            _labelled[name] = _Labelled(model)
        raw = utf8(texts)
        if not model.languages:
            raw = [b""] * len(raw)
        languages, scores = [], []
        for text, sums in zip(raw, _labelled[name].totals(raw)):
            if not sums[-1] or not _has_letter(text):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(sums[:-1].argmax())
            languages.append(model.languages[best])
            scores.append(min(1.0, float(sums[best] / sums[-1])))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
