"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads the bytes of a word from left to right, another from right
to left; at every byte a softmax over both states gives the probabilities of
the languages. A document's probabilities are the means over all its bytes.
The state starts anew at each word, so every distinct word is read once.

The network is small and is trained in numpy by backpropagation through time,
on a bounded sample of sentences with a known language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.batches import by_size
from tessera.llm.samples import labelled_sentences
from tessera.llm.word_rows import WordRows, kept
from tessera.sources.tables import read_table

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
# Bytes that the network reads in one go; longer words are read in parts.
MAX_BYTES = 32
_AT_ONCE = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """A gated recurrent network for one direction; inputs are bytes, states have ``size`` numbers."""

    def __init__(self, size: int, random: np.random.Generator):
        self.size = size
        self.inputs = random.normal(0, 0.3, (256, 3 * size)).astype(np.float32)
        self.states = random.normal(0, size**-0.5, (size, 3 * size)).astype(np.float32)

    def run(self, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``words`` (count x length); ``keep`` collects what training needs."""
        n = self.size
        state = np.zeros((len(words), n), np.float32)
        out = np.empty((*words.shape, n), np.float32)
        for t in range(words.shape[1]):
            given, own = self.inputs[words[:, t]], state @ self.states
            gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
            hold, use = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n :] + use * own[:, 2 * n :])
            before, state = state, new + hold * (state - new)
            out[:, t] = state
            if keep is not None:
                keep.append((before, hold, use, new, own[:, 2 * n :]))
        return out

    def back(self, words: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``states`` from those of the states."""
        n = self.size
        inputs, states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        later = np.zeros((len(words), n), np.float32)
        for t in reversed(range(words.shape[1])):
            before, hold, use, new, own = kept[t]
            d = wanted[:, t] + later
            d_new = d * (1 - hold) * (1 - new**2)
            d_hold = d * (before - new) * hold * (1 - hold)
            d_use = d_new * own * use * (1 - use)
            given = np.concatenate([d_hold, d_use, d_new], axis=1)
            mine = np.concatenate([d_hold, d_use, d_new * use], axis=1)
            np.add.at(inputs, words[:, t], given)
            states += before.T @ mine
            later = d * hold + mine @ self.states.T
        return inputs, states


@dataclass
class LanguageModel:
    """Both readers and the layer that turns their states into languages."""

    languages: list[str]
    forward: Reader
    backward: Reader
    weights: np.ndarray
    bias: np.ndarray

    def label(self, words: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities at each byte of words of one length."""
        ahead, behind = keep or (None, None)
        states = np.concatenate(
            [self.forward.run(words, ahead), self.backward.run(words[:, ::-1], behind)[:, ::-1]], axis=2
        )
        score = states @ self.weights + self.bias
        score = np.exp(score - score.max(axis=2, keepdims=True))
        return states, score / score.sum(axis=2, keepdims=True)

    def word_totals(self, words: list[str]) -> np.ndarray:
        """For each word, the sums of its bytes' language probabilities; zeros if it has no letter."""
        totals = np.zeros((len(words), len(self.languages)), np.float32)
        by_length: dict[int, tuple[list[bytes], list[int]]] = {}
        for i, word in enumerate(words if self.languages else []):
            for part in byte_parts(word):
                parts, owners = by_length.setdefault(len(part), ([], []))
                parts.append(part)
                owners.append(i)
        for length, (parts, owners) in by_length.items():
            codes = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)
            for k in range(0, len(parts), _AT_ONCE):
                np.add.at(totals, owners[k : k + _AT_ONCE], self.label(codes[k : k + _AT_ONCE])[1].sum(axis=1))
        return totals


def byte_parts(word: str) -> list[bytes]:
    """The UTF-8 bytes of a word's letters, in parts of whole characters and at most ``MAX_BYTES``."""
    parts = []
    for code in (run.encode() for run in _LETTERS.findall(word)):
        start = 0
        while start < len(code):
            end = min(start + MAX_BYTES, len(code))
            while end < len(code) and code[end] & 0xC0 == 0x80:
                end -= 1
            parts.append(code[start:end])
            start = end
    return parts


def train(
    sentences: list[str], labels: list[str], size: int = 16, steps: int = 500, batch: int = 384, seed: int = 7
) -> LanguageModel:
    """Fit the network by backpropagation through time with Adam.

    Each step takes ``batch`` words of one length; lengths come up as often as
    words have them, languages equally often. The seed fixes the result.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = LanguageModel(
        languages,
        Reader(size, random),
        Reader(size, random),
        random.normal(0, 0.1, (2 * size, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    words: dict[int, dict[int, list[bytes]]] = {}
    for sentence, label in zip(sentences, labels, strict=True):
        for part in byte_parts(sentence.lower()):
            words.setdefault(len(part), {}).setdefault(languages.index(label), []).append(part)
    if not words:
        return model
    lengths = sorted(words)
    share = np.array([sum(map(len, words[n].values())) * n**0.5 for n in lengths])
    readers = [model.forward.inputs, model.forward.states, model.backward.inputs, model.backward.states]
    weights = [*readers, model.weights, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        of = words[lengths[random.choice(len(lengths), p=share / share.sum())]]
        truth = random.choice(list(of), batch)
        codes = np.frombuffer(b"".join(of[k][random.integers(len(of[k]))] for k in truth), np.uint8).reshape(batch, -1)
        kept: tuple[list, list] = ([], [])
        states, error = model.label(codes, kept)
        error[np.arange(batch), :, truth] -= 1
        error /= codes.size
        flat = error.reshape(-1, len(languages))
        back = error @ model.weights.T
        gradients = [
            *model.forward.back(codes, kept[0], back[:, :, :size]),
            *model.backward.back(codes[:, ::-1], kept[1], back[:, ::-1, size:]),
            states.reshape(-1, 2 * size).T @ flat,
            flat.sum(axis=0),
        ]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, per_language: int = 400, sentences: int = 3000) -> LanguageModel:
    """Train on ``labelled`` (``doc_id``, ``text``, ``lang``), at most ``sentences`` of each language."""
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sentences(labelled, labels, per_language, sentences)
    return train(list(sample["sentence"]), list(sample["label"]))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from each whole ``text`` alone.

    A text that is missing or has no letter gets ``und`` and score 0. Equal
    probabilities go to the first language in alphabetical order. Other columns
    stay; columns that already have one of the new names are replaced.
    """
    added = [StructField("lang_pred", StringType(), False), StructField("score", DoubleType(), False)]
    docs = docs.drop(*(f.name for f in added))
    key = model.weights.tobytes()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(key, lambda: WordRows(model.word_totals))
        for batch in by_size(batches, "text"):
            words = [(text or "").lower().split() for text in batch["text"].to_pylist()]
            found, scores = [], []
            for rows in table.of(words):
                total = rows.sum(axis=0, dtype=np.float64)
                known = len(total) and total.sum() > 0
                best = int(total.argmax()) if known else 0
                found.append(model.languages[best] if known else UNKNOWN)
                scores.append(float(total[best] / total.sum()) if known else 0.0)
            new = [pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added]))


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of the labelled ones.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``lang_pred``, ``score``.
    """
    docs = read_table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(~held_out(4, 2)))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
