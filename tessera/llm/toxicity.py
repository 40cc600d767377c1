"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike in this kernel when they share runs of ``ORDER`` letters
in the same order, gaps allowed: each shared run counts less the wider it is
spread in either word. So ``idi-ot`` and ``idxiot`` stay close to ``idiot``.

The kernel's space is spanned by landmark words (Nyström's method), in which a
linear machine is trained on labelled sentences. Labels tell only that some
sentence of a document is toxic, not which: each toxic document gives the word
that the machine so far finds most toxic, clean documents give all of theirs,
the hardest first, and training is repeated with these.

The trained machine is a weighted sum of kernels with the landmarks, and so a
weighted sum over a word's letter runs: one table of weights scores any word
without comparing it with the landmarks. A document's score is a logistic
function of its most toxic words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tessera.llm.batches import by_size
from tessera.llm.samples import labelled_sentences
from tessera.llm.word_rows import WordRows, kept
from tessera.sources.tables import read_table

ORDER = 3
# A run of letters may span this many, and counts DECAY for each.
SPAN = 6
DECAY = 0.6
# Letters are told apart by 6 bits: a to z exactly, others by their code point.
_BITS = 6
_RUNS = 1 << (_BITS * ORDER)
# Letters of a word that are compared at once; longer words are read in overlapping parts.
WIDEST = 24
THRESHOLD = 0.7

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPELT_OUT = re.compile(r"(?<!\S)(?:[^\W\d_]\W? ){2,}[^\W\d_](?!\w)")
_STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def text_words(text: str | None) -> list[str]:
    """The lower-case words of a text; letters spelt out one by one form a word."""
    text = (text or "").lower()
    if _SPELT_OUT.search(text):
        text = _SPELT_OUT.sub(lambda m: m[0].replace(" ", ""), text)
    return text.split()


def _parts(word: str) -> list[str]:
    """A word's letters, in parts that share the letters a run can span."""
    letters = _NOT_LETTERS.sub("", word)
    return [letters[k : k + WIDEST] for k in range(0, max(1, len(letters) - SPAN + 1), WIDEST - SPAN + 1)]


def _letter_codes(parts: list[str]) -> np.ndarray:
    """Codes of words of one length."""
    points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).reshape(len(parts), -1)
    return np.where((points >= 97) & (points < 123), points - 96, 27 + points % 37).astype(np.int64)


def _letter_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter runs of words of one length, as numbers below ``_RUNS``, and their weights.

    The weights' squares sum to 1, so that long and short words compare.
    """
    length, runs, weights = codes.shape[1], [], []
    for a, b in _STEPS:
        if length > b:
            runs.append((codes[:, : length - b] << 2 * _BITS) | (codes[:, a : length - b + a] << _BITS) | codes[:, b:])
            weights.append(np.full(length - b, DECAY ** (b + 1), np.float32))
    if not runs:
        return np.zeros((len(codes), 0), np.int64), np.zeros(0, np.float32)
    weight = np.concatenate(weights)
    return np.concatenate(runs, axis=1), weight / np.linalg.norm(weight)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the parts of words with enough letters: their words' numbers, runs and weights."""
    groups: dict[int, tuple[list[str], list[int]]] = {}
    for i, word in enumerate(words):
        for part in _parts(word):
            if len(part) >= ORDER:
                parts, owners = groups.setdefault(len(part), ([], []))
                parts.append(part)
                owners.append(i)
    for parts, owners in groups.values():
        for k in range(0, len(parts), 4096):
            yield np.array(owners[k : k + 4096]), *_letter_runs(_letter_codes(parts[k : k + 4096]))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Subsequence kernel of each word with each landmark; a word's closest part counts."""
    spread = np.zeros((len(landmarks), _RUNS), np.float32)
    for owners, runs, weights in _by_length(landmarks):
        np.add.at(spread, (owners[:, None], runs), weights)
    out = np.zeros((len(words), len(landmarks)))
    for owners, runs, weights in _by_length(words):
        for j, row in enumerate(spread):
            np.maximum.at(out[:, j], owners, row[runs] @ weights)
    return out


@dataclass
class ToxicityModel:
    """``runs``: the weight of each letter run; ``shift``: a word's threshold; ``scale``: of the logistic."""

    runs: np.ndarray
    shift: float
    scale: np.ndarray

    def word_margins(self, words: list[str]) -> np.ndarray:
        """Each word's side of the separating plane: above 0 is toxic, its worst part counts."""
        out = np.full(len(words), self.shift, np.float32)
        for owners, runs, weights in _by_length(words):
            np.maximum.at(out, owners, self.runs[runs] @ weights + np.float32(self.shift))
        return out

    def document_score(self, margins: np.ndarray) -> float:
        """Score of a text from the margins of its words."""
        return float(1 / (1 + np.exp(-np.clip(_worst(margins) @ self.scale[:-1] + self.scale[-1], -30, 30))))


def _worst(margins: np.ndarray) -> np.ndarray:
    """The largest margin and the mean of the two largest, within the range that counts."""
    top = np.sort(np.concatenate([[-1.5, -1.5], np.partition(margins, -2)[-2:] if len(margins) > 2 else margins]))[-2:]
    top = np.clip(top, -1.5, 1.5)
    return np.array([top[1], top.mean()])


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, logistic: bool) -> np.ndarray:
    """Weights and bias of a squared-hinge machine, or of a logistic regression; ``y`` is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        margin = y * (x @ w)
        if logistic:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, curve = -y * p * weight, p * (1 - p) * weight
        else:
            inside = margin < 1
            slope, curve = -y * (1 - margin) * inside * weight, inside * weight
        step = np.linalg.solve((x.T * curve) @ x + np.diag(penalty), x.T @ slope + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _without_copies(documents: Iterable[tuple[int, list[str], list[str]]]) -> list[tuple[int, list[str], list[str]]]:
    """Documents but for likely copies, whose words would all look like signs of their label."""
    seen, kept = set(), []
    for label, own, words in documents:
        rare = [w.encode() for w in own if len(w) > 8]
        keys = {(k, min(zlib.crc32(w, k) for w in rare)) for k in range(3)} if rare else {tuple(own)}
        if len(keys & seen) < 2 and not (len(keys) == 1 and keys <= seen):
            kept.append((label, own, words))
        seen |= keys
    return kept


def train(sample: pd.DataFrame, landmarks: int = 96, rounds: int = 4, seed: int = 11) -> ToxicityModel:
    """Fit the machine on ``sample`` (``doc_id``, ``label`` 0 or 1, ``sentence``).

    Without sentences of both labels, every text scores 0.
    """
    random = np.random.default_rng(seed)
    documents = _without_copies(
        (label, sorted(set(words := [w for s in rows for w in text_words(s)])), words)
        for (_, label), rows in sample.groupby(["doc_id", "label"])["sentence"]
    )
    truth = np.array([d[0] for d in documents])
    if len(set(truth)) < 2:
        return ToxicityModel(np.zeros(_RUNS, np.float32), -1.0, np.array([0.0, 0.0, -30.0]))
    words = sorted({w for d in documents for w in d[1]})
    number = {w: i for i, w in enumerate(words)}
    sets = [np.array([number[w] for w in d[1]], np.int64) for d in documents]
    in_toxic, in_clean = np.zeros(len(words)), np.zeros(len(words))
    for label, own in zip(truth, sets, strict=True):
        (in_toxic if label else in_clean)[own] += 1
    # To begin with, a word counts as toxic as the labels of its documents suggest.
    margins = np.log((in_toxic + 0.1) / truth.sum()) - np.log((in_clean + 0.5) / (1 - truth).sum())
    clean = np.flatnonzero(in_clean > 0)
    # Words of many toxic documents and of no clean one count beside the witnesses.
    marked = np.flatnonzero((in_clean == 0) & (in_toxic >= max(3, 0.03 * truth.sum())))
    model = None
    for _ in range(rounds):
        witness = np.array([own[margins[own].argmax()] for t, own in zip(truth, sets, strict=True) if t and len(own)])
        toxic, times = np.unique(np.concatenate([witness, np.repeat(marked, in_toxic[marked].astype(np.int64) // 3)]), return_counts=True)
        hard = clean[np.argsort(-margins[clean], kind="stable")[:1500]]
        harmless = np.union1d(hard, random.choice(clean, min(len(clean), 3000), replace=False))
        common = toxic[np.argsort(-times, kind="stable")[: landmarks // 2]]
        other = random.choice(np.setdiff1d(harmless, common), min(landmarks - len(common), len(harmless) // 2), False)
        chosen = [words[i] for i in [*common, *other]]
        # Nyström: coordinates in the space that the landmarks span.
        values, vectors = np.linalg.eigh(kernel(chosen, chosen))
        kept = values > 1e-4 * values.max()
        basis = vectors[:, kept] / np.sqrt(values[kept])
        rows = np.concatenate([toxic, harmless])
        x = kernel([words[i] for i in rows], chosen) @ basis
        y = np.repeat([1.0, -1.0], [len(toxic), len(harmless)])
        weight = np.concatenate([times / times.sum(), np.full(len(harmless), 1 / len(harmless))]) * len(rows)
        plane = _newton(x, y, weight, 0.5, logistic=False)
        runs = np.zeros(_RUNS, np.float32)
        for owners, own, weights in _by_length(chosen):
            np.add.at(runs, own, (basis @ plane[:-1]).astype(np.float32)[owners][:, None] * weights)
        model = ToxicityModel(runs, float(plane[-1]), np.zeros(3))
        margins = model.word_margins(words)
    table = dict(zip(words, margins, strict=True))
    worst = np.array([_worst(np.array([table[w] for w in d[2]], np.float32)) for d in documents])
    model.scale = _newton(worst, np.where(truth == 1, 1.0, -1.0), np.ones(len(truth)), 0.1, logistic=True)
    return model


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 1500, sentences: int = 30_000
) -> ToxicityModel:
    """Train on documents that ``labels`` (``doc_id``, ``toxic``) marks, at most ``sentences`` of each label.

    A document that is marked both ways is left out.
    """
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.min("toxic").alias("label"), F.max("toxic").alias("most"))
    return train(labelled_sentences(docs, marks.where("label = most"), per_label, sentences))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Only the whole ``text`` counts; a missing one scores like an empty one.
    Other columns stay; columns that already have one of the new names are replaced.
    """
    added = [StructField("score", DoubleType(), False), StructField("predicted", IntegerType(), False)]
    docs = docs.drop(*(f.name for f in added))
    key = model.scale.tobytes()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(key, lambda: WordRows(model.word_margins))
        for batch in by_size(batches, "text"):
            words = map(text_words, batch["text"].to_pylist())
            found = np.array([model.document_score(margins) for margins in table.of(words)])
            new = [pa.array(found, pa.float64()), pa.array((found >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))


def held_out() -> F.Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, by a machine trained on two thirds of the labelled ones.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``score``, ``predicted``.
    """
    docs = read_table(spark, base_dir, "documents")
    model = fit_toxicity_model(docs.where(~held_out()), read_table(spark, base_dir, "labels").where(~held_out()))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
