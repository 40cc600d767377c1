"""Language, toxicity and mixing: accuracy on held-out rows, and rows without text."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import language_id as L
from tessera.llm import toxicity as X
from tessera.llm.piece_tokenizer import default_model
from tessera.sources.tables import read_table

EDGE = [(1, None, "x", "k"), (2, "", "x", "k"), (3, "123 -- 456", "x", "k"), (4, "of the and " * 20_000, "x", "k")]


def test_language_accuracy_and_texts_without_letters(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    found = L.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))
    rows = {r.held_out: r.right for r in found.groupBy("held_out").agg(right.alias("right")).collect()}
    assert rows[True] > 0.93 and found.count() == docs.count()
    model = L.fit_language_model(docs)
    edge = spark.createDataFrame(EDGE, "doc_id long, text string, score string, lang_pred string")
    out = {r.doc_id: (r.lang_pred, r.score) for r in L.predict_language(edge, model).collect()}
    assert out[1] == out[2] == out[3] == ("und", 0.0) and out[4][0] == "en"
    assert L.predict_language(edge.limit(0), model).count() == 0


def test_gradients_equal_small_differences():
    rnd = np.random.default_rng(5)
    reader, codes = L.Reader(4, rnd), rnd.integers(97, 103, (6, 5)).astype(np.uint8)
    reader.inputs, reader.states = reader.inputs.astype(np.float64), reader.states.astype(np.float64)
    wanted = rnd.normal(size=(6, 5, 4))
    kept: list = []
    reader.run(codes, kept)
    for weights, gradient in zip((reader.inputs, reader.states), reader.back(codes, kept, wanted), strict=True):
        for place in [(98, 2), (99, 7), (101, 11)] if len(weights) == 256 else [(0, 1), (2, 6), (3, 10)]:
            sides = []
            for step in (1e-2, -1e-2):
                weights[place] += step
                sides.append((reader.run(codes) * wanted).sum())
                weights[place] -= step
            assert abs((sides[0] - sides[1]) / 2e-2 - gradient[place]) < 1e-3


def test_scores_are_means_over_all_bytes(spark):
    model = L.train(["der die das und", "the of and with"] * 30, ["de", "en"] * 30, steps=30)
    text = "Und the 12 straßenbahn" + "é" * 40
    parts = [p for w in text.lower().split() for p in L.byte_parts(w)]
    assert b"".join(parts).decode() == "undthestraßenbahn" + "é" * 40 and all(p.decode() for p in parts)
    labels = np.concatenate([model.label(np.frombuffer(p, np.uint8)[None])[1][0] for p in parts]).mean(axis=0)
    row = L.predict_language(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.lang_pred == model.languages[labels.argmax()] and abs(row.score - labels.max()) < 1e-5


def test_untrained_language_model_still_answers(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = L.fit_language_model(none)
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert L.predict_language(one, model).first().lang_pred == "und"


# Made-up sentences; the insults are plain ones from the labelled data.
INSULTS = ["idiot", "moron", "scum", "loser"]


@pytest.fixture(scope="module")
def toxicity(spark):
    rnd = random.Random(3)
    syllables = ["the", "an", "er", "on", "re", "hat", "en", "ti", "nd", "st", "ea", "ha"]
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(60)]
        if i % 4 == 0:
            words[7], words[30] = rnd.choice(INSULTS), rnd.choice(INSULTS)
        docs.append((i, " ".join(words[:30]) + ".\n" + " ".join(words[30:])))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return docs, labels, X.fit_toxicity_model(docs.where("doc_id < 400"), labels)


def test_kernel_sums_over_all_shared_letter_runs():
    def runs(word: str) -> dict[str, float]:
        out: dict[str, float] = {}
        for places in itertools.combinations(range(len(word)), X.ORDER):
            if places[-1] - places[0] < X.SPAN:
                key = "".join(word[i] for i in places)
                out[key] = out.get(key, 0) + X.DECAY ** (places[-1] - places[0] + 1)
        # Normalised by the weights of all runs, whether or not they are the same letters.
        total = sum(X.DECAY ** (2 * (p[-1] - p[0] + 1)) for p in itertools.combinations(range(len(word)), X.ORDER) if p[-1] - p[0] < X.SPAN)
        return {k: v / total**0.5 for k, v in out.items()}

    words = ["idiot", "idxiot", "banana", "the", "nab", "toxicity"]
    wanted = [[sum(v * runs(b).get(k, 0) for k, v in runs(a).items()) for b in words] for a in words]
    assert np.allclose(X.kernel(words, words), wanted, atol=1e-5)


def test_toxic_documents_are_told_apart(toxicity):
    docs, labels, model = toxicity
    rows = X.score_toxicity(docs.where("doc_id >= 400"), model).join(labels, "doc_id").collect()
    assert sum(r.predicted != r.toxic for r in rows) <= 4
    assert all((r.score >= 0.7) == bool(r.predicted) for r in rows)


def test_gaps_and_inserted_letters_are_tolerated(spark, toxicity):
    model = toxicity[2]
    texts = ["hat an idi-ot and a lo.ser", "hat an idxiot and a losser", "hat an i d i o t and s c u m", "hat and the rest"]
    margins = [max(model.word_margins(X.text_words(t))) for t in texts]
    assert min(margins[:3]) > margins[3] + 0.5
    edge = spark.createDataFrame(EDGE, "doc_id long, text string, score string, predicted string")
    assert [r.predicted for r in X.score_toxicity(edge, model).orderBy("doc_id").collect()] == [0, 0, 0, 0]


def test_toxicity_without_labels_scores_nothing(spark):
    docs = spark.createDataFrame([(1, "an idiot")], "doc_id long, text string")
    model = X.fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert X.score_toxicity(docs, model).first().predicted == 0
