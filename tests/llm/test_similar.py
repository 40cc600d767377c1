"""Fingerprints, near duplicates and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import fingerprints as FP
from tessera.llm import near_duplicates as N
from tessera.llm import nearest_vectors as V


def test_fingerprints_add_up_in_any_order():
    a, b = "first paragraph\nsecond one", "third"
    whole = FP.Fingerprint.of(f"{a}\n{b}")
    assert whole == FP.Fingerprint.of(a) + FP.Fingerprint.of(b) == FP.Fingerprint.of("second one\nthird\nfirst paragraph")
    assert whole - FP.Fingerprint.of(b) == FP.Fingerprint.of(a) and whole != FP.Fingerprint.of(a)
    assert FP.Fingerprint.parse(str(whole)) == whole
    assert FP.Fingerprint.of("").likeness(FP.Fingerprint.of("")) == 1.0


def test_edits_take_the_next_document_across_runs(spark):
    rnd = random.Random(5)
    texts = {i * 7 % 101: "".join(rnd.choices("abcdé \n🙂", k=rnd.randint(0, 200))) for i in range(101)}
    texts[5], texts[6] = None, ""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for parts in (1, 6):
        found = {r.doc_id: r for r in FP.fingerprint_edits(docs, parts).collect()}
        assert len(found) == len(texts)
        order = sorted(texts)
        for i, doc in enumerate(order):
            text, after = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
            edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
            row = found[doc]
            assert row.n_chars == len(text)
            assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert row.fingerprint == str(FP.Fingerprint.of(text))
            assert row.edited_fingerprint == str(FP.Fingerprint.of(edited))
            assert 0 <= row.near_next <= 1
    one = FP.fingerprint_edits(docs.where("doc_id = 9"), 4).collect()
    assert len(one) == 1 and FP.fingerprint_edits(docs.limit(0), 4).count() == 0


def test_likeness_is_near_the_share_of_common_runs():
    def runs(text: str) -> Counter:
        lines = [line.encode() for line in text.split("\n") if line]
        return Counter(line[k : k + 8] for line in lines for k in range(max(1, len(line) - 7)))

    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(4000)]
    long, short = " ".join(words), "\n".join(words)
    for text in (long, short, "x" * 80_000, "x" * 80_000 + long, "語" * 3 + "\n" + short):
        for part in (0, 4, 2):
            kept = text[: len(text) - len(text) // part] if part else text
            edited = kept + "".join(rnd.choices("ijkl\n" if text is short else "ijkl", k=len(text) - len(kept)))
            a, b = runs(text), runs(edited)
            apart = sum((a[r] - b[r]) ** 2 for r in a | b)
            wanted = 1 - apart / (sum(n * n for n in a.values()) + sum(n * n for n in b.values()))
            assert abs(FP.Fingerprint.of(text).likeness(FP.Fingerprint.of(edited)) - wanted) < 0.15


def jaccard(a: str, b: str) -> float:
    bags = []
    for text in (a, b):
        words, bag = text.split(), {}
        size = min(5, len(words))
        for i in range(len(words) - size + 1):
            key = tuple(words[i : i + size])
            bag[key] = bag.get(key, 0) + 1
        bags.append(bag)
    keys = {*bags[0], *bags[1]}
    both = [[bag.get(k, 0) for bag in bags] for k in keys]
    return sum(map(min, both)) / max(1, sum(map(max, both)))


def test_classes_are_the_connected_similar_texts(spark):
    rnd = random.Random(8)
    texts = []
    for family in range(12):  # made-up families of edited copies
        base = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([6, 60, 200]))]
        for _ in range(rnd.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rnd.randrange(max(1, len(base) // 60) + 1)):
                copy[rnd.randrange(len(copy))] = f"v{rnd.randrange(5000)}"
            texts += [" ".join(copy)] * rnd.choice([1, 1, 2])
    texts += ["", "", None, None, "short text", "short  text", "again and again " * 3000]
    rnd.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()}
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a is not None and texts[j] is not None and (a == texts[j] or jaccard(a, texts[j]) >= 0.8):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [found[i] for i in range(len(texts))] == root
    assert N.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_text_of_each_class_stays_whatever_its_id(spark):
    rnd = random.Random(2)
    a, b, c = (" ".join(f"w{rnd.randrange(10**6)}" for _ in range(80)) for _ in range(3))
    rows = [(3, a), (5, a), (5, b), (None, c), (None, c + " more"), (None, b), (7, None), (7, None), (8, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, "x", [n]) for n, (i, t) in enumerate(rows)], "doc_id long, text string, _key string, n array<int>")
    out = N.without_near_duplicates(docs)
    assert out.columns == docs.columns and N.without_near_duplicates(docs.limit(0)).count() == 0
    found = [(r.doc_id, r.text) for r in out.collect()]
    last = [t for i, t in found if i is None]
    assert len(last) == 1 and last[0] in (c, c + " more")  # either may stay
    assert sorted((x for x in found if x[0]), key=str) == sorted([(3, a), (5, b), (7, None), (7, None), (8, "")], key=str)


def test_close_pairs_within_a_template_are_found(spark):
    rnd = random.Random(4)

    def words(n: int) -> list[str]:
        return [f"w{rnd.randrange(10**9)}" for _ in range(n)]

    form, texts = words(170), []
    for _ in range(150):  # made-up forms, 0.73 alike, in pairs that are 0.82 alike
        start = words(11)
        texts += [" ".join(form + start + words(19)) for _ in range(2)]
    assert jaccard(texts[0], texts[2]) < 0.75 and 0.82 < jaccard(texts[0], texts[1]) < 0.83
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_signatures_agree_as_often_as_weights_overlap():
    rnd = np.random.default_rng(2)
    agree = []
    for k in range(60):
        elements = rnd.integers(1, 2**63, 50, np.uint64)
        a = rnd.uniform(0.2, 3, 50)
        b = a * rnd.uniform(0.5, 1, 50)
        same = (N.signature(elements, a) == N.signature(elements, b)).mean()
        agree.append(same - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree)) < 0.02


def test_a_long_chain_is_one_component(spark):
    pairs = [(bytes([i]), bytes([i + 1])) for i in range(40)] + [(b"\xf1", b"\xf0")]
    roots = N.connected(spark.createDataFrame(pairs, "a binary, b binary")).collect()
    found = {bytes(r.text): bytes(r.root) for r in roots}
    assert found == {bytes([i]): b"\x00" for i in range(1, 41)} | {b"\xf1": b"\xf0"}


def test_nearest_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(900, 12)).round(2)
    vectors[300:600] = vectors[300]  # one vector that a third of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>").repartition(5)
    found = {}
    for r in V.nearest(table, F.col("vec_id") % 50 == 0, k=15).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 50))
    for query, got in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:15]
        assert got == [(i, scores[i]) for i in best]
    few = V.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and V.nearest(table.limit(0), F.lit(True)).count() == 0
