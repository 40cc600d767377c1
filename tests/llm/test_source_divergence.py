"""Distances between sources, against SQL and against all cells of a matrix."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest

from tessera.llm import source_divergence as D
from tests.helpers import compare, duck_views, write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    same, why = compare(D.documents_source_divergence(spark, base), duck_views(base), D.SOURCE_DIVERGENCE_SQL)
    assert same, why


def test_many_sources_ties_and_odd_rows_equal_sql(spark, scratch, monkeypatch):
    monkeypatch.setattr(D, "TERMS_PER_TILE", 40)
    monkeypatch.setattr(D, "HELD_BYTES", 20_000)
    rnd = random.Random(9)
    words = [f"w{chr(97 + i % 26)}{'É' * (i // 26)}" for i in range(90)]
    rows = [(" ".join(rnd.choices(words, k=rnd.randint(1, 40))), "en", f"s{rnd.randrange(150)}") for _ in range(1500)]
    rows += [("Ab1aB-ab\x00Äb", "en", "s1")] * 31 + [(None, "en", None), (None, None, None), ("", "fr", "a"), ("few words", "fr", "b")]
    rows += [("same same", "de", "a")] * 30
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    con = duckdb.connect()
    write_tables(spark, scratch, {"documents": docs})
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{scratch}/documents.parquet/*.parquet'")
    same, why = compare(D.source_divergence(docs), con, D.SOURCE_DIVERGENCE_SQL)
    assert same, why
    assert D.source_divergence(docs.limit(0)).count() == 0


def test_the_walked_tree_gives_the_sums_over_all_cells():
    rnd = np.random.default_rng(4)
    for height, width, filled in ((1, 1, 1), (5, 300, 40), (150, 700, 900), (200, 90, 0), (130, 130, 9000)):
        values = np.repeat(rnd.integers(1, 9, height)[:, None], width, axis=1)
        empty = values[:, 0].copy()
        cells = rnd.choice(height * width, min(filled, height * width), replace=False)
        values.ravel()[cells] = rnd.integers(9, 99, len(cells))
        tree = D.quadtree(cells // width, cells % width, values.ravel()[cells], empty, width)
        wanted = np.abs(values[:, None] - values[None]).sum(axis=2)
        assert (D.pair_distances(tree, empty, width) == wanted).all()


def test_frequencies_are_exact_for_large_counts():
    counts = [0, 1, 10**15 - 7, 123_456_789_012_345]
    total = 10**15 + 5
    assert D.frequency(np.array(counts), total, 1234).tolist() == [
        1 + D.ONE * (n + D.SMOOTHING) // (total + D.SMOOTHING * 1234) for n in counts
    ]
