"""Stages of the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.piece_tokenizer import default_model
from tessera.sources.tables import read_table
from tests.helpers import write_tables


def test_mixed_domains_get_their_shares_of_the_tokens(spark, scratch):
    rnd = random.Random(3)
    # Made-up texts, each domain with words of its own; those of one language take far more tokens.
    letters = {"en": ["the", "and", "ing", "er"], "de": ["ß", "ü", "x", "q"]}
    sizes = {("en", 1): 600, ("en", 0): 800, ("de", 1): 400, ("de", 0): 200}
    vocabulary = {d: [f"{d[0]}{d[1]}x" + "".join(rnd.choices(letters[d[0]], k=6)) for _ in range(40)] for d in sizes}
    docs, labels = [], []
    for (lang, quality), size in sizes.items():
        for _ in range(size):
            labels.append((len(docs), quality))
            docs.append((len(docs) if len(docs) % 4 else None, " ".join(rnd.choices(vocabulary[lang, quality], k=50)), lang))
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    folder = write_tables(spark, scratch, {"labels": spark.createDataFrame(labels, "doc_id long, quality int")})
    count, tokens = sentencepiece.SentencePieceProcessor(model_proto=default_model()), Counter()
    for row in corpus_pipeline.mix_domains(spark, table, folder).collect():
        tokens[row.text.split("x")[0]] += len(count.encode(row.text))
    targets = {"en1": 0.475, "en0": 0.025, "de1": 0.475, "de0": 0.025}
    assert all(abs(tokens[d] / tokens.total() - share) < 0.015 for d, share in targets.items()), tokens


def test_mix_counts_long_texts_to_their_ends(spark, scratch):
    rnd = random.Random(8)
    # Made-up texts; after plain words, those of one language go on with words that take far more tokens.
    ends = {"en": ["the", "and", "with"], "de": ["ßqx", "üxq", "qüß"]}
    starts = {"en": ["of", "that", "this"], "de": ["der", "und", "die"]}
    docs = []
    for lang, size in {"en": 150, "de": 250}.items():
        for _ in range(size):
            docs.append((len(docs), " ".join(rnd.choices(starts[lang], k=1500) + rnd.choices(ends[lang], k=1500)), lang))
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    folder = write_tables(spark, scratch, {"labels": table.select("doc_id", F.lit(1).alias("quality"))})
    count, tokens = sentencepiece.SentencePieceProcessor(model_proto=default_model()), Counter()
    for row in corpus_pipeline.mix_domains(spark, table, folder).collect():
        tokens[row.lang] += len(count.encode(row.text))
    assert abs(tokens["en"] / tokens.total() - 0.5) < 0.04, tokens


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return folder, read_table(spark, folder, "documents")


def test_language_stage_drops_only_what_has_none(spark, tables):
    folder, docs = tables
    odd = spark.createDataFrame([(-1, None), (-2, "12 34"), (-3, "")], "doc_id long, text string")
    out = corpus_pipeline.identify_languages(spark, docs.unionByName(odd, allowMissingColumns=True), folder)
    assert out.columns == docs.columns and out.where("lang IS NULL").count() == 0
    assert out.where("doc_id < 0").count() == 0 and out.count() >= 0.97 * docs.count()


def test_toxic_documents_go_and_most_others_stay(spark, small_dir):
    folder, docs = small_dir, read_table(spark, small_dir, "documents")
    out = corpus_pipeline.drop_toxic(spark, docs, folder)
    marked = read_table(spark, folder, "labels").where("toxic = 1").select("doc_id").distinct()
    assert out.columns == docs.columns and out.count() >= 0.8 * docs.count()
    assert out.join(marked, "doc_id").count() <= 0.4 * docs.join(marked, "doc_id").count()


def test_tokens_come_out_of_the_whole_run(spark, tables, scratch):
    folder, docs = tables
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    row = out.agg(F.count("*").alias("n"), F.min(F.size("token_ids") - F.col("n_tokens")), F.max(F.size("token_ids") - F.col("n_tokens"))).first()
    assert row.n > 0 and tuple(row)[1:] == (0, 0)
    assert out.join(docs, "doc_id", "left_anti").count() == 0
    labels = read_table(spark, folder, "labels").limit(0)
    assert corpus_pipeline.run(spark, write_tables(spark, scratch, {"documents": docs.limit(0), "labels": labels})).count() == 0
