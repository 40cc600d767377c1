"""From raw documents to token ids: a corpus prepared for training in five stages.

Each stage takes the documents that the one before kept, as
(session, documents, table folder), and returns documents with the same
columns; the last returns tokens. Missing texts, labels or languages don't stop
a stage; see the operators for what they do with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language_id, near_duplicates, piece_tokenizer, source_mixing, toxicity
from tessera.session import saved
from tessera.sources.tables import read_table

# Below this probability, a text is in none of the languages that the model knows.
LEAST_SURE = 0.3
# Tokens of the mix, in times of what there is: room for repeats of rare domains.
GROWTH = 1.25


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang``."""
    model = language_id.fit_language_model(docs.where(~language_id.held_out(4, 2)))
    found = language_id.predict_language(docs, model)
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SURE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    labels = read_table(spark, base_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit_toxicity_model(docs.where(~toxicity.held_out()), labels)
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw documents so that domains get their target shares of the tokens.

    A document appears as often as its rate says on average: those of rare domains
    are repeated, and of domains that have too much, some are left out.
    """
    labels = source_mixing.labelled_domains(docs, read_table(spark, base_dir, "labels"))
    model = source_mixing.fit_domains(docs, labels, source_mixing.token_counter())
    weights = source_mixing.balanced_weights(model.domains)
    _, rates = source_mixing.mixing_rates(docs.select("text"), model, weights, GROWTH)
    # With the text, so that documents without an id are drawn one by one too.
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    placed = source_mixing.domain_probabilities(docs, model).withColumn("_times", F.floor(rates + part).cast("int"))
    return placed.withColumn("_nth", F.explode(F.array_repeat(F.lit(1), F.col("_times")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``token_ids``."""
    tokens = piece_tokenizer.encode_documents(docs, piece_tokenizer.default_model())
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", identify_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
