"""Bounded samples of labelled sentences, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sentences(docs: DataFrame, labels: DataFrame, per_label: int, sentences_per_label: int) -> pd.DataFrame:
    """Sentences of some labelled documents, at most ``sentences_per_label`` of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. About ``per_label`` ids of each label are drawn by their hash, so
    a run over the same tables draws the same ones; only their texts are read
    further, the first sentences of all before the second ones, so that a long text
    does not fill the sample. Rows without an id, a label or a text are left out. The result has
    ``doc_id``, ``label`` and ``sentence``, in a fixed order.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    share = F.lit(False)
    for row in labels.groupBy("label").count().collect():
        below = int(1_000_000 * min(1.0, per_label / row["count"])) + 1
        share |= (F.col("label") == row["label"]) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < below)
    drawn = docs.select("doc_id", "text").join(F.broadcast(labels.where(share).distinct()), "doc_id")
    sentences = drawn.select(
        "doc_id", "label", F.posexplode(F.split("text", r"\n|(?<=[.!?])\s")).alias("pos", "sentence")
    ).where("trim(sentence) != ''")
    order = Window.partitionBy("label").orderBy("pos", F.xxhash64("doc_id"), "doc_id", "sentence")
    return (
        sentences.withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= sentences_per_label)
        .select("doc_id", "label", "sentence", "nth")
        .toPandas()
        .sort_values(["label", "nth"], ignore_index=True)
        .drop(columns="nth")
    )
