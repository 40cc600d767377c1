"""Fingerprints of documents that can be added to and taken from.

A fingerprint is a sum of wide vectors, one hashed from each paragraph (line)
of a text, modulo powers of two. Sums don't depend on order, so equal sets of
paragraphs have equal fingerprints, and a paragraph is inserted or deleted by
adding or subtracting its vector, without the rest of the text.

A vector has two parts. The ``EXACT`` lanes hold 32-bit hashes of the whole
paragraph, and tell texts apart. The ``ALIKE`` lanes count the paragraph's runs
of eight bytes, each up or down in one lane; a shorter paragraph is one run. The
distance of two such sums estimates how many runs the texts don't share, and so
how alike they are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_size
from tessera.sources.tables import read_table

EXACT, ALIKE = 32, 128
RUN = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LANES = np.arange(1, EXACT + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


class Fingerprint:
    """Sums of paragraph vectors, modulo 2^32."""

    __slots__ = ("alike", "exact")

    def __init__(self, exact: np.ndarray, alike: np.ndarray):
        self.exact, self.alike = exact, alike

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """The sum over the paragraphs of ``text``."""
        raw = text.encode("utf-8", "surrogatepass")
        seeds = np.array([xxhash.xxh3_64_intdigest(line) for line in raw.split(b"\n")], np.uint64)
        hashed = (seeds[:, None] ^ _LANES) * _ODD
        hashed = (hashed ^ (hashed >> np.uint64(32))) * _ODD
        exact = (hashed >> np.uint64(32)).sum(axis=0).astype(np.uint32)
        # 128 lanes, each up or down.
        code = np.frombuffer(raw, np.uint8)
        breaks = np.concatenate([[-1], np.flatnonzero(code == 10), [len(raw)]])
        sizes = np.diff(breaks) - 1
        counts = np.bincount((seeds[(sizes > 0) & (sizes < RUN)] >> np.uint64(56)).astype(np.int64), minlength=2 * ALIKE)
        if len(raw) >= RUN:
            runs = np.ndarray((len(raw) - RUN + 1,), "<u8", raw, strides=(1,)) * _ODD
            lanes = (runs >> np.uint64(56)).astype(np.int64)
            across = (breaks[1:-1, None] - np.arange(RUN)).ravel()  # runs that touch two paragraphs
            lanes[across[(across >= 0) & (across < len(lanes))]] = 2 * ALIKE
            counts = counts + np.bincount(lanes, minlength=2 * ALIKE + 1)[: 2 * ALIKE]
        return cls(exact, (counts[:ALIKE] - counts[ALIKE:]).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.alike + other.alike)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.alike - other.alike)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and str(self) == str(other)

    __hash__ = None

    def __str__(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.alike.tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        """The fingerprint that ``str`` wrote."""
        raw = base64.b64decode(text)
        return cls(np.frombuffer(raw, np.uint32, EXACT), np.frombuffer(raw, np.uint32, ALIKE, 4 * EXACT))

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of byte runs that two texts have in common, 1 for equal fingerprints."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        apart, *own = (
            float(np.square(v.view(np.int32).astype(np.float64)).sum())
            for v in (self.alike - other.alike, self.alike, other.alike)
        )
        return max(0.0, 1 - apart / sum(own)) if sum(own) else 0.0


def replace_tail(text: str, known: Fingerprint, keep: int, tail: str) -> tuple[str, Fingerprint]:
    """``text`` with all after ``keep`` characters replaced by ``tail``, and its fingerprint.

    Takes the changed paragraphs out of the ``known`` fingerprint and puts the new ones in.
    """
    start = text.rfind("\n", 0, keep) + 1
    changed = text[start:keep] + tail
    return text[:start] + changed, known - Fingerprint.of(text[start:]) + Fingerprint.of(changed)


def in_runs(docs: DataFrame, order: str, parts: int) -> DataFrame:
    """Rows in ascending ``order``, cut into ``parts`` runs that each end with the next run's first row.

    So a task sees every row's successor with one shuffle. Adds ``run`` and
    ``borrowed`` (of the next run; the last run borrows the very first row). Only
    the runs' first keys pass through the driver. Missing keys come first, in the
    order in which they are read.
    """
    docs = docs.withColumn("_place", F.coalesce(order, F.monotonically_increasing_id() + F.lit(-(2**63))))
    key = F.col("_place")
    shares = [k / parts for k in range(1, parts)]
    cuts = docs.agg(F.min(key), F.percentile_approx(key, shares or [0.5], F.lit(20 * parts))).first()
    starts = np.unique(np.array([cuts[0] or 0, *(cuts[1] or [])], np.int64))

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        own = np.maximum(np.searchsorted(starts, values, "right") - 1, 0)
        lent = starts[own] == values
        return pd.Series([[k, -1 - (k - 1) % len(starts)] if f else [k] for k, f in zip(own, lent, strict=True)])

    placed = docs.withColumn("run", F.explode(places(key))).withColumn("borrowed", F.col("run") < 0)
    placed = placed.withColumn("run", F.when(F.col("borrowed"), -1 - F.col("run")).otherwise(F.col("run")))
    return placed.repartitionById(len(starts), "run").sortWithinPartitions("run", "borrowed", "_place")


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of documents and of an edit of each, from ``doc_id`` and ``text``.

    The edit replaces the last quarter of a text (its length in characters
    divided by 4, rounded down) by as many first characters of the next document
    by ``doc_id``, or by all if it has fewer; the first follows the last. A
    missing text counts as empty; of rows with the same id any may come first.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the text's fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).
    """
    names = "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next".split()
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row, until its successor is there
        for batch in by_size(batches, "text"):
            out = []
            columns = (batch[c].to_pylist() for c in ("run", "borrowed", "doc_id", "text"))
            for run, borrowed, doc_id, text in zip(*columns, strict=True):
                if borrowed and (waiting is None or waiting[0] != run):
                    continue
                text = text or ""
                known = Fingerprint.of(text)
                if waiting is not None and waiting[0] == run:
                    _, before, changed, own = waiting
                    size = len(changed)
                    edited, new = replace_tail(changed, own, size - size // 4, text[: size // 4])
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((before, size, digest, str(own), str(new), own.likeness(new), own.likeness(known)))
                waiting = None if borrowed else (run, doc_id, text, known)
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return in_runs(docs.select("doc_id", "text"), "doc_id", parts).mapInArrow(
        edit,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of one edit of each; see :func:`fingerprint_edits`."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprint_edits(read_table(spark, base_dir, "documents"), parts)
