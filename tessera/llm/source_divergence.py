"""How far the sources of a language are apart in the words they use.

The counts of a language's terms in its sources form a matrix, most of which is
zero. It is cut into tiles of some thousand terms. In each tile a quadtree
halves rows and columns until a quadrant is all zero or small. To sum up the
distances of all pairs of sources, the tree is walked for two blocks of rows
at a time: where both have a zero quadrant, all terms in it have the same
distance, which is worked out once and multiplied; only quadrants with counts
are compared cell by cell.

Frequencies are smoothed, and are whole numbers (shares of ``ONE``), so sums
are exact and don't depend on their order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import by_size
from tessera.session import saved
from tessera.sources.tables import read_table

ONE = 1_000_000_000
SMOOTHING = 5
# Terms in fewer documents of a language are left out.
LEAST_DOCUMENTS = 30
TERMS_PER_TILE = 4096
# Quadrants of at most this many rows and columns are compared cell by cell.
LEAF = 64
# A task passes its counts on when their terms take about this many bytes.
HELD_BYTES = 64_000_000

# Keeps letters (a to z in lower case) and all bytes of other characters.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the ``docs`` with it, from ``lang``, ``source`` and ``text``.

    A term is a run of characters that are no ASCII characters, but for letters;
    A to Z count as a to z. A missing value counts as an empty text. Each group
    also has a row for the empty term, with a count of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], dict[bytes, list[int]]] = {}
        size = 0
        for batch in by_size(batches, "text"):
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = held.setdefault((lang, source), {b"": [0, 0]})
                for term, times in Counter(text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()).items():
                    known = terms.get(term)
                    if known is None:
                        terms[term] = [times, 1]
                        size += 150 + len(term)
                    else:
                        known[0] += times
                        known[1] += 1
                if size > HELD_BYTES:
                    yield from _count_rows(held)
                    held, size = {}, 0
        yield from _count_rows(held)

    kinds = "lang string, source string, term string, count long, docs long"
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(count, kinds)
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _count_rows(held: dict[tuple[str, str], dict[bytes, list[int]]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in held.items():
        counts = np.array(list(terms.values()), np.int64)
        columns = [pa.array([v] * len(terms), pa.string()) for v in (lang, source)]
        columns += [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])


def frequency(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """Smoothed shares of ``counts`` in ``total``, in parts of ``ONE``, from 1 on.

    1 + floor(ONE * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long
    division in steps of a thousand, so that no step leaves 64 bits.
    """
    whole = np.asarray(total, np.int64) + SMOOTHING * terms
    rest, share = np.asarray(counts, np.int64) + SMOOTHING, 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digit
    return 1 + share


@dataclass
class Quadrant:
    """Rows from ``row`` and columns from ``column`` on, ``size`` of each; ``cells`` of a small one, or ``parts``."""

    row: int
    column: int
    size: int
    cells: np.ndarray | None = None
    parts: list[list[Quadrant | None]] | None = None


def quadtree(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, width: int) -> Quadrant | None:
    """The tree over the given cells of a matrix; a quadrant without any is ``None``.

    All other cells of a row have its ``empty`` value. ``width`` counts the columns.
    """

    def build(own: np.ndarray, row: int, column: int, size: int) -> Quadrant | None:
        if not len(own):
            return None
        if size <= LEAF:
            high = empty[row : row + size]
            cells = np.repeat(high[:, None], min(size, width - column), axis=1)
            cells[rows[own] - row, columns[own] - column] = values[own]
            return Quadrant(row, column, size, cells=cells)
        half = size // 2
        low, left = rows[own] < row + half, columns[own] < column + half
        parts = [
            [build(own[below & beside], r, c, half) for c, beside in ((column, left), (column + half, ~left))]
            for r, below in ((row, low), (row + half, ~low))
        ]
        return Quadrant(row, column, size, parts=parts)

    size = LEAF
    while size < max(width, len(empty)):
        size *= 2
    return build(np.arange(len(rows)), 0, 0, size)


def pair_distances(tree: Quadrant | None, empty: np.ndarray, width: int) -> np.ndarray:
    """For each pair of rows, the sum over all columns of the distance of their values."""
    total = np.zeros((len(empty), len(empty)), np.int64)

    def walk(a: Quadrant | None, b: Quadrant | None, row_a: int, row_b: int, column: int, size: int) -> None:
        if column >= width or row_b < row_a or row_b >= len(empty):
            return  # nothing there, or seen from the other side
        own, other = slice(row_a, row_a + size), slice(row_b, row_b + size)
        columns = min(size, width - column)
        if a is None and b is None:
            total[own, other] += columns * np.abs(empty[own, None] - empty[other])
        elif size <= LEAF:
            x, y = (
                np.repeat(empty[rows, None], columns, axis=1) if q is None else q.cells
                for q, rows in ((a, own), (b, other))
            )
            for i, row in enumerate(x):
                total[row_a + i, other] += np.abs(y - row).sum(axis=1)
        else:
            half = size // 2
            for i in (0, 1):
                for j in (0, 1):
                    for k in (0, 1):
                        walk(
                            a and a.parts[i][k], b and b.parts[j][k],
                            row_a + i * half, row_b + j * half, column + k * half, half,
                        )

    size = tree.size if tree else LEAF
    while size < max(width, len(empty)):
        size *= 2
    walk(tree, tree, 0, 0, 0, size)
    return np.triu(total, 1) + np.triu(total, 1).T


def tile_divergence(tile: pd.DataFrame, top: int) -> pd.DataFrame:
    """The part that one tile's terms have in the distances of a language's sources, and their terms that stand out.

    ``tile`` has the counts of its terms (``source``, ``term``, ``count``) and,
    without a term, each source with the ``count`` of all its terms and ``terms``,
    their number in the language.
    """
    heads = tile[tile["term"].isna()].sort_values("source")
    cells = tile[tile["term"].notna()]
    sources, totals, terms = heads["source"].to_numpy(), heads["count"].to_numpy(np.int64), int(heads["terms"].max())
    lang = heads["lang"].iloc[0]
    if terms == 0:
        empty, tree, width = np.zeros(len(sources), np.int64), None, 0
        found = []
    else:
        rows = np.searchsorted(sources, cells["source"].to_numpy())
        names, columns = np.unique(cells["term"].to_numpy(), return_inverse=True)
        counts = cells["count"].to_numpy(np.int64)
        width = len(names)
        # Terms of many sources come first, so that zeros are together.
        spread = np.argsort(np.argsort(-np.bincount(columns, minlength=width), kind="stable"))
        overall = frequency(np.bincount(columns, counts, width).astype(np.int64), totals.sum(), terms)
        values, empty = frequency(counts, totals[rows], terms), frequency(np.zeros(len(totals)), totals, terms)
        tree = quadtree(rows, spread[columns], values, empty, width)
        over = values - overall[columns]
        # Code points sort like UTF-8 bytes, and names are in that order.
        order = np.lexsort((columns, -over, rows))
        order = order[over[order] > 0]
        nth = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        found = order[nth < top]
    distances = pair_distances(tree, empty, width)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    pairs = pd.DataFrame({"source": sources[a], "part": "pair", "item": sources[b], "value": distances[a, b]})
    if len(found):
        outstanding = {"source": sources[rows[found]], "part": "term", "item": names[columns[found]], "value": over[found]}
        pairs = pd.concat([pairs, pd.DataFrame(outstanding)], ignore_index=True)
    pairs.insert(0, "lang", lang)
    return pairs


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCUMENTS, top: int = 50) -> DataFrame:
    """How the sources of each language differ, from ``lang``, ``source`` and ``text`` of ``docs``.

    Terms in at least ``least_docs`` documents of a language count. Columns:
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the
    largest value first, equal ones in order of ``item``). In part ``pair``,
    ``item`` is each other source, and ``value`` sums the distances of all terms'
    frequencies. In part ``term``, ``item`` is one of up to ``top`` terms that the
    source uses more than the language does, and ``value`` tells how much more.

    Missing values count as empty texts, which are a language or source of their
    own. Languages without frequent terms have pairs with value 0.
    """
    counts = saved(count_terms(docs), "term-counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("groups")
    )
    terms = saved(terms.where(F.col("docs") >= least_docs).drop("docs"), "frequent-terms")
    tiles = max(1, -(-terms.count() // TERMS_PER_TILE))
    cells = terms.select("lang", "term", F.inline("groups"))
    # Each source with its size goes to every tile: a few rows beside the thousands of a tile.
    sizes = cells.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    sizes = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left")
    number = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    heads = sizes.join(number, "lang", "left").select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
        "source",
        F.lit(None).cast("string").alias("term"),
        F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("terms", F.lit(0)).alias("terms"),
    )
    tile = F.pmod(F.xxhash64("term"), F.lit(tiles)).cast("int").alias("tile")
    cells = cells.select("lang", tile, "source", "term", "count", F.lit(0).cast("long").alias("terms"))
    found = heads.union(cells).groupBy("lang", "tile").applyInPandas(
        lambda rows: tile_divergence(rows, top), "lang string, source string, part string, item string, value long"
    )
    # A term lies in one tile, a pair in all.
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def documents_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of the documents differ in each language; see :func:`source_divergence`."""
    return source_divergence(read_table(spark, base_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM found JOIN kept USING (lang, term) GROUP BY ALL
), cells AS (
    SELECT lang, source, term, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source)
        + 5 * count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p FROM cells
), overall AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 5)) // (sum(sum(n)) OVER (PARTITION BY lang)
        + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q FROM cells GROUP BY lang, term
), pairs AS (
    SELECT a.lang, a.source, b.source AS item FROM (SELECT DISTINCT lang, source FROM texts) a
    JOIN (SELECT DISTINCT lang, source FROM texts) b ON a.lang = b.lang AND a.source != b.source
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
), rows AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 50
"""
