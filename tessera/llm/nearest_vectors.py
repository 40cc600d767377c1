"""Nearest vectors of a set of queries, by a block matrix join.

Candidates and queries are packed into blocks. For each pair of a query block
and a candidate block, one product of the vectors rounded to 8 bits gives all
inner products at once, each with a bound on its rounding error. Only pairs
whose upper bound reaches the k-th best lower bound can be among the nearest;
these are computed again in double precision. Blocks are laid out as a grid, in
which each task compares some of the queries with some of the candidates. It
keeps the best of the blocks it sees, and heaps merge the tasks' lists. So the result is
exact, whatever the data.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import saved
from tessera.sources.tables import read_table

CANDIDATES_AT_ONCE, QUERIES_AT_ONCE = 4096, 512
# Queries whose best candidates one task looks for.
QUERIES_PER_TASK = 50_000


def usable(vector: str) -> Column:
    """Whether a vector is there, finite in every component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(vectors: DataFrame, rows: int, copies: int | None = None) -> DataFrame:
    """Rows of (``vec_id``, ``embedding``) in blocks of one vector length.

    Of equal vectors in a block, only the ``copies`` with the smallest ids stay.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            all_ids = batch["vec_id"].to_numpy()
            for size in np.unique(lengths):
                chosen = np.flatnonzero(lengths == size)
                chosen = chosen[np.argsort(all_ids[chosen], kind="stable")]
                values = batch["embedding"].take(pa.array(chosen)).flatten().to_numpy().reshape(-1, size)
                ids = all_ids[chosen]
                if copies:
                    keys = np.ascontiguousarray(values).view(f"V{values.itemsize * size}").ravel()
                    seen: dict[bytes, int] = {}
                    few = np.zeros(len(ids), bool)
                    for i, key in enumerate(keys.tolist()):
                        seen[key] = count = seen.get(key, 0) + 1
                        few[i] = count <= copies
                    ids, values = ids[few], values[few]
                for k in range(0, len(ids), rows):
                    columns = [[ids[k : k + rows].tobytes()], [values[k : k + rows].tobytes()], [int(size)]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2])],
                        ["ids", "vectors", "length"],
                    )

    floats = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return floats.mapInArrow(pack, "ids binary, vectors binary, length long")


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, the vectors' lengths and the lengths of what rounding lost."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors - codes * scale, axis=1)


def _tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minus the scores and the ids of each query's ``k`` nearest of one block, nearest first; infinite where there are fewer."""
    a, a_scale, a_size, a_lost = _rounded(queries)
    b, b_scale, b_size, b_lost = _rounded(vectors)
    # Sums of products of 8-bit numbers are exact in 32-bit floats up to 1,000 components.
    near = (a.astype(np.float32) @ b.astype(np.float32).T) * a_scale * b_scale.T
    # |qc - q'c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for the float product.
    bound = np.outer(a_lost, b_size) + np.outer(a_size + a_lost, b_lost) + 1e-5 * np.outer(a_size, b_size)
    near[query_ids[:, None] == ids] = -np.inf
    low = near - bound
    least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    row, column = np.nonzero((near + bound >= least[:, None]) & (near > -np.inf))
    scores = np.empty(len(row))
    for i in range(0, len(row), 100_000):
        part = slice(i, i + 100_000)
        scores[part] = (queries[row[part]] * vectors[column[part]]).sum(axis=1)
    order = np.lexsort((ids[column], -scores, row))
    row = row[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    best = nth < k
    away, found = np.full((len(queries), k), np.inf), np.zeros((len(queries), k), np.int64)
    away[row[best], nth[best]] = -scores[order][best]
    found[row[best], nth[best]] = ids[column[order]][best]
    return away, found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each query row.

    Nearest is the largest inner product; of equal ones, the smaller id comes
    first. A query is no candidate of its own, and has all other rows if they are
    fewer than ``k``. Rows with no id or no :func:`usable` vector take no part;
    vectors of different lengths aren't compared. Ids are unique; of rows that
    repeat an id and its vector, one counts.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    vectors = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable("embedding"))
    vectors = saved(vectors.distinct(), "vectors")
    cells = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, -(-vectors.where(is_query).count() // QUERIES_PER_TASK))
    rows = max(1, min(-(-cells // columns), vectors.count() // CANDIDATES_AT_ONCE))
    # Each part of the candidates meets each part of the queries in one cell.
    part = F.pmod(F.xxhash64("ids"), F.lit(rows)).alias("row")
    candidates = _packed(vectors, CANDIDATES_AT_ONCE, copies=k + 1).select(
        part, F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"), "length", "ids", "vectors"
    )
    queries = _packed(vectors.where(is_query), QUERIES_AT_ONCE).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long"))).alias("row"),
        F.pmod(F.xxhash64("ids"), F.lit(columns)).cast("int").alias("column"),
        "length",
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}  # of each block of queries
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                numbers = [np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids")]
                blocks = [np.frombuffer(row[c]).reshape(-1, row["length"]) for c in ("queries", "vectors")]
                away, found = _tile(numbers[0], blocks[0], numbers[1], blocks[1], k)
                if known := best.get(row["query_ids"]):
                    away, found = np.hstack([known[0], away]), np.hstack([known[1], found])
                    order = np.lexsort((found, away), axis=1)[:, :k]
                    away, found = (np.take_along_axis(x, order, axis=1) for x in (away, found))
                best[row["query_ids"]] = away, found
        for ids, (away, found) in best.items():
            yield _lists(np.frombuffer(ids, np.int64), away, found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query, lists in zip(batch["query_id"].to_pylist(), batch["lists"].to_pylist(), strict=True):
                sorted_lists = ([(x["away"], x["vec_id"]) for x in found] for found in lists)
                for rank, (away, vec_id) in enumerate(itertools.islice(heapq.merge(*sorted_lists), k), 1):
                    out.append((query, rank, vec_id, -away))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "rank", "vec_id", "score"]
            )

    found = candidates.join(queries, ["row", "column", "length"]).mapInArrow(
        compare, "query_id long, found array<struct<away: double, vec_id: long>>"
    )
    lists = found.groupBy("query_id").agg(F.collect_list("found").alias("lists"))
    return lists.mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def _lists(queries: np.ndarray, away: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    there = np.isfinite(away)
    ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))])
    pairs = pa.StructArray.from_arrays([pa.array(away[there]), pa.array(found[there])], ["away", "vec_id"])
    return pa.RecordBatch.from_arrays(
        [pa.array(queries), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["query_id", "found"]
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20; see :func:`nearest`."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
