"""Near-duplicate documents by weighted MinHash signatures from hashed darts.

A text is a bag of five-word shingles. Each shingle owns a strip as high as its
weight, here its number of occurrences. Darts with hashed positions fall on the
strips in a hashed order that is the same for every text, each dart aiming at
one coordinate of the signature, which keeps its earliest. Darts are thrown
only until every coordinate has one, so a text costs about as many darts as the
signature has coordinates, however long it is. Two signatures agree at a
coordinate with a probability equal to the weighted Jaccard similarity.

Bands of the signature put texts into buckets. In each bucket the texts are
first compared with its most central one, not with each other, so a bucket of n
texts gives n - 1 pairs; each pair is checked exactly. The connected texts form
a class. Texts of one template can be alike in pairs, yet not like the central
text. So where a bucket still holds several classes, the texts outside its
central one's are compared with all others that have a rare shingle in common
with them, which any two texts that are alike enough have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_size
from tessera.session import saved
from tessera.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
# Texts as alike as SIMILARITY share no bucket with probability (1 - 0.8^5)^25 < 0.0001.
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
# Words whose hashes are worked out together.
WORDS_AT_ONCE = 20_000
# Shingles are counted in so many slots, by their last bits.
SLOTS = 1 << 18
# Texts with the same shingle are compared by several tasks, each with about so many of them.
TEXTS_PER_TASK = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers in which every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for each byte; and the powers of an odd number and of its inverse modulo 2^64, as far as needed yet.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = np.ones((2, 1), np.uint64)


def _share(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers over 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``, in order."""
    words = text.split()
    runs = (" ".join(words[k : k + WORDS_AT_ONCE]) + " " for k in range(0, len(words), WORDS_AT_ONCE))
    return np.concatenate([np.zeros(0, np.uint64), *map(_run_hashes, runs)])


def _run_hashes(words: str) -> np.ndarray:
    """Hashes of words that each end with a space.

    Sums byte by byte over the whole run, each byte weighted by a power of an odd
    number; the sum over a word, divided by the power at its start, is its hash.
    """
    global _powers
    code = np.frombuffer(words.encode("utf-8", "surrogatepass"), np.uint8)
    if len(code) > _powers.shape[1]:
        base = np.array([[_ODD], [pow(int(_ODD), -1, 2**64)]], np.uint64)
        _powers = np.cumprod(np.concatenate([_powers[:, :1], np.repeat(base, 2 * len(code), axis=1)], axis=1), axis=1)
    ends = np.flatnonzero(code == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.cumsum(_BYTES[code] * _powers[0, : len(code)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * _powers[1, starts])


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, hashed, and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none.
    """
    codes = word_hashes(text)
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    size = min(WORDS, len(codes))
    joined = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        joined = mix(joined * _ODD + codes[k : k + len(joined)])
    return np.unique(joined, return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, for elements with positive weights."""
    strips = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    seeds = mix(elements[owner] + strip.astype(np.uint64) * _ODD)
    room = weights[owner] - strip  # a dart above it misses the element
    # In time t about t darts fall on each unit of weight; this many fill nearly all signatures.
    time = coordinates * (np.log(coordinates) + 2) / weights.sum()
    first = -np.log(_share(mix(seeds)))
    while True:
        near = np.flatnonzero(first < time)
        more = int(time + 6 * time**0.5 + 6)
        nth = np.arange(more, dtype=np.uint64)
        darts = mix(seeds[near, None] + nth)
        times = np.cumsum(-np.log(_share(darts)), axis=1)
        hit = (times < time) & (_share(mix(darts + _ODD)) <= room[near, None])
        darts, times = mix(darts[hit]), times[hit]
        out = np.zeros(coordinates, np.uint64)
        aims = (darts >> np.uint64(32)) % np.uint64(coordinates)
        order = np.argsort(-times, kind="stable")
        out[aims[order]] = darts[order]  # of several values for a place, the last one stays
        if out.all():
            return out
        time *= 1.5


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature; bands never share a hash by design."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys * _ODD + row)
    return keys


def text_key(text: str = "text") -> Column:
    """A 128-bit hash of a whole text."""
    return F.unhex(F.md5(text))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``text_key``, its ``bands``, and its ``occurrences``.

    ``row`` numbers the rows. ``occurrences`` are 32-bit hashes of a text's
    shingles, one for every time a shingle occurs. Texts without words have neither
    bands nor occurrences. Missing texts are left out.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in by_size(batches, "text"):
            bands, parts = [], []
            for text in batch["text"].to_pylist():
                elements, counts = shingles(text)
                bands.append(band_keys(signature(elements, counts)) if len(elements) else elements)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                parts.append(mix(np.repeat(elements, counts) + nth.astype(np.uint64)).astype(np.uint32))
            numbers = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [numbers, batch["doc_id"], batch["text_key"], _lists(bands, np.int64), _lists(parts, np.int32)],
                ["row", "doc_id", "text_key", "bands", "occurrences"],
            )

    texts = docs.where("text IS NOT NULL").select("doc_id", text_key().alias("text_key"), "text")
    return texts.mapInArrow(sketch, "row long, doc_id long, text_key binary, bands array<long>, occurrences array<int>")


def _lists(rows: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).view(kind)))


def central_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct texts that share a bucket of which ``b`` is the most central text.

    ``texts`` has one row for each ``text``. The most central text of a bucket is
    the one whose buckets hold the most texts in all.

    One bucket can hold a large part of all texts. Each table that is joined by
    bucket or text is written first: Spark can then spread the rows of such a key
    over tasks, as it can't do with an aggregate still in the plan. All of them grow
    with the texts, so none is broadcast.
    """
    members = texts.select("text", F.explode("bands").alias("bucket"))
    sizes = saved(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = saved(members.join(sizes.hint("merge"), "bucket"), "buckets")
    central = saved(members.groupBy("text").agg(F.sum("size").alias("weight")), "text-weights")
    ranked = members.join(central.hint("merge"), "text").select("bucket", F.struct("weight", "text").alias("rank"))
    hubs = saved(ranked.groupBy("bucket").agg(F.max("rank")["text"].alias("b")), "bucket-centers")
    pairs = members.select("bucket", F.col("text").alias("a")).join(hubs.hint("merge"), "bucket")
    return saved(pairs.where("a != b").select("a", "b").distinct(), "pairs")


def alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose ``texts`` are at least as alike as ``similarity``."""
    own, other = (texts.select(F.col("text").alias(k), F.col("occurrences").alias(o)) for k, o in ("ax", "by"))
    shared = F.size(F.array_intersect("x", "y"))
    enough = shared >= F.lit(similarity) * (F.size("x") + F.size("y") - shared)
    # Both tables grow with the documents, so neither is broadcast.
    return pairs.join(own.hint("merge"), "a").join(other.hint("merge"), "b").where(enough).select("a", "b")


def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts around each central text (``b`` of ``pairs``) that is not connected with all of its texts ``a``.

    Has ``text``, its ``root``, and whether it is ``loose``, not connected
    with a central text of its own.
    """
    for key in "ab":
        found = roots.select(F.col("text").alias(key), F.col("root").alias(f"root_{key}"))
        pairs = pairs.join(found.hint("merge"), key, "left")
        pairs = pairs.withColumn(f"root_{key}", F.coalesce(f"root_{key}", key))
    pairs = saved(pairs.withColumn("loose", F.col("root_a") != F.col("root_b")), "rooted-pairs")
    # Written, so that the pairs of one central text can be spread over tasks.
    split = saved(pairs.where("loose").select("b").distinct(), "split-centers")
    sides = F.array(
        F.struct(F.col("a").alias("text"), F.col("root_a").alias("root"), "loose"),
        F.struct(F.col("b").alias("text"), F.col("root_b").alias("root"), F.lit(False).alias("loose")),
    )
    rows = pairs.join(split.hint("merge"), "b", "left_semi").select(F.inline(sides))
    return rows.groupBy("text").agg(F.first("root").alias("root"), F.max("loose").alias("loose"))


def rare_first(texts: DataFrame, similarity: float) -> DataFrame:
    """``texts`` with ``size``, the number of their occurrences, and ``rare``, the rarest of these in order.

    Any two texts as alike as ``similarity`` have one of ``rare`` in common. The
    upper half of each number tells over how many tasks its texts are spread; it
    is 0 if no other text has it.
    """
    slot = F.col("occurrence").bitwiseAND(F.lit(SLOTS - 1))
    found = texts.select(F.explode("occurrences").alias("occurrence")).groupBy(slot.alias("slot")).count().toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"]] = found["count"]
    # Each slot also counts what fell into it by chance, about as much as the median slot.
    tasks = np.where(counts > 1, 1 + np.maximum(0, counts - int(np.median(counts))) // TEXTS_PER_TASK, 0)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, sizes = [], []
            for row in batch["occurrences"]:
                own = row.values.to_numpy().view(np.uint32).astype(np.int64)
                slots = own & (SLOTS - 1)
                first = np.lexsort((own, counts[slots]))[: int(len(own) * (1 - similarity) + 1e-6) + 1]
                rare.append(own[first] | tasks[slots[first]] << 32)
                sizes.append(len(own))
            columns = [batch["text"], batch["root"], batch["loose"], pa.array(sizes, pa.int32()), _lists(rare, np.int64)]
            yield pa.RecordBatch.from_arrays(columns, ["text", "root", "loose", "size", "rare"])

    return texts.select("text", "root", "loose", "occurrences").mapInArrow(
        order, "text long, root long, loose boolean, size int, rare array<long>"
    )


def rare_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that can be as alike as ``similarity``, ``a`` loose, with different roots.

    ``texts`` is what :func:`rare_first` gives. Up to the first occurrence that
    two texts have in common, they share none, so both must have enough left from
    there on. For the shorter text of a pair this leaves fewer occurrences to look
    at than for the longer one, so each text is looked up in both roles.
    """
    need = similarity / (1 + similarity)
    rows = texts.select("text", "root", "loose", "size", F.posexplode("rare").alias("at", "shared"))
    rows = rows.withColumn("tasks", F.shiftright("shared", 32).cast("int")).where("tasks > 0")
    rows = rows.withColumn("left", F.col("size") - F.col("at"))
    as_shorter = F.col("left") >= 2 * need * F.col("size") - 1e-6
    rows = rows.withColumn("longer", F.explode(F.when(as_shorter, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))))
    own = rows.where("loose").select(
        "shared", "longer", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
        F.col("text").alias("a"), F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("left").alias("left_a"),
    )
    other = rows.select(
        "shared", (1 - F.col("longer")).alias("longer"), F.pmod(F.xxhash64("text"), "tasks").cast("int").alias("task"),
        F.col("text").alias("b"), F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("left").alias("left_b"),
    )
    fits = F.when(F.col("longer") == 1, F.col("size_a") >= F.col("size_b")).otherwise(F.col("size_a") <= F.col("size_b"))
    enough = F.least("left_a", "left_b") >= need * (F.col("size_a") + F.col("size_b")) - 1e-6
    pairs = own.join(other.hint("merge"), ["shared", "longer", "task"])
    return pairs.where((F.col("root_a") != F.col("root_b")) & fits & enough).select("a", "b").distinct()


def connected_texts(texts: DataFrame, sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text`` and ``root`` of the ``texts`` that are connected with others; see :func:`connected`.

    A ``text`` is the number of its row in ``sketches``, which has its occurrences.
    """
    pairs = central_pairs(texts)
    # Written, so that the rows of a text with very many pairs can be spread over tasks.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("text")).distinct()
    paired = saved(paired, "paired")
    texts = saved(sketches.select(F.col("row").alias("text"), "occurrences").join(paired.hint("merge"), "text"), "paired-texts")
    roots = connected(alike(pairs, texts, similarity))
    around = saved(texts.join(apart(pairs, roots).hint("merge"), "text"), "texts-apart")
    if around.isEmpty():
        return roots
    more = saved(rare_pairs(saved(rare_first(around, similarity), "rare-shingles"), similarity), "pairs")
    more = saved(alike(more, around, similarity), "pairs")
    if more.isEmpty():
        return roots
    return connected(roots.select(F.col("text").alias("a"), F.col("root").alias("b")).union(more))


def connected(pairs: DataFrame) -> DataFrame:
    """For each text in ``pairs`` (``a``, ``b``): ``text`` and ``root``, the least text it is connected with.

    Alternates two steps until nothing changes: every text links its larger
    neighbours to its least one, then its smaller ones. The number of links never
    grows, and the number of steps grows with the logarithm of the longest path.
    """
    links = saved(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved(large.where("u != v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        links = saved(small.where("u != v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("text"), F.col("v").alias("root"))
        before = now


def text_classes(sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For each distinct text of ``sketches``: ``text_key``, its ``first_id``, and the ``root`` text of its class."""
    texts = sketches.groupBy("text_key").agg(
        F.min("row").alias("text"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    texts = saved(texts, "texts")
    roots = connected_texts(texts, sketches, similarity)
    texts = texts.drop("bands").join(roots.hint("merge"), "text", "left")
    return saved(texts.select("text_key", "first_id", F.coalesce("root", "text").alias("root")), "text-classes")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the least id of the class. Equal texts are in one class, so
    are texts connected by pairs of at least ``similarity``, the weighted Jaccard
    similarity of their five-word shingles. A row without a text is a class of
    its own; texts without words are only like equal ones. Rows without an id
    take part, but name a class only if no other row does (``class_id`` is NULL).
    """
    sketches = saved(sketch_documents(docs), "sketches")
    texts = text_classes(sketches, similarity)
    # Written, so that the rows of a large class or of one text with many copies can be spread over tasks.
    classes = saved(texts.groupBy("root").agg(F.min("first_id").alias("class_id")), "classes")
    named = saved(texts.select("text_key", "root").join(classes.hint("merge"), "root").select("text_key", "class_id"), "named")
    missing = docs.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    found = sketches.select("doc_id", "text_key").join(named.hint("merge"), "text_key")
    return found.select("doc_id", "class_id").union(missing)


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` (``doc_id``, ``text``) for each class of :func:`near_duplicate_classes`, with all columns.

    It is the one with the least id. Rows are told apart by their texts, so none is
    lost if ids are missing or repeat. All rows without a text stay.
    """
    texts = text_classes(saved(sketch_documents(docs), "sketches"), similarity)
    first = F.min_by("text_key", F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("_key")
    kept = saved(texts.groupBy("root").agg(first).select("_key"), "kept-texts")
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    # Copies are brought down to one in each task before they meet.
    rows = docs.where("text IS NOT NULL").groupBy(text_key().alias("_key")).agg(F.min_by(F.struct("*"), order).alias("_row"))
    rows = rows.join(kept.hint("merge"), "_key", "left_semi").select("_row.*")
    return rows.union(docs.where("text IS NULL"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id``, ``class_id``."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
