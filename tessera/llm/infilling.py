"""Texts rearranged so that a model learns to fill in their middle, and back.

Each text is cut at two line ends into prefix, middle and suffix, and written
with markers as prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``). The texts of a batch are one array of bytes. All bytes of a piece
move by the same distance, so the distances change only where pieces start: an
array of these changes, summed from left to right, gives every byte's place in
the output, and one scatter puts all bytes there. A gather with the distances
of the way back restores the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.batches import by_size
from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = 3  # bytes of a marker
_ADDED = [
    StructField("n_lines", LongType(), False),
    StructField("form", StringType(), False),
    StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()),
    StructField("output", StringType(), False),
]
# Bytes whose places are worked out at once, which bounds the memory for a very long text.
AT_ONCE = 4_000_000


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and where each text starts and the last one ends."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _texts_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _places(size: int, starts: np.ndarray, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes goes, if the pieces at ``starts`` (ascending) go to ``targets``."""
    changes = np.diff(targets - starts, prepend=0)
    distance = 0
    for low in range(0, size, AT_ONCE):
        high = min(size, low + AT_ONCE)
        own = slice(*np.searchsorted(starts, [low, high]))
        distances = np.zeros(high - low, np.int64)
        np.add.at(distances, starts[own] - low, changes[own])
        distances[0] += distance
        distances = np.cumsum(distances, out=distances)
        distance = distances[-1]
        distances += np.arange(low, high)
        yield slice(low, high), distances


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four random numbers below 2^32 for each id, the same on every run."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in doc_ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)


def _line_cuts(data: np.ndarray, ends: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of lines of each text, and the two places where it is cut."""
    start, end = ends[:-1], ends[1:]
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, ends)
    full = np.diff(before)
    # What follows the last line break is a line as well.
    last = np.where(full > 0, np.append(breaks, 0)[before[1:] - 1] + 1, start)
    lines = full + (last < end)
    cuts = []
    for units in np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1).T:
        at = np.append(breaks, 0)[np.maximum(before[:-1] + units - 1, 0)] + 1
        cuts.append(np.where(units == 0, start, np.where(units > full, end, at)))
    return lines, cuts[0], cuts[1]


def rearranged(texts: pa.Array, doc_ids: list[int | None], seed: int, share: int, spm: int) -> list[pa.Array]:
    """The columns that :func:`fill_in_middle` adds, for one batch."""
    data, ends = _bytes_of(texts)
    draws = _draws(doc_ids, seed)
    lines, cut, rest = _line_cuts(data, ends, draws)
    start, end = ends[:-1], ends[1:]
    plain = (start == end) | (draws[:, 2] % 100 >= share)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.fill_null(pc.match_substring(texts, marker), False).to_numpy(zero_copy_only=False)
    first = draws[:, 3] % 100 < spm  # the suffix comes first
    marks = np.where(plain, 0, _MARK)
    new_ends = np.concatenate([[0], np.cumsum(end - start + 3 * marks)])
    begin, sizes = new_ends[:-1], [cut - start, rest - cut, end - rest]
    # Places of the pieces' markers; the pieces follow them.
    prefix = begin + np.where(first & ~plain, marks + sizes[2], 0)
    suffix = begin + np.where(first, 0, marks + sizes[0])
    middle = begin + 2 * marks + sizes[0] + sizes[2]
    targets = np.stack([prefix + marks, middle + marks, suffix + marks], axis=1)
    targets[plain] = np.stack([begin, begin + sizes[0], begin + sizes[0] + sizes[1]], axis=1)[plain]
    out = np.empty(new_ends[-1], np.uint8)
    for part, places in _places(len(data), np.stack([start, cut, rest], axis=1).ravel(), targets.ravel()):
        out[places] = data[part]
    for marker, places in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        out[places[~plain, None] + np.arange(_MARK)] = np.frombuffer(marker.encode(), np.uint8)
    chars = _chars_before(data, np.stack([start, cut, rest]))
    return [
        pa.array(lines),
        pa.array(np.where(plain, "plain", np.where(first, "spm", "psm")), pa.string()),
        pa.array(chars[1] - chars[0], mask=plain),
        pa.array(chars[2] - chars[1], mask=plain),
        _texts_of(out, new_ends),
    ]


def _chars_before(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many characters start before each of ``places``."""
    later = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that go on with a character
    return places - np.searchsorted(later, places)


def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts from which ``outputs`` were made, by these and their ``forms`` alone."""
    data, ends = _bytes_of(outputs)
    forms = np.array(forms.to_pylist())
    found = []
    for marker in (PREFIX, SUFFIX, MIDDLE):
        code = marker.encode()
        at = np.flatnonzero((data[:-2] == code[0]) & (data[1:-1] == code[1]) & (data[2:] == code[2]))
        owner = np.searchsorted(ends, at, "right") - 1
        own = (at + _MARK <= ends[owner + 1]) & (forms[owner] != "plain")
        place = np.full(len(forms), -1)
        place[owner[own]] = at[own]
        found.append(place)
    prefix, suffix, middle = found
    plain, start, end = forms == "plain", ends[:-1], ends[1:]
    if (np.minimum(np.minimum(prefix, suffix), middle)[~plain] < 0).any():
        raise ValueError("a marker is missing")
    # Each piece ends where the next marker, in order of the form, begins.
    sizes = [
        np.where(plain, end - start, np.where(forms == "psm", suffix, middle) - prefix - _MARK),
        np.where(plain, 0, end - middle - _MARK),
        np.where(plain, 0, np.where(forms == "psm", middle, prefix) - suffix - _MARK),
    ]
    new_ends = np.concatenate([[0], np.cumsum(sum(sizes))])
    starts = np.stack([new_ends[:-1], new_ends[:-1] + sizes[0], new_ends[:-1] + sizes[0] + sizes[1]], axis=1)
    sources = np.where(plain[:, None], start[:, None], np.stack([prefix, middle, suffix], axis=1) + _MARK)
    out = np.empty(new_ends[-1], np.uint8)
    for part, places in _places(len(out), starts.ravel(), sources.ravel()):
        out[part] = data[places]
    return _texts_of(out, new_ends)


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, spm: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with their texts rearranged in ``output``.

    A text of n lines is cut after two random numbers of lines, from 0 to n. The
    numbers depend on ``seed`` and ``doc_id`` alone; a missing id counts as an id
    of its own. Of 100 texts, ``share`` are rearranged, ``spm`` of these with the
    suffix first. Empty and missing texts and those that hold a marker stay as
    they are.

    Adds ``n_lines``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``
    and ``middle_chars`` (missing if plain), and ``output``. Every row gives a
    row. Other columns stay; columns that already have one of the new names are
    replaced.
    """
    docs = docs.drop(*(f.name for f in _ADDED))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            new = rearranged(batch["text"], batch["doc_id"].to_pylist(), seed, share, spm)
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(f.name for f in _ADDED)])

    return docs.mapInArrow(rearrange, StructType([*docs.schema.fields, *_ADDED]))


def restore_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``restored``, the text from which ``output`` was made in its ``form``.

    Neither column may be missing in a row. Other columns stay; one that is named
    ``restored`` is replaced.
    """
    rows = rows.drop("restored")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "output"):
            yield batch.append_column("restored", restored(batch["output"], batch["form"]))

    return rows.mapInArrow(restore, StructType([*rows.schema.fields, StructField("restored", StringType(), False)]))


def document_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange and restore every document, with digests of both texts.

    Columns: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output_sha256`` and ``restored_sha256``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return restore_texts(fill_in_middle(docs).drop("text")).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
