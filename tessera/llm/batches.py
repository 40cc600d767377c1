"""Arrow batches of texts in amounts that fit a worker's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a worker handles at once; one longer text is a batch of its own.
TEXT_BYTES = 1_000_000


def by_size(batches: Iterable[pa.RecordBatch], column: str, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in runs of about ``size`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def string_array(texts: list[str]) -> pa.Array:
    """Texts for a Spark column."""
    return pa.array(texts, pa.string())
