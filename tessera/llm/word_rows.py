"""Numbers for words, worked out once for each distinct word of a worker.

Texts repeat their words, so a model that scores words on their own only has
to run over the distinct ones. A table here gives every new word a row at
once, computes all rows that a batch of texts added in one go, and starts
again when it is full, which bounds a worker's memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np

# About as many bytes of memory as a worker's known words may take.
KEPT_BYTES = 40_000_000
# What a dictionary needs for an entry besides its key.
ENTRY_BYTES = 100

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What a worker's tasks share under ``key``; anything kept for other work is let go first."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class WordRows(dict):
    """Row numbers of words, and the rows that ``compute`` gives for them."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray]):
        self.compute = compute
        self.new: list[str] = []
        self.rows: np.ndarray | None = None
        self.bytes = 0

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        self.bytes += sys.getsizeof(word) + ENTRY_BYTES
        return row

    def of(self, texts: Iterable[list[str]]) -> Iterator[np.ndarray]:
        """For each list of words, their rows in order."""
        if self.bytes > KEPT_BYTES:
            self.clear()
            self.rows, self.bytes = None, 0
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        if self.new or self.rows is None:
            added = self.compute(self.new)
            self.rows = added if self.rows is None else np.concatenate([self.rows, added])
            self.new = []
        return (self.rows[n] for n in numbers)
