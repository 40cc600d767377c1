"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merge-based encoding repeatedly joins the best-scored adjacent pair. The same
ids come out without simulating the merges over the text: a sequence of pieces
is the merged one exactly when every piece is what merging gives for its own
characters and every two neighbours stay apart when their joined characters
are merged again. So the encoder

* finds all pieces in a stretch of text in one pass of an Aho-Corasick
  automaton,
* takes the longest piece at each position whose neighbour check holds,
* and steps back where no piece fits, noting each failed position in a bit
  field so that none is tried twice.

No piece of the supported models continues past a space that follows another
character, and few join letters and other characters. So texts are cut at these
places, and each worker encodes a stretch once and then looks it up, as long as
the known ones don't take too many bytes. Characters without a piece become byte
pieces. Runs of spaces merge at equal scores, where the order of merges
decides; those stretches are merged directly.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tessera.llm.batches import by_size, string_array
from tessera.llm.word_rows import ENTRY_BYTES, KEPT_BYTES, kept
from tessera.sources.tables import read_table

SPACE = "▁"
# A worker forgets its checks of neighbours beyond this many; pieces are short, so this bounds their memory.
MAX_PAIRS = 250_000
# Longer stretches are rarely repeated, and are not kept.
MAX_KEPT_LENGTH = 64
# Characters from which merging keeps its pairs in a heap.
LONG = 48
NEVER = float("inf")


class Neighbours(dict):
    """Whether merging the joined characters of two pieces gives back these two."""

    def __init__(self, merge: Callable[[str], list[str]]):
        self.merge = merge

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        self[pair] = known = self.merge(pair[0] + pair[1]) == [*pair]
        return known


class PieceTokenizer:
    """Encodes and decodes with the pieces of one SentencePiece BPE model.

    ``model`` is the content of the model file. Supported are BPE models with
    byte fallback, identity normalisation, a leading dummy space and no piece
    that holds a space after another character; others raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        self.text: list[str] = []  # of each id; a surrogate stands for a byte over 127
        self.rank: dict[str, float] = {}  # the lower, the sooner a pair merges
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]).decode("utf-8", "surrogateescape"))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.text.append("" if sp.is_control(i) else " ⁇ ")
            else:
                self.ids[piece] = i
                self.text.append(piece.replace(SPACE, " "))
                self.rank[piece] = -sp.get_score(i)
        if len(set(self.byte_ids)) != 256:
            raise ValueError("the model has no byte fallback")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece spans a word boundary")
        self.chars = {p for p in self.ids if len(p) == 1}
        # The few pieces that join letters and other characters; texts with one are only cut at spaces.
        self.mixed = [p for p in (piece.replace(SPACE, " ") for piece in self.ids) if len(_FINE.findall(p)) > 1]
        if sp.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}":
            raise ValueError("the model changes texts before encoding")
        self.apart = Neighbours(self.merge)
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            # Pieces that merging never builds cannot occur in a result.
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.found.add_word(piece, piece)
        self.found.make_automaton()
        # For each start of a piece, the longest piece it starts with; for each piece, the next shorter one.
        self.widest = max(map(len, self.ids))
        self.longest: dict[str, str | None] = {"": None}
        for start in sorted({p[:n] for p in self.found for n in range(1, len(p) + 1)}, key=len):
            self.longest[start] = start if start in self.found else self.longest[start[:-1]]
        self.shorter = {p: self.longest[p[:-1]] for p in self.found}

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging: best score first, then leftmost."""
        parts, rank = list(text), self.rank.get
        if len(parts) > LONG:
            return self.merge_long(parts)
        while len(parts) > 1:
            ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def merge_long(self, parts: list[str | None]) -> list[str]:
        """The same with a heap of pairs, in n log n steps."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.rank:
                    heapq.heappush(heap, (self.rank[joined], left, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def longest_at(self, text: str, pos: int) -> str:
        """The longest piece that starts at ``pos``."""
        reach = self.found.longest_prefix(text[pos : pos + self.widest])
        return self.longest[text[pos : pos + reach]]

    def backtrack(self, text: str) -> list[str]:
        """The pieces of ``text``, whose characters must all have one."""
        apart, taken, pos, failed, last = self.apart, [], 0, 0, ""
        piece: str | None = None
        # The longest pieces from left to right, as far as they pass the check.
        for end, piece in self.found.iter_long(text):
            if last and not apart[last, piece]:
                break
            taken.append(piece)
            last, pos = piece, end + 1
        while pos < len(text):
            # failed has a bit for each position from which no way leads to the end.
            while piece and (failed >> (pos + len(piece)) & 1 or taken and not apart[taken[-1], piece]):
                piece = self.shorter[piece]
            if piece:
                taken.append(piece)
                pos += len(piece)
                piece = self.longest_at(text, pos) if pos < len(text) else None
            else:
                failed |= 1 << pos
                piece = self.shorter[last := taken.pop()]
                pos -= len(last)
        return taken

    def encode_stretch(self, text: str) -> list[int]:
        """Ids of a stretch that no piece enters or leaves, its spaces as ``SPACE``."""
        if self.chars.issuperset(text):
            parts = self.merge(text) if SPACE * 2 in text else self.backtrack(text)
            return [self.ids[p] for p in parts]
        ids: list[int] = []
        for known, run in itertools.groupby(text, self.chars.__contains__):
            part = "".join(run)
            ids += self.encode_stretch(part) if known else [self.byte_ids[b] for b in part.encode()]
        return ids

    def stretches(self, text: str | None) -> list[str]:
        """A text after its dummy space, cut where no piece continues; a missing text is empty."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        if any(m in text for m in self.mixed):
            return _WORDS.findall(text)
        return _FINE.findall(text)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for an empty or missing one."""
        return [i for part in self.stretches(text) for i in self.encode_stretch(part.replace(" ", SPACE))]

    def pattern(self) -> str:
        """A regular expression for the longest piece at a place, with spaces as in texts."""
        tree: dict[str, dict] = {}
        for piece in self.found:
            node = tree
            for char in piece.replace(SPACE, " "):
                node = node.setdefault(char, {})
            node[""] = {}

        def size(node: dict[str, dict]) -> int:
            return 1 + sum(map(size, node.values()))

        def write(node: dict[str, dict]) -> str:
            # What most pieces go on with is tried first.
            after = sorted(filter(None, node), key=lambda char: -size(node[char]))
            ways = "|".join(re.escape(char) + write(node[char]) for char in after)
            return f"(?:{ways})" + "?" * ("" in node) if ways else ""

        return write(tree)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the dummy space."""
        text = "".join(map(self.text.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text.removeprefix(" ")


# Letters, or what is neither letter nor space, with the spaces before them.
_FINE = re.compile(r" *[^\W\d_]+| *(?:[\d_]|[^\w ])+| +")
# The same without a cut between letters and others.
_WORDS = re.compile(r" *[^ ]+| +")


class StretchIds(dict):
    """The ids of each stretch in few bytes, worked out once while they are kept.

    When there are too many, those that were not looked up since the last time go.
    """

    def __init__(self, tokenizer: PieceTokenizer):
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}
        self.bytes = 0

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            found = self.encode(stretch)
        if len(stretch) <= MAX_KEPT_LENGTH:
            if self.bytes > KEPT_BYTES:
                self.older = dict(self)
                self.clear()
                self.bytes = 0
            self[stretch] = found
            self.bytes += sys.getsizeof(stretch) + sys.getsizeof(found) + ENTRY_BYTES
        return found

    def encode(self, stretch: str) -> bytes:
        """The ids of one stretch, 32 bits each."""
        return np.array(self.tokenizer.encode_stretch(stretch.replace(" ", SPACE)), np.int32).tobytes()

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, self.tokenizer.stretches(text)))


def default_model() -> bytes:
    """The content of the 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encode_documents(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole ``text``.

    With ``decoded``, ``decoded_text`` holds what the ids decode to. A missing
    text has no ids, like an empty one, and decodes to an empty text. Every row
    gives a row, repeated ones too. Other columns stay; columns that already
    have one of the new names are replaced.
    """
    added = [StructField("token_ids", ArrayType(IntegerType(), False), False)]
    added += [StructField("decoded_text", StringType(), False)] * decoded
    docs = docs.drop(*(f.name for f in added))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = kept(model, lambda: StretchIds(PieceTokenizer(model)))
        for batch in by_size(batches, "text"):
            ids = [ids_of.of(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            new = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if decoded:
                new.append(string_array([ids_of.tokenizer.decode(np.frombuffer(i, np.int32).tolist()) for i in ids]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, *added]))


def document_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids,
    joined by commas) and ``decoded_sha256`` (of the decoded text).
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, default_model(), decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text"), 256).alias("decoded_sha256"),
    )
