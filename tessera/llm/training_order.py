"""Token sequences in training order, in files that a trainer reads in one sweep.

Documents are encoded and packed into sequences of a fixed length. A keyed
Feistel permutation gives each sequence its slot in the training order: it
scrambles the numbers below a power of four, and numbers that land beyond the
last slot go round again until they land on one. So the order needs no sorting
by random numbers, and any slot can be computed from the key alone.

Each shard file holds a range of slots, one record of the same size after the
other. Slot s is at record ``s % per_shard`` of file ``s // per_shard``; a
trainer that stopped goes on from there.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_size
from tessera.llm.piece_tokenizer import SPACE, PieceTokenizer, default_model
from tessera.llm.word_rows import ENTRY_BYTES, KEPT_BYTES, kept
from tessera.session import new_work_dir, saved
from tessera.sources.tables import read_table

ROUNDS = 4


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence ``numbers`` below ``count``: a permutation that ``key`` sets."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    secrets = np.random.default_rng(key).integers(1, 2**63, ROUNDS, np.uint64) | np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for secret in secrets:
            mixed = (right + secret) * secret
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


class Encoder(dict):
    """Token ids of stretches of text as 16-bit integers, kept for later texts."""

    def __init__(self, model: bytes):
        self.tokenizer = PieceTokenizer(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.library.get_piece_size() > 2**16:
            raise ValueError("ids need more than 16 bits")
        self.end = np.array([self.library.eos_id()], np.uint16).tobytes()
        self.bytes = 0

    def of_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. New words of all texts go to the sentencepiece library at once."""
        if self.bytes > 2 * KEPT_BYTES:
            self.clear()
            self.bytes = 0
        parts = [self.tokenizer.stretches(text) for text in texts]
        new = [s for s in set().union(*parts) if s not in self]
        # The library puts a space before what it is given, so it can take words with one space before them.
        words = [s for s in new if s[0] == " " and s[1:2] not in ("", " ")]
        others = [s for s in new if s[0] != " " or s[1:2] in ("", " ")]
        ids = self.library.encode([w[1:] for w in words], num_threads=1)
        ids += [self.tokenizer.encode_stretch(s.replace(" ", SPACE)) for s in others]
        ends = [0, *(2 * np.cumsum(list(map(len, ids)), dtype=np.int64)).tolist()]
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.uint16).tobytes()
        self.update(zip(words + others, (flat[a:b] for a, b in itertools.pairwise(ends)), strict=True))
        self.bytes += 2 * ENTRY_BYTES * len(new) + 4 * sum(map(len, new))
        return [b"".join(map(self.__getitem__, p)) for p in parts]


def _encoder(model: bytes) -> Encoder:
    return kept((model, "16 bits"), lambda: Encoder(model))


def common_tokens(docs: DataFrame, model: bytes) -> bytes:
    """Tokens of a few texts, which help to compress all others."""
    texts = docs.where("text != ''").select(F.substring("text", 1, 2000)).limit(40).collect()
    return b"".join(_encoder(model).of_all([r[0] for r in texts]))[:32_768]


class Squeezer:
    """Compresses tokens for the way to the files; ``common`` is needed again to read them."""

    def __init__(self, common: bytes):
        known = zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=5)
        self.squeeze = zstandard.ZstdCompressor(dict_data=known).compress
        self.expand = zstandard.ZstdDecompressor(dict_data=known).decompress


def pack_documents(docs: DataFrame, model: bytes, length: int, common: bytes = b"") -> DataFrame:
    """Sequences of ``length`` tokens from whole texts (``doc_id``, ``text``), an end token after each.

    Documents follow each other as they are read; one that doesn't fit goes on
    in the next sequence. Each input split fills up its last sequence with end
    tokens. Missing and empty texts give nothing. Columns: ``split`` and ``nth``
    number the sequences, ``doc_ids`` lists whose tokens they hold, ``n_tokens``
    counts them, ``tokens`` has them, 16 bits each, as a :class:`Squeezer` with
    ``common`` leaves them.
    """
    names = ["split", "nth", "doc_ids", "n_tokens", "tokens"]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
    size = 2 * length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split, nth = _encoder(model), TaskContext.get().partitionId(), 0
        held, owners, squeeze = bytearray(), [], Squeezer(common).squeeze
        for batch in by_size(batches, "text"):
            out, texts = [], [text or "" for text in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.of_all(texts), strict=True):
                if not ids:
                    continue
                held += ids + encoder.end
                owners.append(doc_id)
                start = 0
                while len(held) - start >= size:
                    out.append((split, nth, owners, length, squeeze(held[start : start + size])))
                    nth, start = nth + 1, start + size
                    owners = [doc_id] if len(held) > start else []
                del held[:start]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
        if held:
            row = (split, nth, owners, len(held) // 2, squeeze(held + encoder.end * (length - len(held) // 2)))
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        pack, "split int, nth long, doc_ids array<long>, n_tokens int, tokens binary"
    )


def write_training_order(
    sequences: DataFrame, path: str, key: int, per_shard: int, common: bytes = b""
) -> DataFrame:
    """Write ``sequences`` to shard files under ``path``, and return their index.

    ``sequences`` and ``common`` are those of :func:`pack_documents`.

    The index has a row for each sequence: ``slot``, ``shard``, ``position``,
    ``doc_ids``, ``n_tokens`` and ``tokens_sha256``. A shard is written under a
    name of the attempt's own and then renamed, so a repeated task leaves one
    whole file. Without sequences there are no files.
    """
    sequences = saved(sequences, "sequences")
    starts, count = {}, 0
    for row in sequences.groupBy("split").count().orderBy("split").collect():  # a row for each input split
        starts[row["split"]] = count
        count += row["count"]

    @F.pandas_udf("long")
    def slot(split: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(slots(split.map(starts).to_numpy(np.int64) + nth.to_numpy(np.int64), count, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pyarrow.fs.FileSystem.from_uri(path)
        shard, out, expand = None, None, Squeezer(common).expand
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            digests = []
            for number, tokens in zip(batch["shard"].to_pylist(), batch["tokens"], strict=True):
                if shard is None:
                    shard = number
                    files.create_dir(folder)
                    out = files.open_output_stream(f"{folder}/shard-{shard:06d}.{attempt}.part")
                record = expand(tokens.as_buffer())
                out.write(record)
                digests.append(hashlib.sha256(record).hexdigest())
            kept = batch.select(["slot", "shard", "position", "doc_ids", "n_tokens"])
            yield kept.append_column("tokens_sha256", pa.array(digests, pa.string()))
        if out is not None:
            out.close()
            files.move(f"{folder}/shard-{shard:06d}.{attempt}.part", f"{folder}/shard-{shard:06d}.bin")

    placed = sequences.withColumn("slot", slot("split", "nth"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    placed = placed.withColumn("position", (F.col("slot") % per_shard).cast("int")).drop("split", "nth")
    ranges = placed.repartitionById(max(1, -(-count // per_shard)), "shard").sortWithinPartitions("slot")
    index = "slot long, shard int, position int, doc_ids array<long>, n_tokens int, tokens_sha256 string"
    return saved(ranges.mapInArrow(write, index), "training-index")


def read_from(path: str, slot: int, length: int, per_shard: int) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    files, folder = pyarrow.fs.FileSystem.from_uri(path)
    shard, position = divmod(slot, per_shard)
    while files.get_file_info(name := f"{folder}/shard-{shard:06d}.bin").is_file:
        with files.open_input_file(name) as file:
            file.seek(2 * length * position)
            while record := file.read(2 * length):
                yield np.frombuffer(record, np.uint16)
        shard, position = shard + 1, 0


def documents_in_training_order(
    spark: SparkSession, base_dir: str, length: int = 2048, per_shard: int = 2048, key: int = 20_240_229
) -> DataFrame:
    """Write all documents as token sequences in training order, and return the index of the files."""
    docs = read_table(spark, base_dir, "documents")
    common = common_tokens(docs, default_model())
    sequences = pack_documents(docs, default_model(), length, common)
    return write_training_order(sequences, new_work_dir(spark, "training-order"), key, per_shard, common)
