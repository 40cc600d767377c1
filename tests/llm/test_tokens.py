"""Piece encoding against the library, and training order as a whole permutation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm import piece_tokenizer as P
from tessera.llm import training_order as T

# Made-up texts with everything that could trip the encoder.
ODD = [
    "", " ", "a", "  a  b   ", "\n", "\n\n a\t", "<s>hi</s><unk> <0x0A>", "▁a▁▁b", "\x00", "日本語🙂🙂", "é" * 40, "².²",
    "a" * 5000, " " * 700, "x" + " " * 90 + "y", "12 345,6", "�", "é",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=P.default_model())


@pytest.fixture(scope="module")
def tokenizer():
    return P.PieceTokenizer(P.default_model())


def test_ids_and_decoded_texts_equal_the_library(tokenizer, library):
    parts = ["a", "th", "ing", "\n", " ", "  ", "é", "1", ".", "ß", "The", "漢", "🙂", "ion", "▁", "'"]
    rnd = random.Random(4)
    texts = ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 15))) for _ in range(5000)]
    kept = P.StretchIds(tokenizer)
    for text in texts:
        ids = library.encode(text)
        assert tokenizer.encode(text) == ids, text
        assert np.frombuffer(kept.of(text), np.int32).tolist() == ids, text
        assert tokenizer.decode(ids) == library.decode(ids), text


def test_documents_keep_rows_and_columns(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "of the", None), (3, "of the", None), (4, "word " * 30_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = P.encode_documents(docs, P.default_model(), decoded=True)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded_text"]
    found = sorted((r.doc_id, r.token_ids, r.decoded_text) for r in out.collect())
    assert found == sorted((i, library.encode(t or ""), t or "") for i, t, _ in rows)
    assert P.encode_documents(docs.limit(0), P.default_model()).count() == 0


def test_slots_are_a_permutation_of_any_size():
    for count in (1, 2, 3, 17, 256, 1000, 4097):
        slots = T.slots(np.arange(count), count, key=5)
        assert sorted(slots) == list(range(count))
    assert list(T.slots(np.arange(1000), 1000, 5)) != list(T.slots(np.arange(1000), 1000, 6))


def test_training_files_hold_every_token_in_slot_order(spark, library, scratch):
    rnd = random.Random(1)
    texts = [None, "", "  two  gaps "] + [" ".join(rnd.choices(["the", "of", "ing", "é"], k=rnd.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    common = T.common_tokens(docs, P.default_model())
    sequences = T.pack_documents(docs, P.default_model(), 16, common)
    path = f"{scratch}/order"
    index = T.write_training_order(sequences, path, 9, 10, common).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index))) and {r.position for r in index} <= set(range(10))
    records = list(T.read_from(path, 0, 16, 10))
    assert [hashlib.sha256(r.tobytes()).hexdigest() for r in records] == [r.tokens_sha256 for r in index]
    assert (next(T.read_from(path, 23, 16, 10)) == records[23]).all()
    held = np.concatenate([r[: i.n_tokens] for r, i in zip(records, index, strict=True)])
    wanted = [t for text in texts if text for t in [*library.encode(text), library.eos_id()]]
    assert sorted(held.tolist()) == sorted(wanted)
    assert {d for r in index for d in r.doc_ids} == {i for i, t in enumerate(texts) if t}


def test_no_documents_give_no_files(spark, scratch):
    empty = T.pack_documents(spark.createDataFrame([], "doc_id long, text string"), P.default_model(), 16)
    assert T.write_training_order(empty, f"{scratch}/none", 1, 10).count() == 0
    assert list(T.read_from(f"{scratch}/none", 0, 16, 10)) == []
