"""Texts with their middle moved to the end, against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tessera.llm import infilling as I


def plain_version(doc_id: int | None, text: str | None, share: int = 100) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [7, I.AT_ONCE])
def test_batches_equal_the_plain_version_and_come_back(monkeypatch, at_once):
    monkeypatch.setattr(I, "AT_ONCE", at_once)
    rnd = random.Random(6)
    parts = ["a", "\n", "\n\n", "é", "🙂", "<", "P>", "M", ">", "<S", "word ", "\r"]
    texts = [None, "", "\n", "x<P>y\n", "<", "P>"] + ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(600)]
    ids = [None, *range(len(texts) - 1)]
    whole = pa.array(["other", *texts])[1:]  # a part of a longer column
    for share in (100, 40):
        new = I.rearranged(whole, ids, 7, share, 50)
        found = list(zip(*(column.to_pylist() for column in new), strict=True))
        assert found == [plain_version(i, t, share) for i, t in zip(ids, texts, strict=True)]
        assert I.restored(new[4], new[1]).to_pylist() == [t or "" for t in texts]
    with pytest.raises(ValueError):
        I.restored(pa.array(["no marker"]), pa.array(["psm"]))


def test_documents_keep_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "one\ntwo\n", None), (3, "one\ntwo\n", None), (None, "a\nb", "y"), (4, "long line\n" * 60_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = I.restore_texts(I.fill_in_middle(docs))
    assert out.columns == ["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars", "output", "restored"]
    found = sorted(map(tuple, out.drop("text").collect()), key=str)
    assert found == sorted(((i, *plain_version(i, t), t or "") for i, t, _ in rows), key=str)
    assert I.restore_texts(I.fill_in_middle(docs.limit(0))).count() == 0
