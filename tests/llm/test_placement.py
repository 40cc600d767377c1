"""Shard placement, and revisits joined to earlier responses."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import revisits as R
from tessera.llm import shard_placement as S


def test_slots_are_shared_evenly_and_few_move_when_a_shard_leaves():
    shards = {f"s{i}": 1.0 for i in range(10)}
    before = S.fill_slots(shards, 10_007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    after = S.fill_slots({k: v for k, v in shards.items() if k != "s3"}, 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != "s3")
    assert moved < 0.15 * 10_007
    heavy = Counter(S.fill_slots({"a": 3.0, "b": 1.0}, 10_007))
    assert abs(heavy["a"] - 3 * heavy["b"]) < 10
    for bad in ({}, {"a": 0.0}):
        with pytest.raises(ValueError):
            S.fill_slots(bad)
    with pytest.raises(ValueError):
        S.fill_slots(shards, 100)


def test_slots_equal_whole_preference_lists():
    shards, slots = [f"s{i}" for i in range(7)], 101
    prefer = {}
    for name in shards:
        first, step = xxhash.xxh3_64_intdigest(name, 1) % slots, xxhash.xxh3_64_intdigest(name, 2) % (slots - 1) + 1
        prefer[name] = [(first + i * step) % slots for i in range(slots)]
        assert sorted(prefer[name]) == list(range(slots))
    owners: dict[int, str] = {}
    while len(owners) < slots:
        for name in shards[: slots - len(owners)]:
            owners[next(p for p in prefer[name] if p not in owners)] = name
    assert S.fill_slots(dict.fromkeys(shards, 1.0), slots) == [owners[i] for i in range(slots)]


def test_rows_keep_their_columns_and_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(i % 50, "x") for i in range(200)] + [(None, "x")], "id long, shard string")
    out = S.place_rows(df, S.fill_slots({"a": 1.0, "b": 1.0}, 101), F.col("id"))
    assert out.count() == 201 and set(out.columns) == {"id", "shard", "slot"}
    assert S.place_rows(df.limit(0), ["a"], F.col("id")).count() == 0
    assert out.groupBy("id").agg(F.count_distinct("shard").alias("n")).where("n != 1").count() == 0


def test_canonical_urls(spark):
    same = ["http://www.A.example.com/x/?b=2&a=1#top", "https://a.example.com:443/x?a=1&utm_source=f&b=2", " HTTP://a.example.com/x?b=2&a=1&ref=q"]
    other = ["https://a.example.com/X?a=1&b=2", "https://a.example.com/x"]
    urls = spark.createDataFrame([(u,) for u in same + other], "url string")
    found = [r[0] for r in urls.select(R.canonical_url(F.col("url"))).collect()]
    assert set(found[:3]) == {"a.example.com/x?a=1&b=2"} and len(set(found)) == 3


def test_revisits_take_the_latest_earlier_response(spark):
    rnd = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):  # made-up captures; one page has most of them
        page = "http://a.example.com/" if i % 3 else f"http://b.example.com/{i % 9}"
        full = rnd.random() < 0.3
        headers = {"etag": rnd.choice(["1", "W/2"]), "x-own": "old" if full else "new", "date": str(i)}
        at = start + dt.timedelta(minutes=rnd.randrange(200))
        rows.append((i, page, at, 200 if full else 304, headers, f"c{i}" if full else None))
    rows += [(900, None, start, 304, {}, None), (901, "http://a.example.com", None, 304, None, None),
             (902, "http://c.example.com", start, 304, None, None), (903, "http://a.example.com", start, 404, {}, None)]
    schema = "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, content_sha256 string"
    captures = spark.createDataFrame(rows, schema)
    found = {r.capture_id: r for r in R.resolve_revisits(captures).collect()}
    wanted = [r for r in rows if r[3] == 304 and r[1] and r[2]]
    assert set(found) == {r[0] for r in wanted}
    for i, url, at, _, headers, _ in wanted:
        earlier = [r for r in rows if r[3] == 200 and r[1].rstrip("/") == url.rstrip("/") and r[2] < at]
        got = found[i]
        if not earlier:
            assert (got.state, got.response_id) == ("missing", None)
            continue
        last = max(earlier, key=lambda r: (r[2], r[0]))
        assert got.response_id == last[0]
        if headers["etag"] == last[4]["etag"]:
            assert (got.state, got.content_sha256) == ("resolved", last[5])
            assert got.headers == {**last[4], "date": headers["date"], "etag": headers["etag"]}
        else:
            assert (got.state, got.content_sha256, got.headers) == ("changed", None, headers)
    assert R.resolve_revisits(captures.limit(0)).count() == 0
