"""Versioned tables: versions, schema per version, restore, retention, resume."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import MergeSpec
from tessera.operators.snapshots import VersionedTable, VersionExpiredError
from tessera.plans import products as P

SCHEMA = "id bigint, name string, price double"
T0 = dt.datetime(2024, 1, 1)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_versions_keep_their_own_columns(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.create(SCHEMA, at=T0)
    assert not t.create(SCHEMA, at=T0)
    t.overwrite(spark.createDataFrame([(i, f"p{i}", float(i)) for i in range(1, 6)], SCHEMA), at=T0)
    t.delete(F.col("id") >= 4, at=T0)
    t.overwrite(t.read().select("id", "name"), at=T0)
    assert t.read().columns == ["id", "name"]
    assert t.read(2).columns == ["id", "name", "price"]
    assert ids(t.read("1")) == [1, 2, 3, 4, 5]
    assert ids(t.read(2)) == [1, 2, 3]
    assert t.read(0).count() == 0
    h = t.history().collect()
    assert [r.version for r in h] == [3, 2, 1, 0]
    assert [r.operation for r in h] == ["WRITE", "DELETE", "WRITE", "CREATE TABLE"]


def test_restore_adds_a_version_and_may_be_empty(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.create(SCHEMA, at=T0)
    src = spark.createDataFrame([(i, f"p{i}", 1.0) for i in range(6)], SCHEMA)
    t.merge(src, MergeSpec(on=["id"], update="*", insert="*"), at=T0)
    assert t.restore(0, at=T0) == 2 and t.read().count() == 0
    assert t.restore(1, at=T0) == 3 and t.read().count() == 6
    assert {r.version: (r.inserted, r.updated, r.rows_after) for r in t.history().collect()} == {
        0: (0, 0, 0), 1: (6, 0, 6), 2: (0, 0, 0), 3: (6, 0, 6),
    }


def test_append_keeps_repeats(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    df = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    t.overwrite(df, at=T0)
    t.add(df.union(df), at=T0)
    assert ids(t.read()) == [1, 1, 1]


def test_retention_removes_only_expired_versions(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.create(SCHEMA, at=T0)
    for day in range(1, 5):
        t.overwrite(spark.createDataFrame([(day, "x", 1.0)], SCHEMA), at=T0 + dt.timedelta(days=10 * day))
    with pytest.raises(ValueError):
        t.retain(f"{scratch}/no", 10, now=T0 + dt.timedelta(days=45))
    t = t.retain(f"{scratch}/kept", 168, now=T0 + dt.timedelta(days=31))
    readable = {r.version: r.readable for r in t.readable_versions().collect()}
    # Run on day 31: versions superseded before day 24 (by day-10 and day-20 commits) expire.
    assert readable == {0: False, 1: False, 2: True, 3: True, 4: True}
    with pytest.raises(VersionExpiredError):
        t.read(1)
    assert ids(t.read()) == [4]
    assert len(t.history().collect()) == 5


def test_replay_resumes_without_applying_a_batch_twice(spark, scratch):
    products = spark.createDataFrame([(1, "a", "c1", 1.0, "active"), (2, "b", "c1", 2.0, None)],
                                     ", ".join(f"{c} {t}" for c, t in zip(P.PRODUCT_COLUMNS, [
                                         "bigint", "string", "string", "double", "string"])))
    ts = dt.datetime(2021, 1, 5)
    upd_schema = ("batch_id bigint, product_id bigint, product_name string, product_category_name string, "
                  "product_price double, status string, updated_at timestamp_ntz")
    updates = spark.createDataFrame(
        [
            (1, 1, "a1", "c1", 1.5, "active", ts),
            (1, 1, "a0", "c1", 1.4, "active", ts - dt.timedelta(hours=1)),
            (1, None, "ghost", "c9", 0.0, None, ts),  # made-up row with no id
            (2, 3, "new", None, None, None, ts - dt.timedelta(days=30)),
            (3, 1, "a3", "c2", None, None, ts - dt.timedelta(days=60)),
        ],
        upd_schema,
    )
    path = f"{scratch}/catalog"
    first = P.replay_catalog(spark, products, updates.filter("batch_id <= 2"), path)
    assert first.latest_version() == 3
    again = P.replay_catalog(spark, products, updates, path)
    h = again.history().collect()
    assert [r.version for r in h] == [4, 3, 2, 1, 0]
    got = {r.product_id: tuple(r) for r in again.read().collect()}
    assert got[1] == (1, "a3", "c2", None, None)
    assert got[2] == (2, "b", "c1", 2.0, None)
    assert got[3][1] == "new"
    assert spark.read.parquet(f"{path}/_quarantine").count() == 1


def test_added_changes_match_whole_copies_at_every_version(spark, scratch):
    rnd = random.Random(9)
    keyed = VersionedTable(spark, f"{scratch}/keyed", keys=["id"])
    plain = VersionedTable(spark, f"{scratch}/plain", keys=["id"])
    spec = MergeSpec(on=["id"], update="*", insert="*", source_unique=True)
    for t in (keyed, plain):
        t.create(SCHEMA, at=T0)
    for b in range(7):
        batch = spark.createDataFrame([(i, f"b{b}", float(b)) for i in rnd.sample(range(12), 4)], SCHEMA)
        keyed.add(batch, at=T0 + dt.timedelta(days=b + 1))
        plain.merge(batch, spec, at=T0 + dt.timedelta(days=b + 1))

    def rows(table, version=None):
        return sorted(map(tuple, table.read(version).collect()))

    assert all(rows(keyed, v) == rows(plain, v) for v in range(8))
    after = [r.rows_after for r in keyed.history().collect()]
    assert after == [r.rows_after for r in plain.history().collect()] == [len(rows(plain, v)) for v in range(7, -1, -1)]
    keyed.restore(5, at=T0 + dt.timedelta(days=9))
    assert rows(keyed) == rows(plain, 5)
    kept = keyed.retain(f"{scratch}/kept", 168, now=T0 + dt.timedelta(days=12))
    readable = {r.version: r.readable for r in kept.readable_versions().collect()}
    # Version 4 was superseded at day 5, exactly 168 hours before the run, so it stays.
    assert [v for v, ok in sorted(readable.items()) if ok] == [4, 5, 6, 7, 8]
    assert all(rows(kept, v) == rows(plain, v) for v in (4, 5, 6, 7)) and rows(kept) == rows(plain, 5)
    with pytest.raises(VersionExpiredError):
        kept.read(3)


def test_with_an_order_the_greatest_change_counts_at_every_version(spark, scratch):
    schema = "id bigint, name string, rank bigint"
    table = VersionedTable(spark, f"{scratch}/t", ["id"], ["rank"])
    groups = [[(1, "a", 5), (2, "b", None), (3, "c", 1)], [(1, "x", 4), (2, "y", 0), (4, "new", 1)], [(1, "z", 6), (3, "w", None)]]
    state: dict[int, tuple] = {}
    for version, group in enumerate(groups):
        df = spark.createDataFrame(group, schema)
        assert (table.add(df) if version else table.overwrite(df)) == version
        for row in group:
            rank = -1 if row[2] is None else row[2]
            if row[0] not in state or rank > (-1 if state[row[0]][2] is None else state[row[0]][2]):
                state[row[0]] = row
        assert sorted(map(tuple, table.read(version).collect())) == sorted(state.values())


def test_price_history_matches_reading_every_version(spark, scratch):
    products = spark.createDataFrame(
        [(1, "a", "c", 1.0, None), (2, "b", "c", None, None), (3, "c", "c", 3.0, None)],
        "product_id bigint, product_name string, product_category_name string, product_price double, status string",
    )
    ts = dt.datetime(2021, 2, 1)
    updates = spark.createDataFrame(
        [
            (2, 1, "a", "c", 1.0, None, ts),  # same price: no history row
            (2, 2, "b", "c", 5.0, None, ts),
            (5, 1, "a", "c", 2.0, None, ts),
            (5, 1, "a", "c", 9.0, None, ts - dt.timedelta(days=1)),
            (7, 4, "d", "c", 4.0, None, ts),
            (7, None, "x", "c", 0.0, None, ts),
            (9, 2, "b", "c", None, None, ts),
        ],
        "batch_id bigint, product_id bigint, product_name string, product_category_name string, "
        "product_price double, status string, updated_at timestamp_ntz",
    )
    got = sorted(map(tuple, P.price_history(products, updates).collect()), key=repr)
    table = P.replay_catalog(spark, products, updates, f"{scratch}/replay")
    seen, expected = {}, []
    for v in range(1, table.latest_version() + 1):
        for r in table.read(v).collect():
            if r.product_id not in seen or seen[r.product_id] != r.product_price:
                expected.append((r.product_id, v, r.product_price))
            seen[r.product_id] = r.product_price
    assert got == sorted(expected, key=repr)
