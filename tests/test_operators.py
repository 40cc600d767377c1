"""Hierarchy walks, global positions and keyed choices against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.dedup import descending_nulls_low, latest_per_key, pick_one_per_key
from tessera.operators.hierarchy import chain_tops, descendant_counts
from tessera.operators.ordering import with_global_position
from tessera.operators.reshape import melt, melt_stack, pivot_sum


def brute_tops(parent):
    out = {}
    for n in parent:
        seen, cur, steps = {n}, n, 0
        while True:
            p = parent[cur]
            if p is None:
                out[n] = (cur, steps)
                break
            if p not in parent or p in seen:
                out[n] = (None, None)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def brute_reports(parent):
    children = {}
    for n, p in parent.items():
        if p in parent:
            children.setdefault(p, set()).add(n)
    out = {}
    for m, kids in children.items():
        if not (kids - {m}):
            continue
        seen, stack = set(), list(kids)
        while stack:
            c = stack.pop()
            if c in seen:
                continue
            seen.add(c)
            stack.extend(children.get(c, ()))
        out[m] = (len(kids - {m}), len(seen - {m}))
    return out


def hierarchy_rows():
    # A tree, a dangling manager, a 3-cycle with a tail, and a self-loop.
    parent = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 99, 8: 7, 10: 12, 11: 10, 12: 11, 13: 10, 20: 20, 21: 20}
    rows = [(k, v) for k, v in parent.items()] + [(4, 2), (6, 5)]  # exact repeats
    return parent, rows


def test_chain_tops_matches_brute_force(spark):
    parent, rows = hierarchy_rows()
    df = spark.createDataFrame(rows, "employee_id bigint, manager_id bigint")
    got = {r.node: (r.top, r.depth) for r in chain_tops(df).collect()}
    assert got == brute_tops(parent)


def test_descendant_counts_match_brute_force(spark):
    parent, rows = hierarchy_rows()
    df = spark.createDataFrame(rows, "employee_id bigint, manager_id bigint")
    got = {r.node: (r.direct, r.all) for r in descendant_counts(df).collect()}
    assert got == brute_reports(parent)


def test_random_forest_of_managers(spark):
    rnd = random.Random(3)
    parent = {1: None}
    for i in range(2, 300):
        parent[i] = rnd.choice([None] + list(range(1, i)) * 3)
    df = spark.createDataFrame(list(parent.items()), "employee_id bigint, manager_id bigint")
    got = {r.node: (r.top, r.depth) for r in chain_tops(df).collect()}
    assert got == brute_tops(parent)
    got = {r.node: (r.direct, r.all) for r in descendant_counts(df).collect()}
    assert got == brute_reports(parent)


def test_global_position_is_gap_free_and_ordered(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(2000)] + [(7, "a")] * 5
    df = spark.createDataFrame(data, "k int, s string").repartition(7)
    out = with_global_position(df, [F.col("k").asc(), F.col("s").asc_nulls_first()]).collect()
    assert [r.position for r in out] == list(range(1, len(data) + 1))
    key = [(r.k, "" if r.s is None else "~" + r.s) for r in out]
    assert key == sorted(key)


def test_pick_one_per_key_prefers_latest_non_null(spark):
    t = dt.datetime(2022, 1, 1)
    rows = [
        ("o1", None, "b"), ("o1", t, "z"), ("o1", t, "a"), ("o1", t, "a"),
        ("o2", None, "c"), ("o2", None, "b"),
    ]
    df = spark.createDataFrame(rows, "id string, ts timestamp_ntz, s string")
    out = pick_one_per_key(df, ["id"], [descending_nulls_low("ts", "timestamp_ntz"), F.col("s")])
    assert sorted(map(tuple, out.collect())) == [("o1", t, "a"), ("o2", None, "b")]
    latest = latest_per_key(df, ["id"], ["ts"])
    assert sorted(map(tuple, latest.collect())) == [("o1", t, "z"), ("o2", None, "c")]


def test_descending_key_is_exact_for_local_timestamps(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; the key must not care.
        a, b = dt.datetime(2021, 3, 14, 2, 30, 0, 5), dt.datetime(2021, 3, 14, 3, 10)
        df = spark.createDataFrame([(a,), (b,)], "ts timestamp_ntz")
        keys = [r.k for r in df.select(descending_nulls_low("ts", "timestamp_ntz").alias("k")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert keys[0] - keys[1] == 40 * 60 * 1_000_000 - 5
    assert -keys[1] == int((b - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def test_pivot_and_unpivot_round_trip(spark):
    rows = [(m, ind, float(m)) for m in range(1, 13) for ind in ("Profit", "Revenue") if (m, ind) != (11, "Revenue")]
    df = spark.createDataFrame(rows, "Month int, Indicator string, Amount float")
    wide = pivot_sum(df, "Indicator", "Month", "Amount", values=list(range(1, 13)))
    assert wide.count() == 2 and len(wide.columns) == 13
    assert wide.filter("Indicator = 'Revenue'").select("11").collect()[0][0] is None
    long = melt(wide, ["Indicator"], [str(m) for m in range(1, 13)], "Month", "Amount")
    assert long.count() == 24 and dict(long.dtypes)["Month"] == "string"
    stacked = melt_stack(wide, ["Indicator"], [str(m) for m in range(1, 13)], "Month", "Amount")
    assert sorted(map(tuple, stacked.collect()), key=repr) == sorted(map(tuple, long.collect()), key=repr)
    assert melt(wide, ["Indicator"], [str(m) for m in range(1, 13)], drop_nulls=True).count() == 23


def test_long_chain_counts_every_descendant(spark):
    parent = {1: None, **{i: i - 1 for i in range(2, 41)}, 100: 40, 101: 40}
    df = spark.createDataFrame(list(parent.items()), "employee_id bigint, manager_id bigint")
    got = {r.node: (r.direct, r.all) for r in descendant_counts(df).collect()}
    assert got == brute_reports(parent)
    assert got[1] == (1, 41)


def test_long_cycle_with_trees_is_counted_without_pairs(spark):
    # 0 -> 1 -> ... -> 299 -> 0, three reports below each of the first five, and a chain below one of those.
    rows = [(i, (i + 1) % 300) for i in range(300)]
    rows += [(1000 + 10 * i + j, i) for i in range(5) for j in range(3)] + [(2000, 1000), (2001, 2000)]
    found = {r.node: (r.direct, r["all"]) for r in descendant_counts(
        spark.createDataFrame(rows, "employee_id long, manager_id long")
    ).collect()}
    assert found[0] == (4, 316) and found[150] == (1, 316)
    assert found[1000] == (1, 2) and found[2000] == (1, 1) and 1001 not in found
