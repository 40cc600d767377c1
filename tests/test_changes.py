"""Row-level change rules on small hand-built tables, checked against a Python model."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.operators.changes import CHANGE_COL, MergeSpec

SCHEMA = "id bigint, name string, price double"


def rows(df):
    return sorted((tuple(r) for r in df.drop(CHANGE_COL).collect()), key=repr)


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None)], SCHEMA)
    out = changes.delete_rows(df, F.col("name") == "a")
    assert rows(out) == rows(df.filter("id != 1"))
    out = changes.delete_rows(df, "price > 1.5")
    assert sorted(r[0] for r in rows(out)) == [1, 3]


def test_update_reads_the_old_row_and_casts(spark):
    df = spark.createDataFrame([(1, "a", 100.5), (2, "b", 10.0), (3, None, None)], SCHEMA)
    out = changes.update_rows(df, "id = 1", {"name": "'renamed'", "price": F.col("price") * 1.2})
    got = {r.id: (r.name, r.price) for r in out.collect()}
    assert got[1] == ("renamed", pytest.approx(120.6))
    assert got[2] == ("b", 10.0) and got[3] == (None, None)
    assert dict(out.dtypes)["price"] == "double"


def test_upsert_with_null_and_duplicate_target_keys(spark):
    target = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a-copy", 1.5), (None, "orphan", 9.0), (2, "b", 2.0)], SCHEMA
    )
    source = spark.createDataFrame([(1, "A", 10.0), (3, "C", 30.0), (None, "new-null", 5.0)], SCHEMA)
    out = changes.merge(target, source, MergeSpec(on=["id"], update="*", insert="*"))
    got = sorted(((r.id, r.name, r.price, r[CHANGE_COL]) for r in out.collect()), key=repr)
    assert got == sorted(
        [
            (1, "A", 10.0, "updated"),
            (1, "A", 10.0, "updated"),
            (2, "b", 2.0, "copied"),
            (3, "C", 30.0, "inserted"),
            (None, "orphan", 9.0, "copied"),
            (None, "new-null", 5.0, "inserted"),
        ],
        key=repr,
    )


def test_several_source_rows_for_one_target_row_fail(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1.0), (1, "y", 2.0)], SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        changes.merge(target, source, MergeSpec(on=["id"], update="*", insert="*")).collect()


def test_unmatched_duplicate_source_rows_are_all_inserted(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    source = spark.createDataFrame([(5, "x", 1.0), (5, "x", 1.0)], SCHEMA)
    out = changes.merge(target, source, MergeSpec(on=["id"], update="*", insert="*"))
    assert sorted(r.id for r in out.collect()) == [1, 5, 5]


def test_listed_columns_and_insert_without_key(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA)
    source = spark.createDataFrame([(2, "B", 20.0), (3, "C", 30.0)], SCHEMA)
    spec = MergeSpec(on=["id"], update={"name": "s.name"}, insert={"name": "s.name", "price": "s.price"})
    got = rows(changes.merge(target, source, spec))
    assert got == sorted([(1, "a", 1.0), (2, "B", 2.0), (None, "C", 30.0)], key=repr)


def test_conditional_update_and_matched_delete(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], SCHEMA)
    source = spark.createDataFrame([(1, "A", 0.5), (2, "B", 9.0)], SCHEMA)
    spec = MergeSpec(on=["id"], update="*", update_condition="s.price > t.price", delete_matched=True)
    assert rows(changes.merge(target, source, spec)) == [(2, "B", 9.0), (3, "c", 3.0)]


def test_target_only_delete_condition_needs_a_source_row(spark):
    target = spark.createDataFrame([(None, "x", 1.0), (1, "a", 1.0)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    cond = F.col("id").isNull()
    assert len(rows(changes.merge_delete_target_only(target, empty, cond))) == 2
    assert rows(changes.merge_delete_target_only(target, target, cond)) == [(1, "a", 1.0)]


def test_schema_evolution_adds_typed_null_column(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA)
    source = spark.createDataFrame([(2, "B", 2.5, "active")], SCHEMA + ", status string")
    out = changes.merge(target, source, MergeSpec(on=["id"], update="*", insert="*", evolve_schema=True))
    assert dict(out.dtypes)["status"] == "string"
    assert rows(out) == [(1, "a", 1.0, None), (2, "B", 2.5, "active")]


def _model_upsert(target, source):
    src = {k: v for k, v in source}
    out = [(k, src[k]) if k is not None and k in src else (k, v) for k, v in target]
    keys = {k for k, _ in target}
    out += [(k, v) for k, v in source if k is None or k not in keys]
    return sorted(out, key=repr)


KEYS = st.one_of(st.none(), st.integers(0, 6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(KEYS, st.integers(0, 99)), max_size=8),
    source=st.lists(st.tuples(KEYS, st.integers(0, 99)), max_size=6, unique_by=lambda r: r[0]),
)
def test_upsert_agrees_with_a_python_model(spark, target, source):
    schema = "k bigint, v bigint"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    out = changes.merge(t, s, MergeSpec(on=["k"], update="*", insert="*"))
    got = sorted((tuple(r) for r in out.drop(CHANGE_COL).collect()), key=repr)
    assert got == _model_upsert(target, source)
    # Upserting with non-NULL keys twice changes nothing the second time.
    s2 = s.filter("k IS NOT NULL")
    once = changes.merge(t, s2, MergeSpec(on=["k"], update="*", insert="*")).drop(CHANGE_COL)
    twice = changes.merge(once, s2, MergeSpec(on=["k"], update="*", insert="*")).drop(CHANGE_COL)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_update_flag_uses_the_old_row(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA)
    out = changes.update_flagged(df, "name = 'a'", {"name": "'z'"})
    got = {r.id: (r.name, r[CHANGE_COL]) for r in out.collect()}
    assert got == {1: ("z", "updated"), 2: ("b", "copied")}
