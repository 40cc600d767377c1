"""Row-level changes as pure functions from DataFrames to a table's next state.

Semantics follow the usual lakehouse MERGE/UPDATE/DELETE rules:

* A condition that evaluates to NULL changes nothing (``coalesce(cond, false)``).
* Every assignment reads the old row, so all assignments of one change are
  applied in a single projection and cast to the target's column types.
* A match is found with a presence flag from the join, not from key
  nullness, because the target may hold NULL keys. NULL keys never match, so
  such source rows are inserted and such target rows pass through untouched.
* Several source rows matching one target row is an error; it is detected
  inside the job with ``raise_error``, costing no extra pass.

Target rows with a NULL key are split off before the join and unioned back:
they can never match, and in a hash-partitioned join they would all land in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COL = "_change"
INSERTED, UPDATED, DELETED, COPIED = "inserted", "updated", "deleted", "copied"


def _expr(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.expr(v)
    return F.lit(v)


def _is_true(cond) -> Column:
    return F.coalesce(_expr(cond), F.lit(False))


def delete_rows(df: DataFrame, condition) -> DataFrame:
    """Rows where ``condition`` is not true (NULL keeps the row)."""
    return df.filter(~_is_true(condition))


def update_rows(df: DataFrame, condition, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns to literals or SQL expressions of the old row where ``condition`` holds."""
    hit = _is_true(condition) if condition is not None else F.lit(True)
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, _expr(assignments[c]).cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def update_flagged(df: DataFrame, condition, assignments: Mapping[str, object]) -> DataFrame:
    """Like :func:`update_rows`, with a change column marking updated rows."""
    hit = _is_true(condition) if condition is not None else F.lit(True)
    # The flag is taken from the old row, before any assignment replaces a column.
    flagged = df.withColumn(CHANGE_COL, F.when(hit, F.lit(UPDATED)).otherwise(F.lit(COPIED)))
    return update_rows(flagged, F.col(CHANGE_COL) == UPDATED, assignments)


def add_missing_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Append typed NULL columns for every column of ``like`` missing from ``df``."""
    have = set(df.columns)
    extra = [F.lit(None).cast(t).alias(c) for c, t in like.dtypes if c not in have]
    return df.select("*", *extra) if extra else df


@dataclass(frozen=True)
class MergeSpec:
    """What a MERGE does; any clause may be absent.

    ``update`` and ``insert`` are either ``"*"`` (all target columns from the
    source columns of the same name) or a mapping from target column to a SQL
    expression / Column over ``t.<col>`` (target) and ``s.<col>`` (source).
    Insert columns not listed are NULL.
    """

    on: Sequence[str]
    update: Mapping[str, object] | str | None = None
    update_condition: object | None = None
    delete_matched: bool = False
    insert: Mapping[str, object] | str | None = None
    evolve_schema: bool = False
    source_unique: bool = False


def merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """The target's next state after a MERGE, with a change column.

    The change column ``_change`` marks each output row as inserted, updated
    or copied; deleted rows are dropped. Callers project it away or use it for
    metrics.

    Planned as joins that each have the source, or less, on one side: target
    rows are left-joined to the source (updated, deleted or copied), the keys
    that match are found with a semi join, and source rows without one of them
    are inserted. So a source that fits a broadcast leaves the table where it
    is. The planner must know the source's size for that: pass a table that was
    written to files, not the result of an aggregation.
    """
    keys = list(spec.on)
    if spec.evolve_schema:
        target = add_missing_columns(target, source)
    tcols = target.columns
    ttypes = dict(target.dtypes)

    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    t_null = target.filter(key_null)
    t_keyed = target.filter(~key_null)

    src = source
    if not spec.source_unique:
        src = src.withColumn("_s_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    src = src.withColumn("_s_present", F.lit(True))

    def on(left: str, right: str) -> Column:
        cond = None
        for k in keys:
            c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
            cond = c if cond is None else cond & c
        return cond

    joined = t_keyed.alias("t").join(src.alias("s"), on("t", "s"), "left")
    matched = F.col("s._s_present").isNotNull()
    if not spec.source_unique:
        matched = F.when(
            matched & (F.col("s._s_n") > 1),
            F.raise_error(F.lit("MERGE: several source rows match one target row")),
        ).otherwise(matched)

    upd_hit = matched
    if spec.update is not None and spec.update_condition is not None:
        upd_hit = matched & _is_true(spec.update_condition)
    do_update = upd_hit if spec.update is not None else F.lit(False)
    do_delete = matched if spec.delete_matched else F.lit(False)
    if spec.update is not None and spec.delete_matched:
        do_delete = matched & ~upd_hit

    def update_value(c: str) -> Column:
        if spec.update == "*":
            return F.col(f"s.{c}") if c in source.columns else F.col(f"t.{c}")
        if c in spec.update:
            return _expr(spec.update[c])
        return F.col(f"t.{c}")

    out_cols = []
    for c in tcols:
        v = F.col(f"t.{c}")
        if spec.update is not None:
            v = F.when(do_update, update_value(c)).otherwise(v)
        out_cols.append(v.cast(ttypes[c]).alias(c))
    change = F.when(do_delete, F.lit(DELETED)).when(do_update, F.lit(UPDATED)).otherwise(F.lit(COPIED))
    kept = joined.select(*out_cols, change.alias(CHANGE_COL)).filter(F.col(CHANGE_COL) != DELETED)
    result = kept.unionByName(t_null.withColumn(CHANGE_COL, F.lit(COPIED)))

    if spec.insert is not None:

        def insert_value(c: str) -> Column:
            if spec.insert == "*":
                return F.col(f"s.{c}") if c in source.columns else F.lit(None)
            if c in spec.insert:
                return _expr(spec.insert[c])
            return F.lit(None)

        target_keys = t_keyed.select(*keys).join(source.select(*keys), keys, "left_semi").alias("tk")
        unmatched = src.alias("s").join(target_keys, on("s", "tk"), "left_anti")
        inserted = unmatched.select(
            *[insert_value(c).cast(ttypes[c]).alias(c) for c in tcols], F.lit(INSERTED).alias(CHANGE_COL)
        )
        result = result.unionByName(inserted)
    return result


def upsert(target: DataFrame, source: DataFrame, on: Sequence[str], evolve_schema: bool = False,
           source_unique: bool = False) -> DataFrame:
    """Replace matched rows with the source row, insert unmatched source rows."""
    return merge(target, source, MergeSpec(on=on, update="*", insert="*", evolve_schema=evolve_schema,
                                           source_unique=source_unique))


def merge_delete_target_only(target: DataFrame, source: DataFrame, target_condition) -> DataFrame:
    """MERGE ... WHEN MATCHED THEN DELETE with a condition on the target alone.

    Every target row meeting the condition matches every source row, so it is
    deleted when the source has at least one row; otherwise nothing changes.
    The emptiness probe reads at most one source row.
    """
    has_source = source.limit(1).count() > 0
    if not has_source:
        return target.withColumn(CHANGE_COL, F.lit(COPIED))
    hit = _is_true(target_condition)
    return target.filter(~hit).withColumn(CHANGE_COL, F.lit(COPIED))


def merge_delete_matching(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete target rows whose key matches any source row (duplicates allowed)."""
    return target.join(source.select(*on), list(on), "left_anti").withColumn(CHANGE_COL, F.lit(COPIED))
