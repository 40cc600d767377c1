"""Choosing one whole row per key.

``dropDuplicates(keys)`` keeps an arbitrary row per key. When the survivor
must be chosen by a rule, the rule is encoded as a struct of sort keys and
the row as the struct's tail; ``min`` over that struct per key picks the
survivor. This is a plain aggregation: partial results are combined before
the shuffle, so a hot key costs one row per map task, not all its rows in one
task, and no window sort over the whole table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MAX = 9223372036854775807


def wall_clock_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, from its fields.

    Converting through the session time zone would reorder wall-clock times
    inside a daylight-saving gap; field arithmetic involves no zone.
    """
    day = F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return day + clock + seconds


def descending_nulls_low(col: Column | str, kind: str) -> Column:
    """A sort key that puts larger values first and NULL last.

    For use inside a struct compared with ``min``: timestamps and dates map to
    negated epoch numbers, NULL to the largest long.
    """
    c = F.col(col) if isinstance(col, str) else col
    if kind == "timestamp":
        num = F.unix_micros(c)
    elif kind == "timestamp_ntz":
        num = wall_clock_micros(c)
    elif kind == "date":
        num = F.unix_date(c).cast("long")
    else:
        num = c.cast("long")
    return F.coalesce(-num, F.lit(_LONG_MAX))


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the row whose ``order`` struct is smallest.

    ``order`` lists sort keys in priority: expressions, or names of columns in
    ascending order, which then travel once and not again with the row. Every
    other column follows as a final tie-breaker, so the choice is deterministic
    and identical repeats collapse into one candidate.
    """
    named = [o for o in order if isinstance(o, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    ranked = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ranked, *rest)).alias("_best"))
    return best.select(*(c if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` then by all other columns.

    NULL sorts lowest in every position. Uses ``max`` over a struct, where
    Spark orders NULL fields below any value.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in list(order_cols) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order_cols) + rest]).select(*df.columns)
