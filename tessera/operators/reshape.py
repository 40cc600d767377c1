"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "variable",
    value_col: str = "value",
    drop_nulls: bool = False,
) -> DataFrame:
    """One output row per input row and value column, NULL cells kept.

    Runs as a single ``Expand`` with no shuffle. The name column is text;
    value columns are widened to a common type.
    """
    out = df.unpivot(list(ids), list(values), name_col, value_col)
    if drop_nulls:
        out = out.filter(F.col(value_col).isNotNull())
    return out


def melt_stack(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "variable",
    value_col: str = "value",
) -> DataFrame:
    """The same result as :func:`melt`, through the SQL ``stack`` generator."""
    pairs = ", ".join(f"'{v}', `{v}`" for v in values)
    return df.select(*ids, F.expr(f"stack({len(values)}, {pairs}) AS (`{name_col}`, `{value_col}`)"))


def pivot_sum(
    df: DataFrame,
    key: str | Sequence[str],
    pivot_col: str,
    value_col: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Sum of ``value_col`` per key with one column per pivot value.

    With ``values`` given, no discovery job runs and the column order is the
    caller's; otherwise Spark discovers the distinct values first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(pivot_col, list(values)) if values is not None else grouped.pivot(pivot_col)
    return pivoted.sum(value_col)
