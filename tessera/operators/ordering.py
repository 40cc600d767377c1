"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's ``orderBy``, tagged
with ``monotonically_increasing_id`` (partition index in the high bits), cut
from their lineage with ``checkpoint()`` so both passes see the same rows in
the same partitions, and then offset by the row counts of earlier
partitions. The offsets table has one row per partition, a size bound that
does not grow with the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

_LOW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based gap-free position column first.

    Rows come back in position order. ``order`` should be a total order for a
    deterministic result (identical rows may take either of their positions).
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    low = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), part == F.col("_part")).select(
        (F.col("_off") + low + 1).alias(name), *[F.col(c) for c in df.columns]
    )
    return out


def with_neighbour(
    df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], step: int, name: str
) -> DataFrame:
    """``df`` with ``name``, a struct of ``columns`` from the row before (``step`` -1) or after (1) of the same ``key``.

    It is missing for the first or last row of a key. Like ``lag`` and ``lead``, but
    rows are spread by ``key`` and ``order`` together, so those of a frequent key are
    not brought into one task.
    """
    placed = with_global_position(df, [F.col(key), *order], "_at")
    other = placed.select((F.col("_at") - step).alias("_at"), F.col(key).alias("_key"), F.struct(*columns).alias(name))
    same = F.col("_key").eqNullSafe(F.col(key)) & F.col(name).isNotNull()
    return placed.join(other, "_at", "left").select(*df.columns, F.when(same, F.col(name)).alias(name))
