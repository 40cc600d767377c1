"""Order-independent sums and means of floating-point money columns.

A double sum depends on the order rows are added in, so the same query can
differ in its last bits between runs with different partitioning. Summing in
decimal is exact, so the result is the same on any cluster shape; the total
is turned back into a double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for money with up to ten decimals and totals up to 10^18.
SUM_TYPE = "decimal(28,10)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column, computed exactly in decimal, returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(SUM_TYPE)).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values of a double column, via an exact sum."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)
