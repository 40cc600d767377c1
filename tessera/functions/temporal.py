"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_text_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Year (4 digits), month and day (2 digits) of a date or timestamp as text.

    NULL in gives NULL out. Formatting keeps the time of day out of the day,
    which splitting the text form on '-' would not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy"), F.date_format(c, "MM"), F.date_format(c, "dd")


def year_range(col: Column | str, first_year: int, last_year: int, kind: str = "date") -> Column:
    """``col`` falls in calendar years first_year..last_year, both included.

    Written as a range on the stored column rather than ``year(col)`` so the
    predicate is pushed down to the Parquet scan and prunes row groups.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = dt.date(first_year, 1, 1)
    hi = dt.date(last_year + 1, 1, 1)
    if kind == "date":
        return (c >= F.lit(lo)) & (c < F.lit(hi))
    # Text literals cast to the column's type carry no time-zone shift.
    lo_ts = F.lit(f"{lo.isoformat()} 00:00:00").cast(kind)
    hi_ts = F.lit(f"{hi.isoformat()} 00:00:00").cast(kind)
    return (c >= lo_ts) & (c < hi_ts)
