"""Payroll deduction by salary bracket.

The whole salary is charged at the rate of the bracket it falls in (not a
marginal scheme). Bracket upper bounds are inclusive. The arithmetic runs in
decimal so that bracket edges such as 1412.00 and 1412.01 land on the right
side and the result rounds half up exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deduction brackets: (inclusive upper bound of the salary, rate); the last
# bracket has no upper bound.
DEDUCTION_BRACKETS: tuple[tuple[Decimal | None, Decimal], ...] = (
    (Decimal("1412.00"), Decimal("0.075")),
    (Decimal("2666.68"), Decimal("0.09")),
    (Decimal("4000.03"), Decimal("0.12")),
    (None, Decimal("0.14")),
)

_AMOUNT_TYPE = "decimal(20,6)"


def tiered_deduction(
    salary: Column | str,
    brackets=DEDUCTION_BRACKETS,
    scale: int = 2,
    result_type: str = "decimal(14,2)",
) -> Column:
    """Deduction on ``salary``: one bracket rate on the whole amount.

    NULL salary gives NULL. The bracket list is data, so other schedules can
    be passed in the same shape.
    """
    amount = (F.col(salary) if isinstance(salary, str) else salary).cast(_AMOUNT_TYPE)
    rate = None
    for bound, r in brackets:
        rate_lit = F.lit(r)
        if bound is None:
            rate = rate_lit if rate is None else rate.otherwise(rate_lit)
            break
        cond = amount <= F.lit(bound)
        rate = F.when(cond, rate_lit) if rate is None else rate.when(cond, rate_lit)
    return F.round(amount * rate, scale).cast(result_type)
