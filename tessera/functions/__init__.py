"""Column expressions built from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from tessera.functions.numeric import exact_mean, exact_sum
from tessera.functions.payroll import DEDUCTION_BRACKETS, tiered_deduction
from tessera.functions.temporal import date_text_parts, year_range

__all__ = [
    "DEDUCTION_BRACKETS",
    "date_text_parts",
    "exact_mean",
    "exact_sum",
    "tiered_deduction",
    "year_range",
]
