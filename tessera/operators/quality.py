"""Rule checks that split a table into clean and quarantined rows in one pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REASONS_COL = "_reasons"
QUALITY_COL = "_quality"


def with_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Adds an array of the reason codes whose rule is broken (true) by each row.

    A rule evaluating to NULL is not broken.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules.items()]
    return df.withColumn(REASONS_COL, F.filter(F.array(*flags), lambda x: x.isNotNull()))


@dataclass
class CheckedTable:
    """Where a rule check wrote its output."""

    spark: SparkSession
    path: str
    columns: list[str]

    @property
    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def clean(self) -> DataFrame:
        return self._rows.filter(F.col(QUALITY_COL) == "clean").select(*self.columns)

    def quarantine(self) -> DataFrame:
        """Failing rows with their reason codes."""
        return self._rows.filter(F.col(QUALITY_COL) == "quarantine").select(*self.columns, REASONS_COL)

    def failures(self, key: str) -> DataFrame:
        """One row per distinct (key, reason) broken by some row."""
        return self.quarantine().select(key, F.explode(REASONS_COL).alias("reason")).distinct()

    def reason_counts(self) -> DataFrame:
        """Failing rows per reason code."""
        return self.quarantine().select(F.explode(REASONS_COL).alias("reason")).groupBy("reason").count()


def check_rules(df: DataFrame, rules: Mapping[str, Column], path: str) -> CheckedTable:
    """Evaluate ``rules`` once per row and write clean and quarantined rows together.

    The output is partitioned by a quality flag, so the clean table and the
    quarantine table are two folders written by the same single pass.
    """
    checked = with_reasons(df, rules).withColumn(
        QUALITY_COL, F.when(F.size(REASONS_COL) == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy(QUALITY_COL).parquet(path)
    return CheckedTable(df.sparkSession, path, list(df.columns))
