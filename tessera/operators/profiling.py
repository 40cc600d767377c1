"""How filled, varied and uneven the columns of tables are."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, FloatType, MapType, StructType


def _exact_text(name: str, kind: DataType) -> Column:
    """A text that is equal for equal values of a column only."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, (DoubleType, FloatType)):
        value = value + F.lit(0).cast(kind)  # -0.0 equals 0.0
    return value.cast("string")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column of each table, also of empty ones.

    Columns: ``table_name``, ``column_name``, ``row_count``, ``nulls``,
    ``distinct_values``, ``top_count`` (rows with the most frequent value) and
    ``padded`` (rows whose text begins or ends with a space). Missing values are
    no values; lists are equal if they hold equal elements in the same order.

    Rows are counted for each value of each column in one pass over each table.
    Each task adds up its own before the shuffle, so a value that most rows have is
    no burden.
    """
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    parts = []
    for table, df in tables.items():
        fields = [F.struct(F.lit(f.name).alias("c"), _exact_text(f.name, f.dataType).alias("v")) for f in df.schema]
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*fields)).alias("column_name", "value")))
    counts = reduce(DataFrame.union, parts).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    value, n = F.col("value"), F.col("n")
    spaced = value.startswith(" ") | value.endswith(" ")
    measures = {
        "row_count": F.sum(n),
        "nulls": F.sum(F.when(value.isNull(), n)),
        "distinct_values": F.count(value),
        "top_count": F.max(F.when(value.isNotNull(), n)),
        "padded": F.sum(F.when(spaced, n)),
    }
    found = counts.groupBy("table_name", "column_name").agg(*(m.alias(k) for k, m in measures.items()))
    columns = counts.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return columns.join(found, ["table_name", "column_name"], "left").fillna(0, list(measures))
