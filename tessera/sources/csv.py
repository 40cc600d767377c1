"""CSV landing areas: reading with declared schemas and shared options.

Text files carry no types, so every dataset is read with a declared schema;
inference costs an extra pass over the data and guesses differently from one
file to the next. Writers and readers share one option set so a round trip
is lossless: values keep leading and trailing spaces, NULL is written as an
empty unquoted field and an empty string as ``""`` (read back as an empty
string, not NULL), and timestamps keep microseconds.

Large files are split among tasks, so a value must not hold a line break; pass
``{"multiLine": "true"}`` for files whose values do, each of which one task reads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options shared by CSV writers and readers so text survives unchanged.
LOSSLESS_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# Stand-in the parser gives a quoted empty field ("") so it is not confused with
# NULL, which is written as an empty unquoted field; readers turn it back into
# an empty string. It holds NUL characters, which text data does not contain.
_EMPTY_MARK = "\u0000empty\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = [
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in df.dtypes
    ]
    return df.select(*cols)


def _options(options: Mapping[str, str] | None) -> dict[str, str]:
    """The shared options with the caller's; a quote in a value is doubled, whichever the quote is."""
    chosen = {**LOSSLESS_OPTIONS, **(options or {})}
    return {**chosen, "escape": (options or {}).get("escape", chosen["quote"])}


def write_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV files with a header line."""
    opts = _options(options)
    opts.setdefault("emptyValue", 2 * opts["quote"])
    df.write.mode(mode).options(**opts).csv(path)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    enforce_header: bool = True,
) -> DataFrame:
    """Read a CSV folder.

    With ``schema`` the columns are typed as declared and, when
    ``enforce_header`` is set, the header names must match the schema or the
    read fails (``FAILFAST`` on malformed rows too). Without a schema the
    types are inferred, which costs an extra pass over the files.
    """
    opts = {"emptyValue": _EMPTY_MARK, **_options(options)}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
        if enforce_header:
            reader = reader.option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return _restore_empty(reader.csv(path))


def csv_landing_load(
    spark: SparkSession,
    landing_dir: str,
    schemas: Mapping[str, StructType | str],
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """One typed DataFrame per dataset folder ``<landing_dir>/<name>``."""
    return {
        name: csv_scan(spark, f"{landing_dir.rstrip('/')}/{name}", schema, options)
        for name, schema in schemas.items()
    }
