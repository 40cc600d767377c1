"""Landing-to-bronze ingestion and file round trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import new_work_dir
from tessera.sources.csv import csv_landing_load, csv_scan, write_csv
from tessera.sources.tables import read_table

# Declared schemas of the HR landing datasets (column order as in the files).
HR_SCHEMAS: dict[str, str] = {
    "regions": "region_id BIGINT, region_name STRING",
    "countries": "country_id STRING, country_name STRING, region_id BIGINT",
    "departments": "department_id BIGINT, department_name STRING, location_id BIGINT",
    "jobs": "job_id BIGINT, jod_title STRING, min_salary DOUBLE, max_salary DOUBLE",
    "employees": (
        "employee_id BIGINT, first_name STRING, last_name STRING, email STRING, phone_number STRING, "
        "hire_date DATE, job_id BIGINT, salary DOUBLE, manager_id BIGINT, department_id BIGINT"
    ),
    "dependents": (
        "dependent_id BIGINT, first_name STRING, last_name STRING, relationship STRING, employee_id BIGINT"
    ),
}


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    schemas: Mapping[str, str | StructType] = HR_SCHEMAS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every landing dataset with its declared schema and publish it as bronze Parquet.

    Each dataset is written unchanged (no de-duplication, trimming or repair),
    replacing any earlier bronze copy. A dataset whose header does not match
    its schema fails the load. Returns one row per dataset with its row count,
    column count and rows whose first column is NULL, computed from the
    written bronze tables.
    """
    frames = csv_landing_load(spark, landing_dir, schemas, options)
    summaries = []
    for name, df in frames.items():
        out = f"{bronze_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(out)
        bronze = spark.read.parquet(out)
        first = bronze.columns[0]
        summaries.append(
            bronze.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col(first).isNull(), 1)).alias("nulls_in_first_column"),
            ).select(
                F.lit(name.lower()).alias("dataset"),
                "rows",
                F.lit(len(bronze.columns)).alias("columns"),
                "nulls_in_first_column",
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _xxhash_digest(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of whole rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h"))


def csv_roundtrip(
    spark: SparkSession,
    df: DataFrame,
    folder: str,
    verify_inferred: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as CSV with header and quoting and read it back with its own schema.

    ``options`` add to the shared CSV options, such as ``multiLine`` for texts with line breaks.

    With ``verify_inferred`` the folder is also read with type inference, cast
    back to the declared types, and checked against the declared read with a
    row count and an order-independent checksum (both sides aggregated in one
    job, no shuffle of rows). A mismatch raises.
    """
    write_csv(df, folder, options)
    declared = csv_scan(spark, folder, df.schema, options)
    if verify_inferred:
        inferred = csv_scan(spark, folder, options=options)
        recast = inferred.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
        a = _xxhash_digest(declared)
        b = _xxhash_digest(recast).withColumnsRenamed({"n": "n2", "h": "h2"})
        r = a.crossJoin(b).collect()[0]
        if (r.n, r.h) != (r.n2, r.h2):
            raise ValueError(f"CSV read with inference differs from the declared read: {r}")
    return declared


def orders_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop orders written as CSV and read back unchanged."""
    return csv_roundtrip(spark, read_table(spark, base_dir, "shop_orders"), new_work_dir(spark, "orders_csv"))


ORDERS_CSV_ROUNDTRIP_SQL = "SELECT * FROM shop_orders"


def parquet_write_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite twice, append once, then a fail-if-present write that must fail."""
    games = read_table(spark, base_dir, "games")
    folder = new_work_dir(spark, "parquet_write_modes")
    games.write.mode("overwrite").parquet(folder)
    games.write.mode("overwrite").parquet(folder)
    games.write.mode("append").parquet(folder)
    try:
        games.write.mode("errorifexists").parquet(folder)
    except Exception as e:  # the expected refusal
        if "already exists" not in str(e).lower() and "PATH_ALREADY_EXISTS" not in str(e):
            raise
    else:
        raise RuntimeError("a fail-if-present write into an existing folder succeeded")
    return spark.read.schema(games.schema).parquet(folder)


PARQUET_WRITE_MODES_SQL = "SELECT * FROM games UNION ALL SELECT * FROM games"
