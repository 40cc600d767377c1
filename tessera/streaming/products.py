"""Applying the product change feed as a stream into the versioned product table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.operators.snapshots import VersionedTable
from tessera.plans.products import PRODUCT_COLUMNS
from tessera.streaming.changelog import file_stream, run_stream

UPDATES_SCHEMA = (
    "batch_id BIGINT, product_id BIGINT, product_name STRING, product_category_name STRING, "
    "product_price DOUBLE, status STRING, updated_at TIMESTAMP_NTZ"
)
# A change counts if it is greater in these, then in its values (NULL lowest).
POSITION = ["_batch_id", "_updated_at"]


def apply_change_group(table: VersionedTable, changes: DataFrame, quarantine_dir: str, epoch: str) -> None:
    """Add one arriving group of change rows as one table version.

    Rows without an id are set aside under ``quarantine_dir``. The group's winner
    of each id is added; of all that were added, the table shows the one with the
    greatest position, so arrival order never matters. ``epoch`` names the group;
    one that the table already has is skipped.
    """
    if not table.versions().where(F.col("parameters")["epoch"] == epoch).isEmpty():
        return
    changes.filter(F.col("product_id").isNull()).write.mode("overwrite").parquet(
        f"{quarantine_dir}/_epoch={epoch}"
    )
    keyed = changes.filter(F.col("product_id").isNotNull()).select(
        *PRODUCT_COLUMNS, F.col("batch_id").alias("_batch_id"), F.col("updated_at").alias("_updated_at")
    )
    table.add(latest_per_key(keyed, ["product_id"], POSITION), "MERGE", {"epoch": epoch})


def stream_product_upserts(
    spark: SparkSession,
    products: DataFrame,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> VersionedTable:
    """Start the table as ``products`` (if absent), then apply the feed in micro-batches."""
    table = VersionedTable(spark, f"{work_dir}/products", ["product_id"], POSITION)
    if not table.exists():
        base = products.select(
            *PRODUCT_COLUMNS, F.lit(None).cast("bigint").alias("_batch_id"),
            F.lit(None).cast("timestamp_ntz").alias("_updated_at"),
        )
        table.overwrite(base)
    checkpoint = f"{work_dir}/_checkpoint"

    def apply(batch: DataFrame, number: int) -> None:
        # Numbers start again with a new checkpoint; its own id tells the streams apart.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        apply_change_group(table, batch, f"{work_dir}/quarantine", f"{stream}-{number}")

    run_stream(file_stream(spark, UPDATES_SCHEMA, source_dir, max_files_per_trigger), apply, checkpoint)
    return table


def current_products(table: VersionedTable) -> DataFrame:
    return table.read().select(*PRODUCT_COLUMNS)
