"""An idempotent Parquet sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written to ``<folder>/_epoch=<id>``,
replacing that folder if the batch is replayed after a failure, so a batch
is never applied twice. The current state of a key is its row from the
highest epoch; :func:`current_state` resolves it with one aggregation and
:func:`compact` writes that state as a plain Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.dedup import latest_per_key

EPOCH_COL = "_epoch"


def epoch_writer(folder: str):
    """A ``foreachBatch`` function appending each batch under its epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{EPOCH_COL}={epoch_id}")

    return write


def file_stream(spark: SparkSession, schema: str, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of Parquet files; ``max_files`` limits a micro-batch if the caller sets it."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def run_stream(
    rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> None:
    """Give all files that have arrived to ``apply``, batch by batch, then stop."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_state(spark: SparkSession, folder: str, keys: Sequence[str], schema) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    log = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    cols = [c for c in log.columns if c != EPOCH_COL]
    return latest_per_key(log.select(EPOCH_COL, *cols), keys, [EPOCH_COL]).select(*cols)


def compact(spark: SparkSession, folder: str, keys: Sequence[str], schema, out: str) -> DataFrame:
    """Write the current state as a Parquet table at ``out`` and read it back."""
    current_state(spark, folder, keys, schema).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
