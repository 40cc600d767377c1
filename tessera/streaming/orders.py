"""Streaming jobs over a landing folder of shop order files.

The source schema is declared (a stream never infers). Rows may arrive in
any order and grouping; results depend only on the set of rows seen, so a
late row simply updates its key. There is no watermark: lateness is not
bounded, and dropping late rows would change results. A restart resumes from
the last batch that the checkpoint has as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.shop import dedup_latest_orders
from tessera.streaming.changelog import compact, epoch_writer, file_stream, run_stream

ORDERS_SCHEMA = (
    "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ, "
    "order_approved_at TIMESTAMP_NTZ, order_delivered_carrier_date TIMESTAMP_NTZ, "
    "order_delivered_customer_date TIMESTAMP_NTZ, order_estimated_delivery_date TIMESTAMP_NTZ"
)


def _source(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, ORDERS_SCHEMA, source_dir, max_files)


def stream_latest_orders(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep one current row per order id from a stream of order files.

    The rule that picks an order's row (see
    :func:`tessera.plans.shop.dedup_latest_orders`) gives the same row whether
    it is applied to all rows or to the winners of parts of them. So each
    micro-batch only writes its own winners, the stream keeps no state, and the
    rule is applied once more to what was written. The table is in
    ``<work_dir>/orders``.
    """
    log, write = f"{work_dir}/_changes", epoch_writer(f"{work_dir}/_changes")
    rows = _source(spark, source_dir, max_files_per_trigger)
    run_stream(rows, lambda batch, epoch: write(dedup_latest_orders(batch), epoch), f"{work_dir}/_checkpoint")
    current = dedup_latest_orders(spark.read.schema(ORDERS_SCHEMA).parquet(f"{log}/*"))
    current.write.mode("overwrite").parquet(f"{work_dir}/orders")
    return spark.read.parquet(f"{work_dir}/orders")


def stream_daily_order_counts(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per purchase day, updated as late rows arrive.

    Streaming de-duplication on (day, order id) feeds a streaming count per
    day; each batch emits the days whose count changed.
    """
    rows = _source(spark, source_dir, max_files_per_trigger)
    counts = (
        rows.select(F.to_date("order_purchase_timestamp").alias("day"), "order_id")
        .dropDuplicates(["day", "order_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    log = f"{work_dir}/_changes"
    run_stream(counts, epoch_writer(log), f"{work_dir}/_checkpoint", mode="update")
    return compact(spark, log, ["day"], "day DATE, orders BIGINT, _epoch BIGINT", f"{work_dir}/daily")
