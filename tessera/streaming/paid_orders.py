"""Matching orders with payments that arrive as a stream of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import SUM_TYPE
from tessera.streaming.changelog import compact, epoch_writer, file_stream, run_stream
from tessera.streaming.orders import ORDERS_SCHEMA

PAYMENTS_SCHEMA = (
    "order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, payment_value DOUBLE"
)
_MATCHED = "order_id STRING, purchase_time TIMESTAMP_NTZ, payments BIGINT, total_paid DOUBLE, _epoch BIGINT"


def stream_paid_orders(
    spark: SparkSession, orders_dir: str, payments_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep one row for each order of which both the order and a payment have arrived.

    The two streams are read as one, in which each different row counts once, and are
    added up by order. An order is written when its sums change and both sides are
    there. A payment may come any time before or after its order, so there is no
    watermark: Spark keeps the different rows and sums as state. The table, with
    ``order_id``, ``purchase_time``, ``payments`` and ``total_paid``, is in
    ``<work_dir>/paid_orders``; running the job again adds what has arrived since.
    """
    orders = file_stream(spark, ORDERS_SCHEMA, orders_dir, max_files_per_trigger)
    payments = file_stream(spark, PAYMENTS_SCHEMA, payments_dir, max_files_per_trigger)
    bought = orders.select("order_id", F.col("order_purchase_timestamp").alias("purchase_time"))
    paid = payments.select("order_id", F.struct(*payments.columns[1:]).alias("payment"))
    rows = bought.unionByName(paid, allowMissingColumns=True).dropDuplicates(["order_id", "purchase_time", "payment"])
    sums = rows.groupBy("order_id").agg(
        F.min("purchase_time").alias("purchase_time"),
        F.count("payment").alias("payments"),
        F.sum(F.col("payment.payment_value").cast(SUM_TYPE)).cast("double").alias("total_paid"),
    )
    matched = sums.where(F.col("purchase_time").isNotNull() & (F.col("payments") > 0))
    log = f"{work_dir}/_changes"
    run_stream(matched, epoch_writer(log), f"{work_dir}/_checkpoint", mode="update")
    return compact(spark, log, ["order_id"], _MATCHED, f"{work_dir}/paid_orders")
