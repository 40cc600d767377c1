"""Star-join summaries over the orders/customer/nation/region schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import SUM_TYPE
from tessera.sources.tables import read_table


def region_segment_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count, largest and mean order total per region and market segment.

    Orders are first aggregated per customer (count, max, exact sum), which
    shrinks the fact table to one row per customer before any join; the
    partial sums then roll up per (region, segment). Mean is the exact sum
    over the count of non-NULL totals. Nation and region are tiny and are
    broadcast by the planner from their file statistics.
    """
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_totalprice")
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, base_dir, "region").select("r_regionkey", "r_name")
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("o_totalprice").alias("mx"),
        F.sum(F.col("o_totalprice").cast(SUM_TYPE)).alias("total"),
        F.count("o_totalprice").alias("n_priced"),
    )
    joined = (
        per_customer.join(customer, per_customer.o_custkey == customer.c_custkey)
        .join(nation, customer.c_nationkey == nation.n_nationkey)
        .join(region, nation.n_regionkey == region.r_regionkey)
    )
    return joined.groupBy("r_name", "c_mktsegment").agg(
        F.sum("n").alias("orders"),
        F.max("mx").alias("max_totalprice"),
        (F.sum("total").cast("double") / F.sum("n_priced")).alias("mean_totalprice"),
    )


REGION_SEGMENT_ORDER_SUMMARY_SQL = """
SELECT r.r_name, c.c_mktsegment, count(*) AS orders, max(o.o_totalprice) AS max_totalprice,
       CAST(sum(CAST(o.o_totalprice AS DECIMAL(28,10))) AS DOUBLE) / count(o.o_totalprice) AS mean_totalprice
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name, c.c_mktsegment
"""
