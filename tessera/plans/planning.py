"""Money and demand planning for the shop: receivables, reconciliation, cohorts, a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import SUM_TYPE
from tessera.plans.shop import ORDERS_DEDUP_LATEST_SQL, dedup_latest_orders
from tessera.session import saved
from tessera.sources.tables import read_table, read_tables

# --- money --------------------------------------------------------------------


def payments_receivables_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """What falls due in each month and payment type if every payment is spread over its installments.

    The first part falls due in the month of purchase, each further one a month
    later. Payments of unknown orders have no month. Payments with the same
    month, type and number of installments are added up before they are spread,
    so the rows to spread don't grow with the payments.
    """
    orders, payments = read_tables(spark, base_dir, "shop_orders", "payments")
    bought = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    kind = ["payment_type", F.greatest("payment_installments", F.lit(1)).alias("spread")]
    paid = payments.distinct().groupBy("order_id", *kind).agg(
        F.count("*").alias("n"), F.sum(F.col("payment_value").cast(SUM_TYPE)).alias("total")
    )
    first = F.trunc(F.to_date("at"), "month").alias("first")
    sums = paid.join(bought, "order_id", "left").groupBy(first, "payment_type", "spread").agg(
        F.sum("n").alias("n"), F.sum("total").cast("double").alias("total")
    )
    parts = sums.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)))
    part = (F.col("total") / F.col("spread")).cast("decimal(38,18)")
    return parts.groupBy(F.add_months("first", F.col("later")).alias("month"), "payment_type").agg(
        F.sum("n").alias("parts"), F.sum(part).cast("double").alias("amount")
    )


PAYMENTS_RECEIVABLES_SCHEDULE_SQL = """
WITH o AS (SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS first FROM shop_orders GROUP BY 1),
p AS (SELECT *, greatest(payment_installments, 1) AS spread FROM (SELECT DISTINCT * FROM payments)),
parts AS (SELECT order_id, payment_type, payment_value / spread AS amount, unnest(range(spread)) AS later FROM p)
SELECT CAST(first + to_months(CAST(later AS INTEGER)) AS DATE) AS month, payment_type, count(*) AS parts,
       sum(amount) AS amount
FROM parts LEFT JOIN o USING (order_id) GROUP BY 1, 2
"""


def shop_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose payments don't fit them, one row for each ``issue``.

    ``unknown_order``: payments without an order. ``delivered_unpaid``: delivered,
    but nothing was paid. ``refund_due``: paid, but canceled or unavailable.
    ``missing_payment``: a number is missing in the sequence of its payments.
    """
    orders, payments = read_tables(spark, base_dir, "shop_orders", "payments")
    number = F.col("payment_sequential")
    paid = payments.distinct().groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum(F.round(F.col("payment_value").cast(SUM_TYPE), 2)).alias("total"),
        (F.max(number) > F.count_distinct(F.when(number >= 1, number))).alias("gap"),
    )
    current = dedup_latest_orders(orders).select("order_id", F.lower(F.trim("order_status")).alias("status"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(18,2)")
    status = F.col("status")
    issues = {
        "unknown_order": status.isNull(),
        "delivered_unpaid": (status == "delivered") & (total <= 0),
        "refund_due": status.isin("canceled", "unavailable") & (total > 0),
        "missing_payment": F.col("gap"),
    }
    found = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in issues.items())))
    return current.join(paid, "order_id", "full").select(
        "order_id",
        F.explode(found).alias("issue"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        total.alias("total_paid"),
    )


SHOP_PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT order_id, lower(trim(order_status)) AS status FROM ({ORDERS_DEDUP_LATEST_SQL})),
p AS (SELECT order_id, payment_sequential AS k, CAST(round(CAST(payment_value AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS v
      FROM (SELECT DISTINCT * FROM payments)),
s AS (SELECT order_id, count(*) AS payments, sum(v) AS total, max(k) > count(DISTINCT k) FILTER (k >= 1) AS gap
      FROM p GROUP BY 1),
a AS (SELECT coalesce(o.order_id, s.order_id) AS order_id, status, gap, coalesce(payments, 0) AS payments,
             CAST(coalesce(total, 0) AS DECIMAL(18,2)) AS total_paid
      FROM o FULL JOIN s ON o.order_id = s.order_id)
SELECT order_id, 'unknown_order' AS issue, payments, total_paid FROM a WHERE status IS NULL
UNION ALL SELECT order_id, 'delivered_unpaid', payments, total_paid FROM a WHERE status = 'delivered' AND total_paid <= 0
UNION ALL SELECT order_id, 'refund_due', payments, total_paid FROM a
          WHERE status IN ('canceled', 'unavailable') AND total_paid > 0
UNION ALL SELECT order_id, 'missing_payment', payments, total_paid FROM a WHERE gap
"""

# --- customers and demand -----------------------------------------------------


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the customers won in a month buy again in each later month, also where nobody does.

    One shuffle brings together each customer's months, of which there are few
    however much the customer buys. All that follows has a row for each pair of months.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    customers = read_table(spark, base_dir, "shop_orders").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    bought = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    number = F.months_between("month", "cohort").cast("int")
    active = bought.groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("active"))
    # One row for each month that won customers.
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month_number", "active"))).alias("active"),
        F.max(F.add_months("cohort", F.col("month_number"))).alias("last"),
    )
    last = F.max("last").over(Window.partitionBy())
    numbers = F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))
    rows = cohorts.withColumn("numbers", numbers).withColumn("month_number", F.explode("numbers"))
    size, now = F.col("active")[0], F.coalesce(F.col("active")[F.col("month_number")], F.lit(0))
    return rows.select(
        "cohort", "month_number", size.alias("customers"), now.alias("active"), (now / size).alias("retention")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM shop_orders),
c AS (SELECT customer_id, min(month) AS cohort FROM b GROUP BY 1),
n AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT cohort, customers,
             unnest(range(date_diff('month', cohort, (SELECT max(month) FROM b)) + 1)) AS month_number FROM n),
a AS (SELECT cohort, date_diff('month', cohort, month) AS month_number, count(*) AS active
      FROM b JOIN c ON b.customer_id = c.customer_id GROUP BY 1, 2)
SELECT g.cohort, CAST(g.month_number AS INTEGER) AS month_number, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS retention
FROM g LEFT JOIN a ON g.cohort = a.cohort AND g.month_number = a.month_number
"""

# Days to forecast, which are also the days whose mean gives the level.
HORIZON = 28
# Weekdays are compared over so many days before the start.
LEARNED_DAYS = 3 * HORIZON


def _orders_per_day(orders: DataFrame) -> DataFrame:
    first = orders.groupBy("order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("day"))
    return first.groupBy("day").agg(F.count("*").alias("orders"))


def demand_forecast(orders: DataFrame, start: dt.date) -> DataFrame:
    """Expected number of orders for ``start`` and each of the 27 days after it.

    The mean of the last 28 days, times how the weekday compares with other days in
    the same four weeks, averaged over the last twelve weeks. Days before the first
    order don't count. Only rows purchased before ``start`` are used; without any,
    the forecast is 0. Columns: ``day``, ``forecast``.
    """
    spark, begin = orders.sparkSession, F.lit(start)
    known = _orders_per_day(orders.where(F.col("order_purchase_timestamp") < begin.cast("timestamp_ntz")))
    known = saved(known, "orders-per-day")
    opened = known.agg(F.min("day")).first()[0] or start
    ahead = spark.range(HORIZON).select(F.date_add(begin, F.col("id").cast("int")).alias("day"))
    past = spark.range(1, LEARNED_DAYS + 1).select(
        F.date_sub(begin, F.col("id").cast("int")).alias("day"),
        F.floor((F.col("id") - 1) / HORIZON).alias("block"),
    )
    past = past.where(F.col("day") >= F.lit(opened)).join(known, "day", "left").fillna(0, ["orders"])
    mean = F.avg("orders").over(Window.partitionBy("block"))
    days = past.withColumn("relative", F.when(mean > 0, F.col("orders") / mean))
    weekdays = days.groupBy(F.weekday("day").alias("weekday")).agg(F.avg("relative").alias("factor"))
    level = past.where("block = 0").agg(F.avg("orders")).first()[0] or 0.0
    forecast = F.lit(float(level)) * F.coalesce("factor", F.lit(1.0))
    return ahead.join(weekdays, F.weekday("day") == F.col("weekday"), "left").select("day", forecast.alias("forecast"))


def shop_demand_forecast(spark: SparkSession, base_dir: str, start: dt.date | None = None) -> DataFrame:
    """Forecast 28 days from ``start`` on, beside the orders that came; by default the last 28 days of the data.

    An order counts on the day of its earliest row. ``actual`` is missing for days after the data.
    """
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "order_purchase_timestamp")
    actual = saved(_orders_per_day(orders), "orders-per-day")
    last = actual.agg(F.max("day")).first()[0]
    if start is None:
        start = (last or dt.date.today()) - dt.timedelta(days=HORIZON - 1)
    seen = F.when(F.col("day") <= F.lit(last), F.coalesce("orders", F.lit(0)))
    return demand_forecast(orders, start).join(actual, "day", "left").select(
        "day", "forecast", seen.cast("long").alias("actual")
    )
