"""Jobs over shop orders and their payments.

``shop_orders`` is the largest table: rows arrive roughly in purchase order
with some late, some repeated exactly, and some orders sent again later with
new delivery times. One customer holds about a tenth of all rows, so every
per-customer job aggregates map-side before shuffling and never gathers a
customer's rows in one task. Payments repeat exactly now and then; rows equal
in (order_id, payment_sequential) are copies, so de-duplication hashes on
those two columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import date_text_parts, exact_mean, year_range
from tessera.functions.numeric import SUM_TYPE
from tessera.operators.dedup import descending_nulls_low, pick_one_per_key, wall_clock_micros
from tessera.operators.ordering import with_global_position
from tessera.operators.quality import check_rules
from tessera.session import new_work_dir
from tessera.sources.parquet import file_inventory
from tessera.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Each payment once (rows equal in order id and sequence are copies)."""
    return payments.dropDuplicates(["order_id", "payment_sequential"])


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Exact total paid per order id, as decimal, from distinct payments.

    Payments are hash-partitioned on ``order_id`` once; the de-duplication on
    (order_id, payment_sequential) and the per-order sum both reuse that
    partitioning, and so does a later join on ``order_id``. Aggregating before
    any join shrinks payments to one row per order.
    """
    return (
        payments.repartition("order_id")
        .dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(F.sum(F.col("payment_value").cast(SUM_TYPE)).alias("paid"))
    )


# --- joins -------------------------------------------------------------------

_PAY_COLS = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]


def orders_payments_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _orders(spark, base_dir).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    return o.join(_payments(spark, base_dir), "order_id", "inner").select(*o.columns, *_PAY_COLS)


ORDERS_PAYMENTS_INNER_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
FROM shop_orders o JOIN payments p ON o.order_id = p.order_id
"""


def orders_with_payments_left(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _orders(spark, base_dir).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    return o.join(_payments(spark, base_dir), "order_id", "left").select(*o.columns, *_PAY_COLS)


ORDERS_WITH_PAYMENTS_LEFT_SQL = ORDERS_PAYMENTS_INNER_SQL.replace("JOIN payments", "LEFT JOIN payments")


def orders_payments_full(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _orders(spark, base_dir).select("order_id", "customer_id", "order_status").alias("o")
    p = _payments(spark, base_dir).alias("p")
    return o.join(p, F.col("o.order_id") == F.col("p.order_id"), "full_outer").select(
        F.col("o.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("o.order_status").alias("order_status"),
        F.col("p.order_id").alias("payment_order_id"),
        F.col("p.payment_sequential").alias("payment_sequential"),
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.payment_value").alias("payment_value"),
    )


ORDERS_PAYMENTS_FULL_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, p.order_id AS payment_order_id,
       p.payment_sequential, p.payment_type, p.payment_value
FROM shop_orders o FULL OUTER JOIN payments p ON o.order_id = p.order_id
"""


def orders_without_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders(spark, base_dir).join(_payments(spark, base_dir).select("order_id"), "order_id", "left_anti")


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT o.* FROM shop_orders o ANTI JOIN payments p ON o.order_id = p.order_id
"""


# --- aggregates ----------------------------------------------------------------

def payments_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, exact total and mean, minimum and maximum payment per type."""
    return distinct_payments(_payments(spark, base_dir)).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("payment_value").cast(SUM_TYPE)).cast("double").alias("total_value"),
        exact_mean("payment_value").alias("mean_value"),
        F.min("payment_value").alias("min_value"),
        F.max("payment_value").alias("max_value"),
    )


PAYMENTS_BY_TYPE_SQL = """
SELECT payment_type, count(*) AS payments,
       CAST(sum(CAST(payment_value AS DECIMAL(28,10))) AS DOUBLE) AS total_value,
       CAST(sum(CAST(payment_value AS DECIMAL(28,10))) AS DOUBLE) / count(payment_value) AS mean_value,
       min(payment_value) AS min_value, max(payment_value) AS max_value
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_type
"""


def customer_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and first and last purchase per customer.

    The distinct count is planned as a two-level aggregation: first by
    (customer, order), which spreads the hot customer over many tasks, then by
    customer over already-collapsed rows.
    """
    return _orders(spark, base_dir).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM shop_orders GROUP BY customer_id
"""


def _customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer, order) pairs, hash-partitioned on ``order_id``.

    Partitioning on the order (not the customer) keeps the hot customer
    spread out and lets the join with per-order payments run without a
    further shuffle.
    """
    return _orders(spark, base_dir).select("customer_id", "order_id").repartition("order_id").distinct()


def customer_spend_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed and paid, total and mean paid per customer."""
    pairs = _customer_orders(spark, base_dir)
    paid = paid_per_order(_payments(spark, base_dir))
    total = F.coalesce(F.sum("paid"), F.lit(0).cast(SUM_TYPE)).cast("double")
    return (
        pairs.join(paid, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("paid").alias("paid_orders"), total.alias("total_paid"))
        .withColumn(
            "mean_paid",
            F.when(F.col("paid_orders") > 0, F.col("total_paid") / F.col("paid_orders")),
        )
    )


CUSTOMER_SPEND_PROFILE_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, order_id FROM shop_orders),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(28,10))) AS paid
         FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
agg AS (SELECT customer_id, count(*) AS orders, count(paid) AS paid_orders,
               CAST(coalesce(sum(paid), 0) AS DOUBLE) AS total_paid
        FROM pairs LEFT JOIN paid USING (order_id) GROUP BY customer_id)
SELECT customer_id, orders, paid_orders, total_paid,
       CASE WHEN paid_orders > 0 THEN total_paid / paid_orders END AS mean_paid
FROM agg
"""


def top_customers_by_spend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers who paid the most, ranked; ties by customer id.

    Spend per customer is a full distributed aggregation; only the final
    top-k is taken, as an ordered limit (``TakeOrderedAndProject``), so no task
    ever holds more than k candidate rows per partition.
    """
    pairs = _customer_orders(spark, base_dir)
    paid = paid_per_order(_payments(spark, base_dir))
    spend = (
        pairs.join(paid, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("paid").cast("double").alias("spend"), F.count(F.lit(1)).alias("paid_orders"))
    )
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    top = spend.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "spend", "paid_orders")


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, order_id FROM shop_orders),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(28,10))) AS paid
         FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
spend AS (SELECT customer_id, CAST(sum(paid) AS DOUBLE) AS spend, count(*) AS paid_orders
          FROM pairs JOIN paid USING (order_id) GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, spend, paid_orders
FROM spend ORDER BY spend DESC, customer_id LIMIT 10
"""


def late_delivery_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after their estimated day, per purchase month."""
    per_order = (
        _orders(spark, base_dir)
        .filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("order_delivered_customer_date").alias("delivered"),
            F.max("order_estimated_delivery_date").alias("estimate"),
            F.min("order_purchase_timestamp").alias("purchase"),
        )
    )
    late = F.to_date("delivered") > F.to_date("estimate")
    return (
        per_order.groupBy(F.trunc(F.to_date("purchase"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count(F.when(late, 1)).alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
    )


LATE_DELIVERY_RATE_BY_MONTH_SQL = """
WITH o AS (SELECT order_id, max(order_delivered_customer_date) AS delivered,
                  max(order_estimated_delivery_date) AS estimate, min(order_purchase_timestamp) AS purchase
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
           GROUP BY order_id)
SELECT CAST(date_trunc('month', purchase) AS DATE) AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(delivered AS DATE) > CAST(estimate AS DATE)) AS late_orders,
       count(*) FILTER (WHERE CAST(delivered AS DATE) > CAST(estimate AS DATE)) / count(*) AS late_rate
FROM o GROUP BY 1
"""


def monthly_delivered_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of delivered orders per month of first purchase."""
    per_order = (
        _orders(spark, base_dir)
        .groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchase"),
            F.max((F.col("order_status") == "delivered").cast("int")).alias("delivered"),
        )
        .filter(F.col("delivered") == 1)
    )
    paid = paid_per_order(_payments(spark, base_dir))
    return (
        per_order.join(paid, "order_id", "left")
        .groupBy(F.trunc(F.to_date("purchase"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0).cast(SUM_TYPE)).cast("double").alias("revenue"),
        )
    )


MONTHLY_DELIVERED_REVENUE_SQL = """
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           GROUP BY order_id HAVING bool_or(order_status = 'delivered')),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(28,10))) AS paid
         FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT CAST(date_trunc('month', purchase) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) AS revenue
FROM o LEFT JOIN paid USING (order_id) GROUP BY 1
"""


def customer_repeat_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase month: customers buying, how many had bought in an earlier month, and the share.

    Customer-months are collapsed first (partial aggregation map-side, so the
    hot customer costs one row per task), then each customer's first month
    is joined back on the customer key.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    active = _orders(spark, base_dir).groupBy("customer_id", month.alias("month")).agg(F.lit(1).alias("_one"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return (
        active.join(first, "customer_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("first_month") < F.col("month"), 1)).alias("returning_customers"),
        )
        .withColumn("repeat_rate", F.col("returning_customers") / F.col("customers"))
    )


CUSTOMER_REPEAT_RATE_BY_MONTH_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
                FROM shop_orders),
first AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT a.month, count(*) AS customers, count(*) FILTER (WHERE f.first_month < a.month) AS returning_customers,
       count(*) FILTER (WHERE f.first_month < a.month) / count(*) AS repeat_rate
FROM active a JOIN first f USING (customer_id) GROUP BY a.month
"""


def orders_by_status_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders(spark, base_dir).groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


ORDERS_BY_STATUS_COUNT_SQL = "SELECT order_status, count(*) AS orders FROM shop_orders GROUP BY order_status"


def order_status_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders(spark, base_dir).select("order_status").distinct()


ORDER_STATUS_DISTINCT_SQL = "SELECT DISTINCT order_status FROM shop_orders"


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per purchase month.

    Sketches are built per partition and merged, so the hot customer costs
    nothing extra and memory per group is fixed by ``rsd``.
    """
    return _orders(spark, base_dir).groupBy(
        F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))


def approx_payment_value_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment value per type."""
    q = F.percentile_approx("payment_value", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_payments(_payments(spark, base_dir))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
        .select("payment_type", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


# --- per-row derivations -----------------------------------------------------

def payments_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    v = F.col("payment_value")
    return _payments(spark, base_dir).select(
        "order_id", "payment_sequential", "payment_value",
        F.round(v, 1).alias("value_round_1"), F.floor(v).alias("value_floor"), F.ceil(v).alias("value_ceil"),
    )


PAYMENTS_ROUNDING_SQL = """
SELECT order_id, payment_sequential, payment_value,
       CAST(round(CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS value_round_1,
       CAST(floor(payment_value) AS BIGINT) AS value_floor, CAST(ceil(payment_value) AS BIGINT) AS value_ceil
FROM payments
"""


def payments_log_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    v = F.col("payment_value")
    return _payments(spark, base_dir).select(
        "order_id", "payment_sequential", "payment_value",
        F.sqrt(v).alias("value_sqrt"), F.ln(v).alias("value_ln"), F.log10(v).alias("value_log10"),
        F.exp("payment_installments").alias("installments_exp"),
    )


PAYMENTS_LOG_SCALE_SQL = """
SELECT order_id, payment_sequential, payment_value, sqrt(payment_value) AS value_sqrt,
       CASE WHEN payment_value > 0 THEN ln(payment_value) END AS value_ln,
       CASE WHEN payment_value > 0 THEN log10(payment_value) END AS value_log10,
       exp(payment_installments) AS installments_exp
FROM payments
"""


def payments_cast_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """New names and types; a value too large for decimal(12,2) fails the job."""
    return _payments(spark, base_dir).select(
        F.col("order_id").alias("pedido"),
        F.col("payment_sequential").cast("bigint").alias("sequencia"),
        F.col("payment_value").cast("decimal(12,2)").alias("valor"),
        F.col("payment_installments").cast("string").alias("parcelas"),
        F.col("payment_type").alias("tipo"),
    )


PAYMENTS_CAST_ALIAS_SQL = """
SELECT order_id AS pedido, CAST(payment_sequential AS BIGINT) AS sequencia,
       CAST(payment_value AS DECIMAL(12,2)) AS valor,
       CAST(payment_installments AS VARCHAR) AS parcelas, payment_type AS tipo
FROM payments
"""


def orders_latest_milestone(spark: SparkSession, base_dir: str) -> DataFrame:
    ms = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    return _orders(spark, base_dir).select(
        "order_id", F.least(*ms).alias("first_milestone"), F.greatest(*ms).alias("last_milestone")
    )


ORDERS_LATEST_MILESTONE_SQL = """
SELECT order_id,
  least(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) AS first_milestone,
  greatest(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) AS last_milestone
FROM shop_orders
"""


def orders_calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return _orders(spark, base_dir).select(
        "order_id",
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.dayofweek(ts).alias("day_of_week"), F.dayofyear(ts).alias("day_of_year"),
        F.weekofyear(ts).alias("iso_week"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"), F.second(ts).alias("second"),
    )


ORDERS_CALENDAR_PARTS_SQL = """
SELECT order_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(t) AS INTEGER) AS day_of_year, CAST(weekofyear(t) AS INTEGER) AS iso_week,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
       CAST(second(t) AS INTEGER) AS second
FROM (SELECT order_id, order_purchase_timestamp AS t FROM shop_orders)
"""


def orders_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    return _orders(spark, base_dir).select(
        "order_id",
        d.alias("purchase_date"),
        F.add_months(d, 1).alias("plus_one_month"),
        F.date_add(d, 30).alias("plus_30_days"),
        F.date_sub(d, 7).alias("minus_7_days"),
        F.next_day(d, "Mon").alias("next_monday"),
    )


ORDERS_DUE_DATES_SQL = """
SELECT order_id, d AS purchase_date, CAST(d + INTERVAL 1 MONTH AS DATE) AS plus_one_month,
       d + 30 AS plus_30_days, d - 7 AS minus_7_days,
       d + CAST(7 - ((isodow(d) - 1) % 7) AS INTEGER) AS next_monday
FROM (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders)
"""


def months_apart(start: str, end: str) -> Column:
    """Months from one wall-clock time to another, whatever the session's time zone.

    Whole months between equal days of the month or between last days; else the
    difference of days and times of day counts in 31sts. Rounded to 8 decimals.
    """
    a, b = F.col(start), F.col(end)
    months = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    last = (F.last_day(F.to_date(a)) == F.to_date(a)) & (F.last_day(F.to_date(b)) == F.to_date(b))
    clock = [F.pmod(wall_clock_micros(c), F.lit(86_400_000_000)) for c in (a, b)]
    days = F.day(b) - F.day(a) + (clock[1] - clock[0]) / 86_400_000_000.0
    return F.when((F.day(a) == F.day(b)) | last, months.cast("double")).otherwise(F.round(months + days / 31, 8))


def orders_delivery_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from purchase to delivery, and months from purchase to the estimate."""
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    months = months_apart("order_purchase_timestamp", "order_estimated_delivery_date")
    return _orders(spark, base_dir).select(
        "order_id", days.alias("lead_days"), months.alias("months_to_estimate")
    )


ORDERS_DELIVERY_LEAD_TIME_SQL = """
WITH t AS (
  SELECT order_id, order_delivered_customer_date AS c, order_purchase_timestamp AS b,
         order_estimated_delivery_date AS a FROM shop_orders),
m AS (
  SELECT *, CAST((year(a) * 12 + month(a)) - (year(b) * 12 + month(b)) AS DOUBLE) AS month_diff,
         (day(a) - day(b)) * 86400 + (epoch_us(a) % 86400000000 - epoch_us(b) % 86400000000) / 1e6 AS seconds_diff
  FROM t)
SELECT order_id,
       CAST(date_diff('day', CAST(b AS DATE), CAST(c AS DATE)) AS INTEGER) AS lead_days,
       CASE WHEN day(a) = day(b) OR (CAST(a AS DATE) = last_day(a) AND CAST(b AS DATE) = last_day(b))
            THEN month_diff
            ELSE floor((month_diff + seconds_diff / 2678400.0) * 1e8 + 0.5) / 1e8 END AS months_to_estimate
FROM m
"""


def orders_month_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    est_text = F.date_format("order_estimated_delivery_date", "yyyy-MM-dd")
    return _orders(spark, base_dir).select(
        "order_id",
        d.alias("purchase_date"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "year").alias("year_start"),
        F.try_to_date(est_text, "yyyy-MM-dd").alias("estimate_date"),
    )


ORDERS_MONTH_BOUNDS_SQL = """
SELECT order_id, d AS purchase_date, CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(last_day(d) AS DATE) AS month_end, CAST(date_trunc('year', d) AS DATE) AS year_start,
       CAST(order_estimated_delivery_date AS DATE) AS estimate_date
FROM (SELECT *, CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders)
"""


def shop_orders_prepare(spark: SparkSession, base_dir: str, country: str = "BR") -> DataFrame:
    """Renamed order columns, upper-case status, approval date text parts, country literal."""
    y, m, d = date_text_parts("order_approved_at")
    return _orders(spark, base_dir).select(
        F.col("order_id").alias("id_pedido"),
        F.col("customer_id").alias("id_cliente"),
        F.upper("order_status").alias("status_pedido"),
        F.col("order_purchase_timestamp").alias("pedido_data_hora"),
        F.col("order_approved_at").alias("aprovado_em"),
        F.col("order_delivered_carrier_date").alias("data_entrega"),
        F.col("order_delivered_customer_date").alias("data_entrega_cliente"),
        F.col("order_estimated_delivery_date").alias("_data_entrega_estimada"),
        y.alias("aproved_year_at"), m.alias("aproved_month_at"), d.alias("aproved_day_at"),
        F.lit(country).alias("country"),
    )


SHOP_ORDERS_PREPARE_SQL = """
SELECT order_id AS id_pedido, customer_id AS id_cliente, upper(order_status) AS status_pedido,
       order_purchase_timestamp AS pedido_data_hora, order_approved_at AS aprovado_em,
       order_delivered_carrier_date AS data_entrega, order_delivered_customer_date AS data_entrega_cliente,
       order_estimated_delivery_date AS _data_entrega_estimada,
       strftime(order_approved_at, '%Y') AS aproved_year_at, strftime(order_approved_at, '%m') AS aproved_month_at,
       strftime(order_approved_at, '%d') AS aproved_day_at, 'BR' AS country
FROM shop_orders
"""


def orders_select_expr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection written as SQL expression text."""
    return _orders(spark, base_dir).selectExpr(
        "order_id",
        "customer_id",
        "upper(order_status) AS order_status",
        "date_format(order_purchase_timestamp, 'yyyy') AS purchase_year",
        "concat(date_format(order_purchase_timestamp, 'yyyy'), '-', "
        "lpad(cast(month(order_purchase_timestamp) AS string), 2, '0'), '-', "
        "lpad(cast(day(order_purchase_timestamp) AS string), 2, '0')) AS purchase_date",
    )


ORDERS_SELECT_EXPR_SQL = """
SELECT order_id, customer_id, upper(order_status) AS order_status,
       strftime(order_purchase_timestamp, '%Y') AS purchase_year,
       strftime(order_purchase_timestamp, '%Y-%m-%d') AS purchase_date
FROM shop_orders
"""


# --- filters -----------------------------------------------------------------

def orders_lost_in_year(
    spark: SparkSession, base_dir: str, statuses: Sequence[str] = ("unavailable", "canceled"), year: int = 2022
) -> DataFrame:
    """Orders in the listed statuses approved in ``year``; both tests reach the scan."""
    return _orders(spark, base_dir).filter(
        F.col("order_status").isin(list(statuses)) & year_range("order_approved_at", year, year, "timestamp_ntz")
    )


ORDERS_LOST_IN_YEAR_SQL = """
SELECT * FROM shop_orders WHERE order_status IN ('unavailable', 'canceled') AND year(order_approved_at) = 2022
"""


def orders_invoiced_in_year(spark: SparkSession, base_dir: str, year: int = 2021) -> DataFrame:
    return orders_lost_in_year(spark, base_dir, ("invoiced",), year)


ORDERS_INVOICED_IN_YEAR_SQL = """
SELECT * FROM shop_orders WHERE order_status = 'invoiced' AND year(order_approved_at) = 2021
"""


DEFAULT_ORDER_PREDICATE = 'order_status == "canceled" AND order_approved_at IS NOT NULL'


def orders_filter_sql(spark: SparkSession, base_dir: str, predicate: str = DEFAULT_ORDER_PREDICATE) -> DataFrame:
    """Orders matching a predicate written as SQL text (``==`` and double-quoted strings allowed)."""
    return _orders(spark, base_dir).filter(predicate)


ORDERS_FILTER_SQL_SQL = """
SELECT * FROM shop_orders WHERE order_status = 'canceled' AND order_approved_at IS NOT NULL
"""


def orders_first_rows(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` rows; which ones is left to Spark (a limit is the feature)."""
    return _orders(spark, base_dir).limit(n)


# --- keyed choices and order ---------------------------------------------------

def delivery_preference() -> list:
    """Sort keys of the most advanced delivery record, for :func:`pick_one_per_key`."""
    return [
        descending_nulls_low("order_delivered_customer_date", "timestamp_ntz"),
        descending_nulls_low("order_delivered_carrier_date", "timestamp_ntz"),
        descending_nulls_low("order_approved_at", "timestamp_ntz"),
        "order_status",
        "customer_id",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    ]


def dedup_latest_orders(orders: DataFrame) -> DataFrame:
    """One whole row per order id: the most advanced delivery record."""
    return pick_one_per_key(orders.select(*ORDER_COLUMNS), ["order_id"], delivery_preference())


def orders_dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_latest_orders(_orders(spark, base_dir))


ORDERS_DEDUP_LATEST_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_approved_at DESC NULLS LAST, order_status, customer_id, order_purchase_timestamp,
        order_estimated_delivery_date) AS rn
      FROM shop_orders) WHERE rn = 1
"""


def orders_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of status as an order is sent again, one row per change.

    A version of an order is its status (trimmed, lower-cased) with the time
    it was seen at: the latest of its approval, carrier and customer delivery
    times, or its purchase time when none is set. Exact repeats collapse
    map-side, and rows without an order id are not orders. Only orders with
    two or more versions go on to a range-partitioned sort by (order, seen
    time, status), so even one order holding a third of the rows is split
    across tasks; consecutive versions of an order are then paired by an
    equi-join on their global position. A re-send that keeps the status
    (new delivery times only) is not a change.
    """
    ms = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    versions = (
        _orders(spark, base_dir)
        .filter(F.col("order_id").isNotNull())
        .select(
            "order_id",
            F.lower(F.trim("order_status")).alias("status"),
            F.coalesce(F.greatest(*ms), F.col("order_purchase_timestamp")).alias("seen_at"),
        )
        .distinct()
    )
    resent = versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions")).filter("_versions > 1")
    order = [F.col("order_id").asc(), F.col("seen_at").asc_nulls_first(), F.col("status").asc_nulls_first()]
    placed = with_global_position(versions.join(resent.select("order_id"), "order_id", "left_semi"), order, "_pos")
    before = placed.select(
        (F.col("_pos") + 1).alias("_pos"), "order_id",
        F.col("status").alias("from_status"), F.col("seen_at").alias("from_seen_at"),
    )
    after = placed.select("_pos", "order_id", F.col("status").alias("to_status"), F.col("seen_at").alias("to_seen_at"))
    return (
        after.join(before, ["_pos", "order_id"])
        .filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .select("order_id", "from_status", "to_status", "from_seen_at", "to_seen_at")
    )


ORDERS_STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT DISTINCT order_id, lower(trim(order_status)) AS status,
    coalesce(greatest(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date),
             order_purchase_timestamp) AS seen_at
  FROM shop_orders WHERE order_id IS NOT NULL),
s AS (
  SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS from_status, lag(seen_at) OVER w AS from_seen_at
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY seen_at NULLS FIRST, status NULLS FIRST))
SELECT order_id, from_status, status AS to_status, from_seen_at, seen_at AS to_seen_at
FROM s WHERE rn > 1 AND from_status IS DISTINCT FROM status
"""


def orders_sorted_by_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row with its 1-based position in purchase order."""
    order = [F.col("order_purchase_timestamp").asc(), F.col("order_id").asc()] + [
        F.col(c).asc_nulls_first() for c in ORDER_COLUMNS if c not in ("order_purchase_timestamp", "order_id")
    ]
    return with_global_position(_orders(spark, base_dir).select(*ORDER_COLUMNS), order)


ORDERS_SORTED_BY_PURCHASE_SQL = """
SELECT row_number() OVER (ORDER BY order_purchase_timestamp, order_id, customer_id NULLS FIRST,
         order_status NULLS FIRST, order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
         order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST) AS position,
       *
FROM shop_orders ORDER BY position
"""


# --- quality and files ---------------------------------------------------------

def order_rules(statuses: Sequence[str] = ORDER_STATUSES) -> dict:
    purchase = F.col("order_purchase_timestamp")
    return {
        "status_unknown": ~F.col("order_status").isin(list(statuses)),
        "approved_before_purchase": F.col("order_approved_at") < purchase,
        "delivered_before_purchase": F.col("order_delivered_customer_date") < purchase,
        "delivered_without_date": (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNull(),
    }


def shop_orders_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order id, reason) for every rule broken by some row of the order.

    Clean rows and quarantined rows with their reasons are written in one
    pass under a fresh job folder; a report of failing rows per reason is
    written beside them from the quarantine.
    """
    work = new_work_dir(spark, "shop_orders_validate")
    checked = check_rules(_orders(spark, base_dir), order_rules(), f"{work}/checked")
    checked.reason_counts().write.parquet(f"{work}/reason_counts")
    return checked.failures("order_id")


SHOP_ORDERS_VALIDATE_SQL = """
SELECT DISTINCT order_id, reason FROM (
  SELECT order_id, 'status_unknown' AS reason FROM shop_orders
    WHERE order_status NOT IN ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
  UNION ALL SELECT order_id, 'approved_before_purchase' FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
  UNION ALL SELECT order_id, 'delivered_before_purchase' FROM shop_orders
    WHERE order_delivered_customer_date < order_purchase_timestamp
  UNION ALL SELECT order_id, 'delivered_without_date' FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
"""


def table_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and bytes per data file after writing shop orders as a Parquet table."""
    path = new_work_dir(spark, "table_file_inventory")
    _orders(spark, base_dir).write.parquet(path)
    return file_inventory(spark, path)
