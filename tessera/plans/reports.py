"""Reports that combine several tables: HR references and payroll, customers, skills, order facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum, tiered_deduction
from tessera.operators.ordering import with_global_position
from tessera.operators.profiling import column_profiles
from tessera.plans.hr import distinct_employees
from tessera.plans.shop import dedup_latest_orders
from tessera.plans.warehouse import create_database, publish_in_own_database, publish_managed
from tessera.session import new_work_dir, unique_name
from tessera.sources.tables import read_table, read_tables

# --- HR -----------------------------------------------------------------------

MORE_REGIONS = [(97, "Terra Média"), (98, "Westeros"), (98, "Esteros"), (100, "Sistema Solar")]
MORE_COUNTRIES = [(50, "Valfenda", 91), (51, "Kings Landing", 98), (51, "Terra", 101)]


def regions_countries_extended(
    spark: SparkSession,
    base_dir: str,
    more_regions: Sequence[tuple] = MORE_REGIONS,
    more_countries: Sequence[tuple] = MORE_COUNTRIES,
) -> DataFrame:
    """Regions and countries with hand-written rows added, joined on the region.

    Rows without a partner stay, repeats multiply. Country ids are text; numbers
    among the added ones become their digits.
    """
    regions, countries = read_tables(spark, base_dir, "regions", "countries")
    regions = regions.select("region_id", "region_name").union(
        spark.createDataFrame(list(more_regions), "region_id long, region_name string")
    )
    added = [(str(country), name, region) for country, name, region in more_countries]
    countries = countries.select("country_id", "country_name", F.col("region_id").alias("country_region_id")).union(
        spark.createDataFrame(added, "country_id string, country_name string, country_region_id long")
    )
    return regions.join(countries, F.col("region_id") == F.col("country_region_id"), "full")


REGIONS_COUNTRIES_EXTENDED_SQL = """
WITH r AS (SELECT region_id, region_name FROM regions UNION ALL VALUES
  (97, 'Terra Média'), (98, 'Westeros'), (98, 'Esteros'), (100, 'Sistema Solar')),
c AS (SELECT country_id, country_name, region_id FROM countries UNION ALL VALUES
  ('50', 'Valfenda', 91), ('51', 'Kings Landing', 98), ('51', 'Terra', 101))
SELECT r.region_id, r.region_name, c.country_id, c.country_name, c.region_id AS country_region_id
FROM r FULL JOIN c ON r.region_id = c.region_id
"""


def employees_service_length(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Complete months and years that each employee has served on the day ``as_of``.

    NULL if the hire date is missing or later.
    """
    hired, day = F.col("hire_date"), F.lit(as_of).cast("date")
    months = (F.year(day) - F.year(hired)) * 12 + F.month(day) - F.month(hired)
    months = months - F.when(F.add_months(hired, months) > day, 1).otherwise(0)
    served = F.when(hired <= day, months)
    return read_table(spark, base_dir, "employees").select(
        "employee_id",
        "hire_date",
        served.cast("int").alias("service_months"),
        F.floor(served / 12).cast("int").alias("service_years"),
    )


EMPLOYEES_SERVICE_LENGTH_SQL = """
WITH m AS (SELECT employee_id, hire_date, DATE '2024-12-31' AS d,
                  (2024 - year(hire_date)) * 12 + 12 - month(hire_date) AS n FROM employees),
s AS (SELECT *, CASE WHEN hire_date <= d THEN n - (hire_date + to_months(CAST(n AS INTEGER)) > d)::INTEGER END AS m
      FROM m)
SELECT employee_id, hire_date, CAST(m AS INTEGER) AS service_months, CAST(floor(m / 12) AS INTEGER) AS service_years
FROM s
"""


def department_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees, gross salaries, deductions and net pay of each department.

    Employees without a department form a row of their own; those without a
    salary count as ``unpaid``.
    """
    employees, departments = read_tables(spark, base_dir, "employees", "departments")
    zero = F.lit(0.0)
    totals = distinct_employees(employees).groupBy("department_id").agg(
        F.count("*").alias("employees"),
        F.count(F.when(F.col("salary").isNull(), 1)).alias("unpaid"),
        F.coalesce(exact_sum("salary"), zero).alias("gross"),
        F.coalesce(exact_sum(tiered_deduction("salary")), zero).alias("deduction"),
    )
    net = (F.col("gross").cast("decimal(28,10)") - F.col("deduction").cast("decimal(28,10)")).cast("double")
    return totals.join(departments.select("department_id", "department_name"), "department_id", "left").select(
        "department_id", "department_name", "employees", "unpaid", "gross", "deduction", net.alias("net")
    )


DEPARTMENT_PAYROLL_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
p AS (SELECT department_id, CAST(salary AS DECIMAL(18,2)) AS s FROM e),
d AS (SELECT *, CAST(floor(s * CASE WHEN s <= 1412.00 THEN 0.075 WHEN s <= 2666.68 THEN 0.09
                                    WHEN s <= 4000.03 THEN 0.12 ELSE 0.14 END * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS f
      FROM p)
SELECT d.department_id, any_value(n.department_name) AS department_name, count(*) AS employees,
       count(*) - count(s) AS unpaid, CAST(coalesce(sum(s), 0) AS DOUBLE) AS gross,
       CAST(coalesce(sum(f), 0) AS DOUBLE) AS deduction, CAST(coalesce(sum(s) - sum(f), 0) AS DOUBLE) AS net
FROM d LEFT JOIN departments n ON d.department_id = n.department_id GROUP BY d.department_id
"""


def employees_country_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The department, city, country and region of every employee, as far as the ids lead."""
    employees, departments, locations, countries, regions = read_tables(
        spark, base_dir, "employees", "departments", "locations", "countries", "regions"
    )
    # Codes that come twice: the greatest name counts.
    countries = countries.groupBy("country_id").agg(F.max(F.struct("country_name", "region_id")).alias("c"))
    regions = regions.groupBy("region_id").agg(F.max("region_name").alias("region_name"))
    places = (
        departments.select("department_id", "department_name", "location_id")
        .join(locations.select("location_id", "city", "country_id"), "location_id", "left")
        .join(countries.select("country_id", "c.country_name", "c.region_id"), "country_id", "left")
        .join(regions, "region_id", "left")
    )
    return distinct_employees(employees).join(places, "department_id", "left").select(
        "employee_id", "first_name", "last_name", "department_name", "city", "country_name", "region_name"
    )


EMPLOYEES_COUNTRY_REGION_SQL = """
WITH c AS (SELECT * FROM countries QUALIFY row_number() OVER (PARTITION BY country_id
             ORDER BY country_name DESC NULLS LAST, region_id DESC NULLS LAST) = 1),
r AS (SELECT region_id, max(region_name) AS region_name FROM regions GROUP BY 1)
SELECT e.employee_id, e.first_name, e.last_name, d.department_name, l.city, c.country_name, r.region_name
FROM (SELECT DISTINCT employee_id, first_name, last_name, department_id FROM employees) e
LEFT JOIN departments d ON e.department_id = d.department_id LEFT JOIN locations l ON d.location_id = l.location_id
LEFT JOIN c ON l.country_id = c.country_id LEFT JOIN r ON c.region_id = r.region_id
"""

# Each reference: table, column, target table, target column.
HR_REFERENCES = [
    ("employees", "job_id", "jobs", "job_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("dependents", "employee_id", "employees", "employee_id"),
    ("departments", "location_id", "locations", "location_id"),
    ("locations", "country_id", "countries", "country_id"),
    ("countries", "region_id", "regions", "region_id"),
]


def hr_reference_check(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Empty and unknown ids in each reference between the HR tables.

    Rows with an unknown id go to ``quarantine``, a folder with one table for
    each reference (by default under the job's own folder).
    """
    quarantine = quarantine or f"{new_work_dir(spark, 'hr-references')}/quarantine"
    checks = []
    for table, column, target, key in HR_REFERENCES:
        known = read_table(spark, base_dir, target).select(F.col(key).alias("_known")).distinct()
        rows = read_table(spark, base_dir, table)
        rows = rows.join(known, F.col(column) == F.col("_known"), "left")
        unknown = F.col(column).isNotNull() & F.col("_known").isNull()
        name = f"{table}.{column}"
        rows.where(unknown).drop("_known").withColumn("reference", F.lit(name)).write.mode("overwrite").parquet(
            f"{quarantine}/{name}"
        )
        checks.append(
            rows.agg(
                F.count("*").alias("row_count"),
                F.count(F.when(F.col(column).isNull(), 1)).alias("empty"),
                F.count(F.when(unknown, 1)).alias("unknown"),
                F.count_distinct(F.when(unknown, F.col(column))).alias("unknown_ids"),
            ).select(F.lit(name).alias("reference"), "*")
        )
    return reduce(DataFrame.union, checks)


HR_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS reference, count(*) AS row_count, count(*) - count({c}) AS empty,
    count({c}) FILTER ({c} NOT IN (SELECT {k} FROM {u} WHERE {k} IS NOT NULL)) AS unknown,
    count(DISTINCT {c}) FILTER ({c} NOT IN (SELECT {k} FROM {u} WHERE {k} IS NOT NULL)) AS unknown_ids FROM {t}"""
    for t, c, u, k in HR_REFERENCES
)


def employees_under_pseudonyms(employees: DataFrame, dependents: DataFrame, secret: str) -> DataFrame:
    """Employees without names, contact data and ids, with keys that still tell who reports to whom.

    A key is the SHA-256 digest of ``secret``, a colon and the employee's id. Whoever
    has the secret can work out the keys of known ids, so keep it from the readers.
    """

    def key(column: str) -> Column:
        return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(column).cast("string")), 256)

    each = dependents.groupBy("employee_id").agg(F.count_distinct("dependent_id").alias("dependents"))
    people = employees.select("employee_id", "manager_id", "hire_date", "job_id", "department_id", "salary")
    return people.dropDuplicates(["employee_id"]).join(each, "employee_id", "left").select(
        key("employee_id").alias("person_key"),
        key("manager_id").alias("manager_key"),
        F.year("hire_date").alias("hire_year"),
        "job_id",
        "department_id",
        "salary",
        F.coalesce("dependents", F.lit(0)).cast("long").alias("dependents"),
    )


def hr_pseudonymised_extract(
    spark: SparkSession, base_dir: str, secret: str = "example-secret", table: str | None = None
) -> DataFrame:
    """Write the employees under pseudonyms as ``table`` and read it; a second run replaces it.

    Rows are stored in order of their keys, so their place tells nothing about the
    ids. Without a name, the table is made in a new database.
    """
    people = employees_under_pseudonyms(*read_tables(spark, base_dir, "employees", "dependents"), secret)
    return publish_in_own_database(people.orderBy("person_key"), "employee_extract", table)


HR_PSEUDONYMISED_EXTRACT_SQL = """
WITH d AS (SELECT employee_id, count(DISTINCT dependent_id) AS n FROM dependents GROUP BY 1),
e AS (SELECT DISTINCT employee_id, manager_id, hire_date, job_id, department_id, salary FROM employees)
SELECT sha256('example-secret:' || e.employee_id) AS person_key, sha256('example-secret:' || manager_id) AS manager_key,
       CAST(year(hire_date) AS INTEGER) AS hire_year, job_id, department_id, salary, coalesce(n, 0) AS dependents
FROM e LEFT JOIN d ON e.employee_id = d.employee_id
"""

# --- all tables ---------------------------------------------------------------

PROFILED_TABLES = [
    "regions", "countries", "locations", "departments", "jobs", "employees", "dependents",
    "shop_orders", "payments", "games", "products", "product_updates", "profiles",
]


def tables_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How filled, varied and uneven each column of the HR, shop, games, product and people tables is."""
    return column_profiles({name: read_table(spark, base_dir, name) for name in PROFILED_TABLES})


TABLES_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
       CAST(coalesce(sum(n) FILTER (v LIKE ' %' OR v LIKE '% '), 0) AS BIGINT) AS padded
FROM (SELECT column_name, v, count(*) AS n
      FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
      GROUP BY 1, 2) GROUP BY column_name"""
    for t in PROFILED_TABLES
)

# --- shop ---------------------------------------------------------------------


def order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: its current record, its payments and how its delivery went."""
    paid = payments.distinct().groupBy("order_id").agg(
        F.count("*").alias("payments"),
        exact_sum("payment_value").alias("total_paid"),
        F.max("payment_installments").alias("installments"),
    )
    delivered, bought = F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")
    return dedup_latest_orders(orders).join(paid, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.lower(F.trim("order_status")).alias("status"),
        F.col("order_purchase_timestamp").alias("purchase_time"),
        F.col("order_delivered_customer_date").alias("delivered_time"),
        F.datediff(delivered, bought).alias("delivery_days"),
        (delivered > F.to_date("order_estimated_delivery_date")).alias("late"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
        "installments",
    )


def shop_order_facts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the order facts as ``table`` and read it; a second run replaces it.

    Without a name, the table is made in a new database.
    """
    if table is None:
        database = create_database(spark, unique_name("shop"), f"{new_work_dir(spark, 'order-facts')}/db")
        table = f"`{database}`.order_facts"
    publish_managed(order_facts(*read_tables(spark, base_dir, "shop_orders", "payments")), table)
    return spark.table(table)


SHOP_ORDER_FACTS_SQL = """
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
       order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
       order_approved_at DESC NULLS LAST, order_status, customer_id, order_purchase_timestamp,
       order_estimated_delivery_date) = 1),
p AS (SELECT order_id, count(*) AS n, sum(CAST(payment_value AS DECIMAL(28,10))) AS total,
             max(payment_installments) AS installments FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
SELECT o.order_id, customer_id, lower(trim(order_status)) AS status, order_purchase_timestamp AS purchase_time,
       order_delivered_customer_date AS delivered_time,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))
            AS INTEGER) AS delivery_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
       coalesce(n, 0) AS payments, CAST(coalesce(total, 0) AS DOUBLE) AS total_paid, installments
FROM o LEFT JOIN p ON o.order_id = p.order_id
"""


def fifths(df: DataFrame, value: str) -> Column:
    """Score 1 to 5 of ``value``: 1 plus the fifths of all rows that have a smaller one.

    A row's score is one more than the number of fifths that end below its
    value; only those four values pass through the driver.
    """
    ranked = with_global_position(df.select(value), [F.col(value)])
    count = df.count()
    ends = [-(-k * count // 5) for k in range(1, 5)]
    found = {r.position: r[value] for r in ranked.where(F.col("position").isin(ends)).collect()}
    return 1 + sum((F.when(F.col(value) > F.lit(found[e]), 1).otherwise(0) for e in ends if e in found), F.lit(0))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, with scores from 1 to 5."""
    orders, payments = read_tables(spark, base_dir, "shop_orders", "payments")
    money = F.round(F.col("payment_value").cast("decimal(28,10)"), 2)
    paid = payments.distinct().groupBy("order_id").agg(F.sum(money).alias("paid"))
    # A customer's rows of one order are combined first, so that one with very many orders is spread.
    bought = orders.groupBy("customer_id", "order_id").agg(F.max("order_purchase_timestamp").alias("at"))
    customers = bought.join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.to_date(F.max("at")).alias("last_purchase"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("spend"),
    ).checkpoint()
    return customers.select(
        "*",
        fifths(customers, "last_purchase").alias("recency_score"),
        fifths(customers, "orders").alias("frequency_score"),
        fifths(customers, "spend").alias("spend_score"),
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH p AS (SELECT order_id, sum(CAST(round(CAST(payment_value AS DECIMAL(28,10)), 2) AS DECIMAL(18,2))) AS paid
           FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
o AS (SELECT customer_id, order_id, max(order_purchase_timestamp) AS seen FROM shop_orders GROUP BY ALL),
c AS (SELECT customer_id, CAST(max(seen) AS DATE) AS last_purchase, count(*) AS orders,
             CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS spend
      FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""

# --- people -------------------------------------------------------------------


def profiles_skill_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills that people have together, and how much more often than by chance (``lift``)."""
    profiles = read_table(spark, base_dir, "profiles").select("skills")
    clean = F.array_distinct(F.transform("skills", lambda s: F.lower(F.trim(s))))
    people = profiles.select(F.filter(clean, lambda s: s != "").alias("skills"))
    each = people.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("n"))
    pairs = people.select("skills", F.explode("skills").alias("skill_a"))
    pairs = pairs.select("skill_a", F.explode("skills").alias("skill_b")).where("skill_a < skill_b")
    pairs = pairs.groupBy("skill_a", "skill_b").agg(F.count("*").alias("profiles_both"))
    lift = F.col("profiles_both") * F.lit(float(profiles.count())) / (F.col("profiles_a") * F.col("profiles_b"))
    return (
        pairs.join(each.select(F.col("skill").alias("skill_a"), F.col("n").alias("profiles_a")), "skill_a")
        .join(each.select(F.col("skill").alias("skill_b"), F.col("n").alias("profiles_b")), "skill_b")
        .select("skill_a", "skill_b", "profiles_both", "profiles_a", "profiles_b", lift.alias("lift"))
    )


PROFILES_SKILL_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT profile_id, lower(trim(s)) AS s FROM (SELECT profile_id, unnest(skills) AS s FROM profiles)
           WHERE trim(s) <> ''),
n AS (SELECT s, count(*) AS n FROM p GROUP BY 1)
SELECT a.s AS skill_a, b.s AS skill_b, count(*) AS profiles_both, any_value(x.n) AS profiles_a,
       any_value(y.n) AS profiles_b,
       count(*) * (SELECT count(*) FROM profiles)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM p a JOIN p b ON a.profile_id = b.profile_id AND a.s < b.s JOIN n x ON x.s = a.s JOIN n y ON y.s = b.s GROUP BY 1, 2
"""
