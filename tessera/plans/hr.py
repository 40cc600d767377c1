"""HR jobs: employees with their jobs, departments, managers and dependents.

Employees arrive dirty: exact repeated rows, names with stray spaces or in
decomposed Unicode, NULL dates, salaries, managers and departments, and ids
that point nowhere. Rows equal in ``employee_id`` are copies, so "count each
employee once" is a de-duplication on that key alone (a cheap hash shuffle
on one column instead of on whole rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import date_text_parts, exact_mean, tiered_deduction, year_range
from tessera.operators.hierarchy import chain_tops, descendant_counts
from tessera.sources.tables import read_table

EMPLOYEE_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "phone_number", "hire_date",
    "job_id", "salary", "manager_id", "department_id",
]


def _employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def distinct_employees(employees: DataFrame) -> DataFrame:
    """Each employee once (rows sharing an id are copies of one another)."""
    return employees.dropDuplicates(["employee_id"])


def full_name(first: str = "first_name", last: str = "last_name"):
    """First name, one space, last name, as stored; NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


# --- column derivations ------------------------------------------------------

EMPLOYEE_RENAMES = {
    "employee_id": "id_empregado",
    "first_name": "primeiro_nome",
    "last_name": "ultimo_nome",
    "phone_number": "numero_telefone",
    "hire_date": "data_contratacao",
    "job_id": "id_ocupacao",
    "salary": "salario",
    "manager_id": "id_gerente",
}


def rename_columns(df: DataFrame, renames: dict[str, str], strict: bool = False) -> DataFrame:
    """Rename many columns at once; unknown names are ignored unless ``strict``."""
    missing = [c for c in renames if c not in df.columns]
    if strict and missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def employee_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renamed employee rows with full name, hire-date text parts and payroll deduction."""
    df = rename_columns(_employees(spark, base_dir), EMPLOYEE_RENAMES)
    year, month, day = date_text_parts("data_contratacao")
    return df.select(
        "id_empregado",
        full_name("primeiro_nome", "ultimo_nome").alias("nome"),
        "primeiro_nome", "ultimo_nome", "email", "numero_telefone", "data_contratacao",
        "id_ocupacao", "salario", "id_gerente", "department_id",
        year.alias("ano_contratacao"),
        month.alias("mes_contratacao"),
        day.alias("dia_contratacao"),
        tiered_deduction("salario").alias("desconto_inss"),
    )


EMPLOYEE_ENRICHMENT_SQL = """
SELECT employee_id AS id_empregado, first_name || ' ' || last_name AS nome, first_name AS primeiro_nome,
       last_name AS ultimo_nome, email, phone_number AS numero_telefone, hire_date AS data_contratacao,
       job_id AS id_ocupacao, salary AS salario, manager_id AS id_gerente, department_id,
       strftime(hire_date, '%Y') AS ano_contratacao, strftime(hire_date, '%m') AS mes_contratacao,
       strftime(hire_date, '%d') AS dia_contratacao,
       CAST(round(CAST(salary AS DECIMAL(20,6)) * CASE
            WHEN CAST(salary AS DECIMAL(20,6)) <= 1412.00 THEN 0.075
            WHEN CAST(salary AS DECIMAL(20,6)) <= 2666.68 THEN 0.09
            WHEN CAST(salary AS DECIMAL(20,6)) <= 4000.03 THEN 0.12
            ELSE 0.14 END, 2) AS DECIMAL(14,2)) AS desconto_inss
FROM employees
"""


def employees_name_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed first name in upper, lower and title case, with its length."""
    t = F.trim(F.col("first_name"))
    return _employees(spark, base_dir).select(
        "employee_id",
        t.alias("trimmed"),
        F.upper(t).alias("upper_name"),
        F.lower(t).alias("lower_name"),
        F.initcap(t).alias("title_name"),
        F.length(t).alias("name_length"),
    )


def employees_contact_line(spark: SparkSession, base_dir: str, sep: str = " | ") -> DataFrame:
    """One contact text per employee: name, e-mail and phone joined, NULL parts skipped."""
    return _employees(spark, base_dir).select(
        "employee_id",
        F.concat_ws(sep, full_name(), F.col("email"), F.col("phone_number")).alias("contact"),
    )


EMPLOYEES_CONTACT_LINE_SQL = """
SELECT employee_id, concat_ws(' | ', first_name || ' ' || last_name, email, phone_number) AS contact
FROM employees
"""


EMPLOYEES_NAME_CLEANUP_SQL = """
SELECT employee_id, t AS trimmed, upper(t) AS upper_name, lower(t) AS lower_name,
       array_to_string(list_transform(string_split(t, ' '),
                       lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS title_name,
       CAST(length(t) AS INTEGER) AS name_length
FROM (SELECT employee_id, trim(first_name, ' ') AS t FROM employees)
"""


def employees_padded_ids(spark: SparkSession, base_dir: str, id_width: int = 12, name_width: int = 20) -> DataFrame:
    """Zero-padded id text and dot-padded surname, both cut to width."""
    return _employees(spark, base_dir).select(
        "employee_id",
        F.lpad(F.col("employee_id").cast("string"), id_width, "0").alias("id_text"),
        F.rpad(F.col("last_name"), name_width, ".").alias(f"surname_{name_width}"),
    )


EMPLOYEES_PADDED_IDS_SQL = """
SELECT employee_id, lpad(CAST(employee_id AS VARCHAR), 12, '0') AS id_text,
       rpad(last_name, 20, '.') AS surname_20
FROM employees
"""


def employees_email_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local part and domain of each address (split at every '@')."""
    parts = F.split(F.col("email"), "@", -1)
    return _employees(spark, base_dir).select(
        "employee_id", "email", F.get(parts, 0).alias("local_part"), F.get(parts, 1).alias("domain")
    )


EMPLOYEES_EMAIL_DOMAIN_SQL = """
SELECT employee_id, email, split_part(email, '@', 1) AS local_part,
       CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domain
FROM employees
"""


def employees_phone_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digits of each phone number and its first stand-alone run of three digits."""
    phone = F.col("phone_number")
    return _employees(spark, base_dir).select(
        "employee_id",
        F.regexp_replace(phone, "[^0-9]", "").alias("phone_digits"),
        F.regexp_extract(phone, r"(?<![0-9])([0-9]{3})(?![0-9])", 1).alias("first_three"),
    )


EMPLOYEES_PHONE_DIGITS_SQL = r"""
SELECT employee_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
       regexp_extract(phone_number, '(?:^|[^0-9])([0-9]{3})(?:[^0-9]|$)', 1) AS first_three
FROM employees
"""


DEFAULT_PHONE_PATTERN = r"\(0[0-9]+\)"


def employees_phone_pattern(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PHONE_PATTERN) -> DataFrame:
    """Employees whose phone number contains a match of ``pattern``."""
    return _employees(spark, base_dir).filter(F.col("phone_number").rlike(pattern)).select(
        "employee_id", "phone_number"
    )


EMPLOYEES_PHONE_PATTERN_SQL = r"""
SELECT employee_id, phone_number FROM employees
WHERE regexp_matches(phone_number, '\(0[0-9]+\)')
"""


# --- filters -----------------------------------------------------------------

def employees_hired_in_year(spark: SparkSession, base_dir: str, year: int = 1991) -> DataFrame:
    """Employees hired in ``year`` (a range on the date, pushed to the scan)."""
    return _employees(spark, base_dir).filter(year_range("hire_date", year, year))


EMPLOYEES_HIRED_IN_YEAR_SQL = "SELECT * FROM employees WHERE year(hire_date) = 1991"


def employees_hired_between_years(
    spark: SparkSession, base_dir: str, first_year: int = 1993, last_year: int = 1995
) -> DataFrame:
    """Employees hired from ``first_year`` to ``last_year``, both included."""
    return _employees(spark, base_dir).filter(year_range("hire_date", first_year, last_year))


EMPLOYEES_HIRED_BETWEEN_YEARS_SQL = "SELECT * FROM employees WHERE year(hire_date) BETWEEN 1993 AND 1995"


def employees_name_like(spark: SparkSession, base_dir: str, fragment: str = "lex") -> DataFrame:
    """Employees whose full name contains ``fragment``, ignoring case."""
    name = full_name()
    return _employees(spark, base_dir).filter(F.lower(name).contains(F.lower(F.lit(fragment)))).select(
        "employee_id", name.alias("nome")
    )


EMPLOYEES_NAME_LIKE_SQL = """
SELECT employee_id, first_name || ' ' || last_name AS nome FROM employees
WHERE contains(lower(first_name || ' ' || last_name), 'lex')
"""


def employees_without_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    return _employees(spark, base_dir).filter(F.col("manager_id").isNull())


EMPLOYEES_WITHOUT_MANAGER_SQL = "SELECT * FROM employees WHERE manager_id IS NULL"


def employees_with_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    return _employees(spark, base_dir).filter(F.col("manager_id").isNotNull())


EMPLOYEES_WITH_MANAGER_SQL = "SELECT * FROM employees WHERE manager_id IS NOT NULL"


# --- joins -------------------------------------------------------------------

def employees_with_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee rows with their job's title and salary band; the job key once."""
    emp = _employees(spark, base_dir)
    jobs = read_table(spark, base_dir, "jobs").select("job_id", "jod_title", "min_salary", "max_salary")
    return emp.join(jobs, "job_id").select(*EMPLOYEE_COLUMNS, "jod_title", "min_salary", "max_salary")


EMPLOYEES_WITH_JOB_SQL = """
SELECT e.*, j.jod_title, j.min_salary, j.max_salary
FROM employees e JOIN jobs j ON e.job_id = j.job_id
"""


def employees_unknown_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose department id is NULL or absent from departments."""
    emp = _employees(spark, base_dir)
    dep = read_table(spark, base_dir, "departments").select("department_id")
    return emp.join(dep, "department_id", "left_anti").select(*EMPLOYEE_COLUMNS)


EMPLOYEES_UNKNOWN_DEPARTMENT_SQL = """
SELECT e.* FROM employees e ANTI JOIN departments d ON e.department_id = d.department_id
"""


def hr_people_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and dependents stacked by column position."""
    emp = _employees(spark, base_dir).select(
        F.col("employee_id").alias("person_id"), "first_name", "last_name", F.lit("employee").alias("source")
    )
    dep = read_table(spark, base_dir, "dependents").select(
        "dependent_id", "first_name", "last_name", F.lit("dependent")
    )
    return emp.union(dep)


HR_PEOPLE_UNION_SQL = """
SELECT employee_id AS person_id, first_name, last_name, 'employee' AS source FROM employees
UNION ALL
SELECT dependent_id, first_name, last_name, 'dependent' FROM dependents
"""


def _employees_with_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = read_table(spark, base_dir, "jobs").select("job_id", "jod_title", "min_salary", "max_salary")
    return distinct_employees(_employees(spark, base_dir)).join(jobs, "job_id")


def job_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, maximum and minimum salary per job title over distinct employees."""
    return _employees_with_jobs(spark, base_dir).groupBy("jod_title").agg(
        F.count(F.lit(1)).alias("employees"),
        exact_mean("salary").alias("mean_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


JOB_SALARY_STATS_SQL = """
SELECT j.jod_title, count(*) AS employees,
       CAST(sum(CAST(e.salary AS DECIMAL(28,10))) AS DOUBLE) / count(e.salary) AS mean_salary,
       max(e.salary) AS max_salary, min(e.salary) AS min_salary
FROM (SELECT DISTINCT * FROM employees) e JOIN jobs j ON e.job_id = j.job_id
GROUP BY j.jod_title
"""


def department_job_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star join of distinct employees with jobs and departments; salary per pair."""
    deps = read_table(spark, base_dir, "departments").select("department_id", "department_name")
    return (
        _employees_with_jobs(spark, base_dir)
        .join(deps, "department_id")
        .groupBy("department_name", "jod_title")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.max("salary").alias("max_salary"),
            exact_mean("salary").alias("mean_salary"),
        )
    )


DEPARTMENT_JOB_SALARY_SQL = """
SELECT d.department_name, j.jod_title, count(*) AS employees, max(e.salary) AS max_salary,
       CAST(sum(CAST(e.salary AS DECIMAL(28,10))) AS DOUBLE) / count(e.salary) AS mean_salary
FROM (SELECT DISTINCT * FROM employees) e
JOIN jobs j ON e.job_id = j.job_id
JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_name, j.jod_title
"""


def job_email_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job title, its employees' non-NULL e-mails sorted by code point.

    The whole list of a title is the output row, so it is built in one task
    per title; partial lists are combined map-side first.
    """
    return _employees_with_jobs(spark, base_dir).groupBy("jod_title").agg(
        F.sort_array(F.collect_list("email")).alias("emails")
    )


JOB_EMAIL_LISTS_SQL = """
SELECT j.jod_title, coalesce(list_sort(list(e.email) FILTER (WHERE e.email IS NOT NULL)), []) AS emails
FROM (SELECT DISTINCT * FROM employees) e JOIN jobs j ON e.job_id = j.job_id
GROUP BY j.jod_title
"""


def salary_band_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct employees paid below or above their job's band, with the gap."""
    df = _employees_with_jobs(spark, base_dir).filter(F.col("salary").isNotNull())
    below = F.col("salary") < F.col("min_salary")
    above = F.col("salary") > F.col("max_salary")
    return df.filter(below | above).select(
        "employee_id",
        "job_id",
        "salary",
        F.when(below, F.lit("below")).otherwise(F.lit("above")).alias("position"),
        F.when(below, F.col("min_salary") - F.col("salary")).otherwise(F.col("salary") - F.col("max_salary")).alias(
            "gap"
        ),
    )


SALARY_BAND_CHECK_SQL = """
SELECT e.employee_id, e.job_id, e.salary,
       CASE WHEN e.salary < j.min_salary THEN 'below' ELSE 'above' END AS position,
       CASE WHEN e.salary < j.min_salary THEN j.min_salary - e.salary ELSE e.salary - j.max_salary END AS gap
FROM (SELECT DISTINCT * FROM employees) e JOIN jobs j ON e.job_id = j.job_id
WHERE e.salary IS NOT NULL AND (e.salary < j.min_salary OR e.salary > j.max_salary)
"""


# --- management hierarchy ----------------------------------------------------

def employee_management_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top of each employee's management chain and the steps to reach it."""
    tops = chain_tops(distinct_employees(_employees(spark, base_dir)))
    return tops.select(
        F.col("node").alias("employee_id"), F.col("top").alias("top_manager_id"), "depth"
    )


EMPLOYEE_MANAGEMENT_DEPTH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id FROM employees),
walk(employee_id, cur, mgr, steps) AS (
    SELECT employee_id, employee_id, manager_id, 0 FROM e
    UNION ALL
    SELECT w.employee_id, e.employee_id, e.manager_id, w.steps + 1
    FROM walk w JOIN e ON w.mgr = e.employee_id
    WHERE w.steps < (SELECT count(*) FROM e)
)
SELECT e.employee_id, r.cur AS top_manager_id, CAST(r.steps AS INTEGER) AS depth
FROM e LEFT JOIN (SELECT * FROM walk WHERE mgr IS NULL) r ON e.employee_id = r.employee_id
"""


def employee_span_of_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and all (direct or indirect) reports of every manager."""
    counts = descendant_counts(distinct_employees(_employees(spark, base_dir)))
    return counts.select(
        F.col("node").alias("manager_id"), F.col("direct").alias("direct_reports"), F.col("all").alias("all_reports")
    )


EMPLOYEE_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id FROM employees),
up(d, a) AS (
    SELECT employee_id, manager_id FROM e WHERE manager_id IN (SELECT employee_id FROM e)
    UNION
    SELECT up.d, e.manager_id FROM up JOIN e ON up.a = e.employee_id
    WHERE e.manager_id IN (SELECT employee_id FROM e)
)
SELECT m.manager_id, m.direct_reports, COALESCE(c.all_reports, 0) AS all_reports
FROM (SELECT manager_id, count(DISTINCT employee_id) FILTER (employee_id <> manager_id) AS direct_reports FROM e
      WHERE manager_id IN (SELECT employee_id FROM e)
      GROUP BY manager_id HAVING count(*) FILTER (WHERE employee_id <> manager_id) > 0) m
LEFT JOIN (SELECT a, count(DISTINCT d) AS all_reports FROM up WHERE d <> a GROUP BY a) c ON m.manager_id = c.a
"""


# --- regions and countries ----------------------------------------------------

def regions_countries_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of regions and countries on region id, both keys kept."""
    r = read_table(spark, base_dir, "regions").alias("r")
    c = read_table(spark, base_dir, "countries").alias("c")
    return r.join(c, F.col("r.region_id") == F.col("c.region_id"), "full_outer").select(
        F.col("r.region_id").alias("region_id"),
        F.col("r.region_name").alias("region_name"),
        F.col("c.country_id").alias("country_id"),
        F.col("c.country_name").alias("country_name"),
        F.col("c.region_id").alias("country_region_id"),
    )


REGIONS_COUNTRIES_FULL_SQL = """
SELECT r.region_id, r.region_name, c.country_id, c.country_name, c.region_id AS country_region_id
FROM regions r FULL OUTER JOIN countries c ON r.region_id = c.region_id
"""


COUNTRIES_PER_REGION = """
SELECT r.region_name, count(*) AS countries
FROM {countries} c INNER JOIN {regions} r ON c.region_id = r.region_id
GROUP BY r.region_name
"""
COUNTRIES_PER_REGION_SQL = COUNTRIES_PER_REGION.format(countries="countries", regions="regions")


def countries_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL join of countries with regions, counting joined rows per region name."""
    return spark.sql(
        COUNTRIES_PER_REGION,
        countries=read_table(spark, base_dir, "countries"),
        regions=read_table(spark, base_dir, "regions"),
    )


SQL_EMPLOYEE_DEPARTMENT_JOIN = """
SELECT e.employee_id, e.first_name, e.last_name, e.email, e.phone_number, e.hire_date,
       e.job_id, e.salary, e.manager_id, e.department_id, d.department_name, d.location_id
FROM {employees} e INNER JOIN {departments} d ON e.department_id = d.department_id
"""


SQL_EMPLOYEE_DEPARTMENT_JOIN_SQL = SQL_EMPLOYEE_DEPARTMENT_JOIN.format(
    employees="employees", departments="departments"
)


def sql_employee_department_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL inner join of employees and departments with table aliases."""
    return spark.sql(
        SQL_EMPLOYEE_DEPARTMENT_JOIN,
        employees=read_table(spark, base_dir, "employees"),
        departments=read_table(spark, base_dir, "departments"),
    )
