"""Publishing datasets as SQL databases, tables and views.

Every job works in a database of its own, created with an explicit location
under the job's folder, and addresses tables by qualified name, so the
session's current database and settings are left as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, unique_name
from tessera.sources.tables import read_table

REGIONS_DDL = "region_id BIGINT, region_name STRING"
COUNTRIES_DDL = "country_id STRING, country_name STRING, region_id BIGINT"


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def publish_external(df: DataFrame, table: str, path: str) -> None:
    """Save ``df`` as an external Parquet table at ``path`` (a drop keeps the files)."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)


def publish_managed(df: DataFrame, table: str) -> None:
    """Save ``df`` as a managed Parquet table (a drop deletes the files)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def publish_in_own_database(df: DataFrame, label: str, table: str | None = None) -> DataFrame:
    """Save ``df`` as the managed ``table`` and read it; without a name, as ``label`` in a new database."""
    spark = df.sparkSession
    if table is None:
        table = f"`{create_database(spark, unique_name(label), f'{new_work_dir(spark, label)}/db')}`.{label}"
    publish_managed(df, table)
    return spark.table(table)


def _same_rows(source: DataFrame, published: DataFrame) -> None:
    """Fail unless the published object has as many rows as its source."""
    there, here = published.count(), source.count()
    if there != here:
        raise RuntimeError(f"published {there} of {here} rows")


def hr_catalog_publish(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Publish regions and countries into a database; return the countries table.

    Regions become an external table, then a second typed table is declared
    over the same files and read by name. Countries are inserted with
    ``INSERT ... SELECT`` into an empty typed managed table from a temporary
    view, and exposed application-wide as a global temporary view.
    """
    work = new_work_dir(spark, "hr_catalog_publish")
    db = create_database(spark, database or unique_name("hr"), f"{work}/db")
    regions = read_table(spark, base_dir, "regions")
    countries = read_table(spark, base_dir, "countries")

    regions_path = f"{work}/external/regions"
    publish_external(regions, f"`{db}`.regions", regions_path)
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.regions_typed")
    spark.sql(
        f"CREATE TABLE `{db}`.regions_typed ({REGIONS_DDL}) USING parquet OPTIONS (path '{regions_path}')"
    )
    _same_rows(regions, spark.table(f"`{db}`.regions_typed"))

    spark.sql(f"DROP TABLE IF EXISTS `{db}`.countries")
    spark.sql(f"CREATE TABLE `{db}`.countries ({COUNTRIES_DDL}) USING parquet")
    view = unique_name("countries_src")
    countries.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT INTO `{db}`.countries SELECT country_id, country_name, region_id FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    view_name = f"{db}_countries"
    spark.table(f"`{db}`.countries").createOrReplaceGlobalTempView(view_name)
    global_db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    _same_rows(countries, spark.newSession().table(f"{global_db}.{view_name}"))
    return spark.table(f"`{db}`.countries")


HR_CATALOG_PUBLISH_SQL = "SELECT country_id, country_name, region_id FROM countries"


def catalog_table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind, column count and row count of each object published in a fresh database."""
    work = new_work_dir(spark, "catalog_table_inventory")
    db = create_database(spark, unique_name("inventory"), f"{work}/db")
    publish_external(read_table(spark, base_dir, "regions"), f"`{db}`.regions", f"{work}/external/regions")
    publish_managed(read_table(spark, base_dir, "countries"), f"`{db}`.countries")
    publish_managed(read_table(spark, base_dir, "departments"), f"`{db}`.departments")
    view = "employees_view"
    had_view = spark.catalog.tableExists(view)
    previous = spark.table(view) if had_view else None
    read_table(spark, base_dir, "employees").createOrReplaceTempView(view)
    try:
        parts = []
        for t in spark.catalog.listTables(db):
            if t.isTemporary and t.name.lower() != view:
                continue
            name = t.name if t.isTemporary else f"`{db}`.`{t.name}`"
            kind = "VIEW" if t.isTemporary or t.tableType == "VIEW" else t.tableType
            df = spark.table(name)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(t.name.lower()).alias("name"),
                    F.lit(kind).alias("kind"),
                    F.lit(len(df.columns)).alias("columns"),
                    "rows",
                )
            )
    finally:
        if previous is not None:
            previous.createOrReplaceTempView(view)
        else:
            spark.catalog.dropTempView(view)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_TABLE_INVENTORY_SQL = """
SELECT 'regions' AS name, 'EXTERNAL' AS kind, 2 AS columns, count(*) AS rows FROM regions
UNION ALL SELECT 'countries', 'MANAGED', 3, count(*) FROM countries
UNION ALL SELECT 'departments', 'MANAGED', 3, count(*) FROM departments
UNION ALL SELECT 'employees_view', 'VIEW', 10, count(*) FROM employees
"""


def cached_table_refresh(spark: SparkSession, base_dir: str, max_department_id: int = 100) -> DataFrame:
    """Read a cached table correctly after its files are replaced, then release the cache.

    The table is cached and read, its files are overwritten behind the
    catalog's back with the departments up to ``max_department_id``, the table
    is refreshed and read again. The second read is materialised under the
    job folder before the cache is released, so the result does not depend
    on the cache.
    """
    work = new_work_dir(spark, "cached_table_refresh")
    db = create_database(spark, unique_name("refresh"), f"{work}/db")
    table = f"`{db}`.departments"
    path = f"{work}/external/departments"
    deps = read_table(spark, base_dir, "departments")
    publish_external(deps, table, path)
    spark.catalog.cacheTable(table)
    try:
        spark.table(table).count()
        deps.filter(F.col("department_id") <= max_department_id).write.mode("overwrite").parquet(path)
        spark.catalog.refreshTable(table)
        second = f"{work}/second_read"
        spark.table(table).write.parquet(second)
    finally:
        spark.catalog.uncacheTable(table)
    return spark.read.parquet(second)


CACHED_TABLE_REFRESH_SQL = "SELECT * FROM departments WHERE department_id <= 100"
