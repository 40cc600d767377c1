"""SQL catalog jobs: databases, external and managed tables, views, cache refresh."""

from __future__ import annotations

import os

from tessera.plans import warehouse
from tessera.session import unique_name


def test_publish_keeps_session_database_and_exposes_global_view(spark, odd_dir):
    before = spark.catalog.currentDatabase()
    db = unique_name("hrtest")
    out = warehouse.hr_catalog_publish(spark, odd_dir, database=db)
    assert spark.catalog.currentDatabase() == before
    n = out.count()
    assert n == spark.read.parquet(f"{odd_dir}/countries.parquet").count()
    other = spark.newSession()
    assert other.table(f"global_temp.{db}_countries").count() == n
    assert spark.table(f"`{db}`.regions_typed").count() == spark.table(f"`{db}`.regions").count()
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.regions").collect() if r.col_name == "Location"]
    path = location[0].data_type.replace("file:", "")
    spark.sql(f"DROP TABLE `{db}`.regions")
    assert any(f.endswith(".parquet") for f in os.listdir(path))
    again = warehouse.hr_catalog_publish(spark, odd_dir, database=db)
    assert again.count() == n


def test_inventory_lists_only_its_own_objects(spark, odd_dir):
    before = spark.catalog.currentDatabase()
    spark.range(3).createOrReplaceTempView("unrelated_view")
    try:
        inv = {r.name: (r.kind, r.columns, r.rows) for r in warehouse.catalog_table_inventory(spark, odd_dir).collect()}
    finally:
        spark.catalog.dropTempView("unrelated_view")
    assert set(inv) == {"regions", "countries", "departments", "employees_view"}
    assert inv["regions"][0] == "EXTERNAL" and inv["countries"][0] == "MANAGED" and inv["employees_view"][0] == "VIEW"
    assert spark.catalog.currentDatabase() == before
    assert not spark.catalog.tableExists("employees_view")


def test_refreshed_read_shows_only_new_files(spark, odd_dir):
    rows = warehouse.cached_table_refresh(spark, odd_dir).collect()
    assert rows and all(r.department_id <= 100 for r in rows)
