"""Plan properties and accuracy of the approximate and learned jobs."""

from __future__ import annotations

import inspect

from pyspark.sql import functions as F

from tessera.operators.changes import upsert
from tessera.plans import delivery_model, games, hr, products, profiles, shop, star
from tessera.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_plans(spark, small_dir):
    for m in (games, hr, profiles, shop, star):
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "base_dir"] or name in {
                "employee_management_depth", "employee_span_of_control", "orders_sorted_by_purchase",
                "shop_orders_validate", "table_file_inventory",
            }:
                continue
            text = plan_text(fn(spark, small_dir))
            assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_year_filters_reach_the_scan(spark, small_dir):
    text = plan_text(shop.orders_lost_in_year(spark, small_dir))
    assert "PushedFilters" in text and "order_approved_at" in text.split("PushedFilters")[1][:400]
    text = plan_text(hr.employees_hired_in_year(spark, small_dir))
    assert "hire_date" in text.split("PushedFilters")[1][:300]


def test_star_summary_prunes_columns_and_aggregates_before_joining(spark, small_dir):
    df = star.region_segment_order_summary(spark, small_dir)
    physical = plan_text(df)
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double>" in physical
    text = df._jdf.queryExecution().optimizedPlan().toString()
    first_join = text.find("Join")
    assert text.find("Aggregate", first_join) > first_join


def test_snapshot_read_scans_one_snapshot(spark, scratch):
    from tessera.operators.snapshots import VersionedTable

    t = VersionedTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(10).withColumnRenamed("id", "k"))
    t.overwrite(spark.range(3).withColumnRenamed("id", "k"))
    files = t.read(0).inputFiles()
    assert files and all("_version=0/" in f for f in files)


def test_approximate_distinct_customers_within_tolerance(spark, small_dir):
    approx = {r.month: r.customers_estimate for r in shop.approx_distinct_customers_by_month(spark, small_dir).collect()}
    exact = {
        r.month: r.n
        for r in read_table(spark, small_dir, "shop_orders")
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= (2 if n < 100 else 0.08 * n), m


def test_approximate_quantiles_rank_within_tolerance(spark, small_dir):
    got = {r.payment_type: r for r in shop.approx_payment_value_quantiles(spark, small_dir).collect()}
    vals = {}
    for r in shop.distinct_payments(read_table(spark, small_dir, "payments")).select(
        "payment_type", "payment_value"
    ).collect():
        vals.setdefault(r.payment_type, []).append(r.payment_value)
    for t, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[t].payments == n
        for p, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (t, p)


def test_late_delivery_model_beats_chance_on_later_orders(spark, small_dir):
    assert delivery_model.held_out_auc(spark, small_dir) > 0.7
    scored = delivery_model.order_late_delivery_model(spark, small_dir)
    assert scored.count() > 0
    assert scored.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_replayed_history_metrics(spark, small_dir):
    h = products.product_history(spark, small_dir).collect()
    assert [r.version for r in h] == list(range(len(h) - 1, -1, -1))
    assert h[-1].operation == "CREATE TABLE" and h[-1].rows_after == 0
    n_products = read_table(spark, small_dir, "products").count()
    assert h[-2].inserted == n_products and h[-2].batch_id is None
    for newer, older in zip(h, h[1:]):
        if newer.operation == "MERGE" and newer.batch_id is not None:
            assert newer.rows_after == older.rows_after + newer.inserted


def test_merge_with_a_small_batch_leaves_the_table_in_place(spark, scratch):
    table = spark.range(200_000).select("id", F.concat(F.lit("name"), F.col("id")).alias("name"))
    batch = spark.range(100, 300_000, 30_000).select("id", F.lit("new").alias("name"))
    for df, name in ((table, "table"), (batch, "batch")):
        df.write.parquet(f"{scratch}/{name}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # the batch fits, the table doesn't
    try:
        read = [spark.read.parquet(f"{scratch}/{name}") for name in ("table", "batch")]
        merged = upsert(*read, on=["id"], source_unique=True)
        kept = plan_text(merged.where("_change != 'inserted'"))
        assert merged.count() == 200_003
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in kept and "hashpartitioning" not in kept.split("Union")[1].split("LeftAnti")[0]


def test_hot_key_groupings_combine_before_the_shuffle(spark, small_dir):
    jobs = [
        (shop.customer_order_counts, "customer_id"),
        (shop.customer_spend_profile, "customer_id"),
        (shop.top_customers_by_spend, "customer_id"),
        (games.games_revenue_by_company, "company"),
        (games.games_busy_companies, "company"),
        (hr.job_email_lists, "jod_title"),
    ]
    for fn, key in jobs:
        text = plan_text(fn(spark, small_dir))
        exchange = text.find(f"Exchange hashpartitioning({key}")
        assert exchange >= 0, fn.__name__
        below = text[exchange:]
        assert "partial_" in below.split("Exchange")[1] or "partial_" in below[:2000], fn.__name__


def test_products_merge_splits_off_null_keys(spark, small_dir):
    text = plan_text(products.product_merge_listed_columns(spark, small_dir))
    assert "isnull(product_id" in text
