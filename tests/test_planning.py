"""Demand forecast, similar sets, column profiles, periods and pseudonyms on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tessera.operators.profiling import column_profiles
from tessera.operators.similar_sets import most_similar
from tessera.plans import planning, products, reports
from tests.helpers import write_tables

START = dt.date(2023, 6, 5)
BOUGHT = "order_id string, order_purchase_timestamp timestamp_ntz"


def made_up_orders(days, per_day):
    """Orders of ``days`` before START; ``per_day`` gives their number for a date."""
    dates = [START - dt.timedelta(days=i) for i in range(1, days + 1)]
    return [(f"{d}-{i}", dt.datetime(d.year, d.month, d.day, i % 24)) for d in dates for i in range(per_day(d))]


def test_forecast_follows_weekdays_and_level_and_ignores_later_rows(spark):
    rows = made_up_orders(84, lambda d: 2 if d.weekday() == 6 else 8)
    later = [(f"later{i}", dt.datetime(2023, 6, 5, 1)) for i in range(50)] + [(rows[0][0], dt.datetime(2023, 6, 9))]
    for extra in ([], later):
        found = planning.demand_forecast(spark.createDataFrame(rows + extra, BOUGHT), START).collect()
        days = {r.day: round(r.forecast, 6) for r in found}
        assert days == {START + dt.timedelta(days=i): 2 if i % 7 == 6 else 8 for i in range(28)}


def test_forecast_of_short_and_missing_history(spark):
    few = spark.createDataFrame(made_up_orders(3, lambda d: 6), BOUGHT)
    assert {r.forecast for r in planning.demand_forecast(few, START).collect()} == {6.0}
    none = planning.demand_forecast(few.limit(0), START).collect()
    assert len(none) == 28 and {r.forecast for r in none} == {0.0}


def test_forecast_is_no_worse_than_repeating_the_last_four_weeks(spark, data_root):
    base = f"{data_root}/sf0.1"
    orders = spark.read.parquet(f"{base}/shop_orders.parquet")
    first = orders.groupBy("order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("day"))
    counts = {r.day: r["count"] for r in first.groupBy("day").count().collect()}
    for start in (None, dt.date(2022, 12, 20)):
        rows = planning.shop_demand_forecast(spark, base, start).collect()
        repeated = sum(abs(r.actual - counts.get(r.day - dt.timedelta(days=28), 0)) for r in rows)
        assert len(rows) == 28 and sum(abs(r.actual - r.forecast) for r in rows) <= 1.1 * repeated


def test_days_after_the_data_have_no_actual(spark, scratch):
    write_tables(spark, scratch, {"shop_orders": spark.createDataFrame(made_up_orders(30, lambda d: 3), BOUGHT)})
    rows = planning.shop_demand_forecast(spark, scratch, START - dt.timedelta(days=2)).orderBy("day").collect()
    assert [r.actual for r in rows] == [3, 3] + [None] * 26


def test_most_similar_equals_brute_force(spark):
    rnd = random.Random(3)
    # Many equal sets, one item that most rows have, rare items, rows alone with theirs, and empty ones.
    rows = [(i, sorted({"all"} | set(rnd.choices("abcdefgh", k=rnd.randint(1, 4))))) for i in range(150)]
    rows += [(i, ["all", "a"]) for i in range(150, 190)] + [(i, []) for i in range(190, 195)]
    rows += [(195, ["x", "y"]), (196, ["y", "z", "w"]), (197, ["alone"]), (198, ["all"]), (199, None)]
    expected = {}
    for i, items in rows:
        near = []
        for j, other in rows:
            shared = len(set(items or []) & set(other or []))
            if i != j and shared:
                near.append((-shared / len(set(items) | set(other)), j, shared))
        expected.update({(i, n + 1): (j, s, -d) for n, (d, j, s) in enumerate(sorted(near)[:4])})
    found = most_similar(spark.createDataFrame(rows, "id long, items array<string>"), 4).collect()
    assert {(r.id, r.rank): (r.similar_id, r.shared, r.similarity) for r in found} == expected
    assert len(found) == len(expected)


def test_profiles_tell_values_apart_and_keep_empty_tables(spark):
    rows = [(0.0, ["a, b"], " x"), (-0.0, ["a", "b"], "x"), (1.5, ["a", None], "x"), (None, [], None), (1.5, None, "X ")]
    odd = spark.createDataFrame(rows, "`a.b` double, items array<string>, text string")
    found = column_profiles({"odd": odd, "empty": odd.limit(0)}).collect()
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in found}
    assert got == {
        ("odd", "a.b"): (5, 1, 2, 2, 0),
        ("odd", "items"): (5, 1, 4, 1, 0),
        ("odd", "text"): (5, 1, 3, 2, 2),
        **{("empty", c): (0, 0, 0, 0, 0) for c in odd.columns},
    }


def test_periods_of_late_repeated_and_unchanged_states(spark):
    at = [dt.datetime(2022, 1, d) for d in range(1, 6)]
    state = "product_id long, product_name string, product_category_name string, product_price double, status string"
    known = spark.createDataFrame([(1, "a", "k", 1.0, None)], state)
    changes = [
        (3, 1, "a", "k", 1.0, None, at[0]),  # changes nothing
        (1, 1, "b", "k", 1.0, None, at[2]),
        (2, 1, "a", None, 1.0, None, at[2]),  # the same time in a later batch
        (9, 1, "c", "k", 1.0, None, at[1]),  # arrives late
        (1, 2, "n", None, None, None, at[3]),
        (2, 2, "n", None, None, None, at[4]),
        (1, None, "z", None, None, None, at[3]),
    ]
    feed = spark.createDataFrame(changes, f"batch_id long, {state}, updated_at timestamp_ntz")
    found = products.validity_periods(known, feed).collect()
    assert sorted(((r.product_id, r.valid_from, r.valid_to, r.product_name) for r in found), key=repr) == sorted(
        [(1, None, at[1], "a"), (1, at[1], at[2], "c"), (1, at[2], None, "a"), (2, at[3], None, "n")], key=repr
    )


def test_extract_keeps_the_tree_of_managers_and_no_ids(spark, odd_dir):
    tables = [spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("employees", "dependents")]
    keys = []
    for secret in ("one", "two"):  # made up for this test
        rows = reports.employees_under_pseudonyms(*tables, secret).collect()
        keys.append({r.person_key for r in rows})
        assert {r.manager_key for r in rows} - {None} <= keys[-1]
    assert not set.intersection(*keys) and len(keys[0]) == tables[0].select("employee_id").distinct().count()
    names = set(itertools.chain(rows[0].asDict()))
    assert names == {"person_key", "manager_key", "hire_year", "job_id", "department_id", "salary", "dependents"}
