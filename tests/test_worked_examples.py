"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.quality import check_rules
from tessera.plans import games as G
from tessera.plans import hr, shop

GAMES = [
    # title, company, type, year, system, cost, revenue, rating
    ("Kart", "Nami", "race", 2001, "GC", 1_000_000, 3_000_000, 8),
    ("Kart", "Nami", "race", 2005, "PS2", 2_000_000, 5_000_000, 7),
    ("Tomb", "Nami", "quest", 2005, "PS3", 4_000_000, 1_000_000, 9),
    ("Golf", "Orbe", "sport", 2004, "PS2", 500_000, 900_000, 6),
    ("Golf 2", "Orbe", "sport", 2008, "PS3", 500_000, 4_500_000, 7),
    ("Lost", "Orbe", "quest", 2009, "PC", 700_000, None, None),
    ("Solo", None, "race", 2009, "PS3", 300_000, 300_000, 10),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    table("games", GAMES, "title string, company string, type string, production_year long, system string, "
          "production_cost long, revenue long, rating long")
    table("jobs", [(1, "Clerk", 1000.0, 3000.0), (2, "Chief", 5000.0, 9000.0)],
          "job_id long, jod_title string, min_salary double, max_salary double")
    people = [(1, 1, 1000.1), (1, 1, 1000.1), (2, 1, 2000.2), (3, 1, None), (4, 2, 7000.0), (5, 99, 1.0)]
    table("employees", [(i, "A", "B", None, None, None, j, s, None, None) for i, j, s in people],
          "employee_id long, first_name string, last_name string, email string, phone_number string, hire_date date, "
          "job_id long, salary double, manager_id long, department_id long")
    table("payments", [("a", 1, "card", 1, 0.1), ("a", 1, "card", 1, 0.1), ("a", 2, "voucher", 1, 5.0),
                       ("b", 1, "card", 3, 0.2), ("c", 1, "card", 1, 100.0), ("gone", 1, "card", 1, 9.0)],
          "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")

    def day(month, number, hour=0):
        return dt.datetime(2023, month, number, hour)

    orders = [
        ("a", "x", "delivered", day(1, 5, 9), day(1, 5, 10), day(1, 6), day(1, 9, 23), day(1, 9)),  # on the last day
        ("b", "x", "delivered", day(1, 31, 9), day(2, 1), day(2, 2), day(2, 11), day(2, 10)),  # a day late
        ("b", "x", "shipped", day(1, 31, 9), day(2, 1), day(2, 2), None, day(2, 10)),
        ("c", "y", "canceled", day(2, 1), None, None, None, day(2, 20)),
        ("d", "y", "delivered", day(2, 3), day(2, 2), None, None, day(2, 20)),  # approved too early, no delivery time
        ("e", "y", "LOST ", day(2, 4), None, None, None, day(2, 20)),
    ]
    table("shop_orders", orders, "order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_games_reports(spark, base):
    assert dict(rows(G.games_count_by_company(spark, base))) == {"Nami": 3, "Orbe": 3, None: 1}
    assert dict(rows(G.games_revenue_by_company(spark, base))) == {"Nami": 9_000_000, "Orbe": 5_400_000, None: 300_000}
    assert rows(G.games_yearly_stats(spark, base)) == [
        (2001, 1, 1_000_000.0, 3_000_000.0), (2004, 1, 500_000.0, 900_000.0), (2005, 2, 3_000_000.0, 3_000_000.0),
        (2008, 1, 500_000.0, 4_500_000.0), (2009, 2, 500_000.0, 300_000.0),
    ]
    assert dict(rows(G.games_profitable_by_type(spark, base))) == {"race": 2, "sport": 2}
    assert rows(G.games_segment_revenue(spark, base)) == [
        ("race", 5_300_000), ("sport", 4_500_000), ("quest", 1_000_000)
    ]
    assert rows(G.games_gross_profit(spark, base)) == [("Orbe", 4_400_000), ("Nami", 2_000_000), (None, 0)]
    assert rows(G.games_yearly_profit(spark, base)) == [
        (None, 2009, 0), ("Nami", 2001, 2_000_000), ("Nami", 2005, 0),
        ("Orbe", 2004, 400_000), ("Orbe", 2008, 4_000_000), ("Orbe", 2009, None),
    ]
    busy = {c: (n, round(cost)) for c, n, cost in rows(G.games_busy_companies(spark, base))}
    assert busy == {"Nami": (3, 2_333_333), "Orbe": (3, 566_667)}
    assert sorted(rows(G.games_top_performers(spark, base))) == [("Nami", 2, 8_000_000), ("Orbe", 1, 4_500_000)]


def test_salary_statistics_count_each_employee_once(spark, base):
    found = {r[0]: r[1:] for r in rows(hr.job_salary_stats(spark, base))}
    assert found == {"Clerk": (3, 1500.15, 2000.2, 1000.1), "Chief": (1, 7000.0, 7000.0, 7000.0)}


def test_payment_totals_are_exact(spark, base):
    found = {r[0]: r[1:] for r in rows(shop.payments_by_type(spark, base))}
    assert found == {"card": (4, 109.3, 27.325, 0.1, 100.0), "voucher": (1, 5.0, 5.0, 5.0, 5.0)}


def test_monthly_order_reports(spark, base):
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert rows(shop.late_delivery_rate_by_month(spark, base)) == [(january, 2, 1, 0.5)]
    revenue = sorted(rows(shop.monthly_delivered_revenue(spark, base)))
    assert revenue == [(january, 2, 5.3), (february, 1, 0.0)]


def test_order_rules_separate_clean_rows_from_quarantined_ones(spark, base, scratch):
    checked = check_rules(shop._orders(spark, base), shop.order_rules(), f"{scratch}/checked")
    assert sorted(r.order_id for r in checked.clean().collect()) == ["a", "b", "b", "c"]
    failing = {r.order_id: set(r[-1]) for r in checked.quarantine().collect()}
    assert failing == {"d": {"approved_before_purchase", "delivered_without_date"}, "e": {"status_unknown"}}
    assert dict(rows(checked.reason_counts())) == {
        "approved_before_purchase": 1, "delivered_without_date": 1, "status_unknown": 1
    }
