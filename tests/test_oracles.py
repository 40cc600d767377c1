"""Every job that carries a ``<NAME>_SQL`` constant must equal that SQL on DuckDB.

Runs over the odd tables (NULLs, repeated rows and keys) and over sf0.01.
"""

from __future__ import annotations

import inspect

import pytest

from tessera.plans import games, hr, ingest, planning, products, profiles, reports, shop, star, warehouse
from tests.helpers import compare, duck_views

MODULES = [games, hr, ingest, planning, products, profiles, reports, shop, star, warehouse]
# Jobs that replay every batch of the change feed as versions; checked once on odd data.
SLOW = {"product_as_of_version", "product_restore", "product_history"}
ORDERED = {"games_yearly_stats", "games_segment_revenue", "games_gross_profit", "games_yearly_profit",
           "orders_sorted_by_purchase", "top_customers_by_spend"}


def _pairs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sql = getattr(m, name.upper() + "_SQL", None)
            if isinstance(sql, str):
                out.append(pytest.param(name, fn, sql, id=name))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_oracles():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("name,fn,sql", PAIRS)
def test_matches_sql_on_odd_tables(spark, odd_dir, name, fn, sql):
    ok, msg = compare(fn(spark, odd_dir), duck_views(odd_dir), sql, ordered=name in ORDERED)
    assert ok, msg


@pytest.mark.parametrize("name,fn,sql", [p for p in PAIRS if p.values[0] not in SLOW])
def test_matches_sql_on_sf001(spark, small_dir, name, fn, sql):
    ok, msg = compare(fn(spark, small_dir), duck_views(small_dir), sql, ordered=name in ORDERED)
    assert ok, msg
