"""Status changes of re-sent orders, on a small table built here."""

from __future__ import annotations

import datetime as dt

from tessera.plans import shop


def _t(day, hour=0):
    return dt.datetime(2022, 3, day, hour)


# Made-up orders for the test: ids, statuses and times are invented.
ROWS = [
    # a: processing, then shipped, then re-sent delivered twice with new times
    ("a", "c1", "processing", _t(1), _t(1, 5), None, None, _t(20)),
    ("a", "c1", "processing", _t(1), _t(1, 5), None, None, _t(20)),  # exact repeat
    ("a", "c1", "SHIPPED ", _t(1), _t(1, 5), _t(3), None, _t(20)),  # upper-cased, trailing space
    ("a", "c1", "delivered", _t(1), _t(1, 5), _t(3), _t(9), _t(20)),
    ("a", "c1", "delivered", _t(1), _t(1, 5), _t(3), _t(11), _t(20)),  # same status, later time
    # b: sent once, no change
    ("b", "c2", "delivered", _t(2), _t(2, 1), _t(4), _t(6), _t(22)),
    # c: status missing at first, then canceled; no milestones, so seen at purchase
    ("c", "c2", None, _t(5), None, None, None, _t(25)),
    ("c", "c2", "canceled", _t(5, 1), None, None, None, _t(25)),
    # rows without an order id are not orders
    (None, "c3", "created", _t(6), None, None, None, _t(26)),
    (None, "c3", "approved", _t(6), _t(7), None, None, _t(26)),
]


def test_changes_follow_seen_time_and_skip_same_status(spark, tmp_path):
    df = spark.createDataFrame(ROWS, ", ".join(
        f"{c} {'string' if i < 3 else 'timestamp'}" for i, c in enumerate(shop.ORDER_COLUMNS)
    ))
    df.write.parquet(str(tmp_path / "shop_orders.parquet"))
    got = {
        tuple(r)
        for r in shop.orders_status_transitions(spark, str(tmp_path)).collect()
    }
    assert got == {
        ("a", "processing", "shipped", _t(1, 5), _t(3)),
        ("a", "shipped", "delivered", _t(3), _t(9)),
        ("c", None, "canceled", _t(5), _t(5, 1)),
    }


def test_no_window_gathers_one_order_in_a_task(spark, small_dir):
    df = shop.orders_status_transitions(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows, "the global position takes per-partition offsets from a window over row counts"
    assert not any("order_id" in line for line in windows)
