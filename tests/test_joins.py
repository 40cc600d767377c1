"""Join identities over tables with repeated and orphan keys."""

from __future__ import annotations

from tessera.plans import hr, shop


def test_left_join_is_inner_plus_unmatched(spark, odd_dir):
    inner = shop.orders_payments_inner(spark, odd_dir).count()
    left = shop.orders_with_payments_left(spark, odd_dir).count()
    unmatched = shop.orders_without_payment(spark, odd_dir).count()
    assert left == inner + unmatched


def test_full_join_adds_unmatched_payments(spark, odd_dir):
    full = shop.orders_payments_full(spark, odd_dir)
    left = shop.orders_with_payments_left(spark, odd_dir).count()
    only_payments = full.filter("order_id IS NULL").count()
    assert full.count() == left + only_payments
    assert full.filter("order_id IS NULL AND payment_order_id IS NULL").count() == 0


def test_managers_split_employees_exactly(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/employees.parquet").count()
    with_m = hr.employees_with_manager(spark, odd_dir).count()
    without = hr.employees_without_manager(spark, odd_dir).count()
    assert with_m + without == total
