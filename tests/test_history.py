"""Versioned tables under stops, rival writers and retention; sessions without a shared folder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import session
from tessera.operators.snapshots import VersionedTable, VersionExpiredError
from tessera.plans import delivery_model, products, shop

T0 = dt.datetime(2024, 1, 1)


def test_a_stop_before_the_version_is_listed_leaves_it_free(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.overwrite(spark.range(3), at=T0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_add_versions", stop)
        for write in (table.overwrite, table.add):
            with pytest.raises(KeyboardInterrupt):
                write(spark.range(5), at=T0)
    assert table.latest_version() == 0 and table.read().count() == 3
    assert table.add(spark.range(7), at=T0) == 1 and table.read().count() == 10


def test_an_expired_version_stays_unreadable_after_a_restore(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    for day in range(3):
        table.overwrite(spark.range(day + 1), at=T0 + dt.timedelta(days=20 * day))
    table.restore(0, at=T0 + dt.timedelta(days=60))
    kept = table.retain(f"{scratch}/kept", now=T0 + dt.timedelta(days=61))
    assert kept.read().count() == 1 and table.read(0).count() == 1
    assert {r.version: r.readable for r in kept.readable_versions().collect()} == {0: False, 1: False, 2: True, 3: True}
    with pytest.raises(VersionExpiredError):
        kept.read(0)
    assert kept.add(spark.range(2), at=T0) == 4 and kept.read().count() == 3


def test_a_large_batch_is_written_by_several_tasks(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", keys=["id"])
    table.create("id long")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100kb")
    try:
        rows = spark.range(400_000).select("id", F.when(F.col("id") < 300_000, 1).otherwise(2).cast("long").alias("batch"))
        table.add_batches(rows.repartition(8), "batch", {1: T0, 2: T0})
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [f for f in table.read(1).inputFiles() if "_version=1/" in f]
    assert len(files) > 1 and table.read(1).count() == 300_000 and table.read().count() == 400_000


def test_replay_needs_as_many_jobs_for_many_batches_as_for_few(spark, scratch, small_dir):
    catalogue, feed = products._products(spark, small_dir), products._updates(spark, small_dir)
    jobs = []
    for most in (2, 40):
        group = f"replay-{most}"
        spark.sparkContext.setJobGroup(group, group)
        products.replay_catalog(spark, catalogue, feed.where(F.col("batch_id") <= most), f"{scratch}/{most}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert jobs[1] <= jobs[0] + 5


def test_a_session_without_a_shared_folder_says_how_to_set_it(spark, monkeypatch):
    monkeypatch.setattr(session, "_CHECKPOINT_KEY", "spark.no.such.dir")
    with pytest.raises(RuntimeError, match="when you build the session"):
        session.new_work_dir(spark, "x")


def test_months_apart_does_not_depend_on_the_time_zone(spark):
    rows = [
        (dt.datetime(2023, 2, 15), dt.datetime(2023, 3, 10), 0.83870968),
        (dt.datetime(2023, 1, 31, 5), dt.datetime(2023, 2, 28), 1.0),
        (dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 4, 20), round(1 + (8 - 2.5 / 24) / 31, 8)),
        (dt.datetime(2023, 5, 4, 12), dt.datetime(2023, 5, 4), 0.0),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in df.select(shop.months_apart("a", "b")).collect()] == [r[2] for r in rows]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_model_learns_only_from_orders_delivered_before_the_cutoff(spark):
    cutoff, day, bought = dt.datetime(2023, 6, 1), dt.datetime(2023, 5, 10), dt.datetime(2023, 5, 1)
    rows = [
        ("in time", "delivered", dt.datetime(2023, 5, 10, 22), day, 0.0),
        ("late", "delivered", dt.datetime(2023, 5, 12), day, 1.0),
        ("came after the cutoff", "delivered", dt.datetime(2023, 6, 3), day, None),
        ("on its way", "shipped", None, day, None),
        ("canceled", "canceled", None, day, None),
        ("canceled on arrival", "canceled", dt.datetime(2023, 5, 9), day, None),
        ("not due yet", "delivered", dt.datetime(2023, 5, 20), dt.datetime(2023, 6, 1), None),
    ]
    orders = spark.createDataFrame(
        [(i, "c", status, bought, bought, bought, came, due) for i, status, came, due, _ in rows],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at "
        "timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz",
    )
    payments = spark.createDataFrame(
        [], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    )
    features = delivery_model.order_features(orders, payments)
    found = delivery_model.training_rows(features, F.lit(cutoff).cast("timestamp_ntz")).collect()
    assert {r.order_id: r.late for r in found} == {i: late for i, *_, late in rows if late is not None}
