"""Streaming jobs: results independent of arrival order, resumable from checkpoints."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.plans.products import PRODUCT_COLUMNS, replay_catalog
from tessera.plans.shop import dedup_latest_orders
from tessera.streaming.orders import ORDERS_SCHEMA, stream_daily_order_counts, stream_latest_orders
from tessera.streaming.paid_orders import PAYMENTS_SCHEMA, stream_paid_orders
from tessera.streaming.products import UPDATES_SCHEMA, current_products, stream_product_upserts

T = dt.datetime(2022, 3, 1, 10, 0)


def made_up_orders():
    rnd = random.Random(11)
    rows = []
    for i in range(60):
        oid = f"o{i:03d}"
        buy = T + dt.timedelta(days=rnd.randint(0, 20), minutes=i)
        rows.append((oid, f"c{i % 7}", "shipped", buy, buy + dt.timedelta(hours=2), None, None,
                     dt.datetime(buy.year, buy.month, buy.day) + dt.timedelta(days=10)))
        if i % 3 == 0:  # the same order sent again later, now delivered
            rows.append((oid, f"c{i % 7}", "delivered", buy, buy + dt.timedelta(hours=2),
                         buy + dt.timedelta(days=1), buy + dt.timedelta(days=4),
                         dt.datetime(buy.year, buy.month, buy.day) + dt.timedelta(days=10)))
        if i % 5 == 0:  # an exact repeat
            rows.append(rows[-1])
    rnd.shuffle(rows)
    return rows


def write_parts(spark, rows, schema, folder, start, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{start + p:03d}"
        )


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_streams_resume_and_match_batch(spark, scratch):
    rows = made_up_orders()
    src = f"{scratch}/landing"
    first, rest = rows[:50], rows[50:]
    write_parts(spark, first, ORDERS_SCHEMA, src, 0, 3)
    work = f"{scratch}/work"
    partial = stream_latest_orders(spark, f"{src}/*", work)
    assert as_set(partial) == as_set(dedup_latest_orders(spark.createDataFrame(first, ORDERS_SCHEMA)))
    write_parts(spark, rest, ORDERS_SCHEMA, src, 3, 2)
    full = stream_latest_orders(spark, f"{src}/*", work)
    expected = dedup_latest_orders(spark.createDataFrame(rows, ORDERS_SCHEMA))
    assert as_set(full) == as_set(expected)

    counts = stream_daily_order_counts(spark, f"{src}/*", f"{scratch}/daily")
    batch = (
        spark.createDataFrame(rows, ORDERS_SCHEMA)
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    assert as_set(counts) == as_set(batch)


def test_product_stream_equals_replay_in_any_arrival_order(spark, scratch):
    rnd = random.Random(2)
    products = spark.createDataFrame(
        [(i, f"p{i}", "toys", float(i), None) for i in range(1, 8)],
        "product_id bigint, product_name string, product_category_name string, product_price double, status string",
    )
    changes = []
    for b in range(1, 6):
        for _ in range(8):
            pid = rnd.choice([1, 1, 2, 3, 9, 10, None])  # product 1 is hot; None has no id
            stamp = dt.datetime(2021, 1, 1) + dt.timedelta(days=21 * (b - 1) + rnd.randint(-30, 20))
            changes.append((b, pid, rnd.choice(["a", "b", None]), "toys", rnd.choice([1.0, 2.0, None]),
                            rnd.choice(["active", None]), stamp))
    rnd.shuffle(changes)
    src = f"{scratch}/feed"
    write_parts(spark, changes, UPDATES_SCHEMA, src, 0, 4)
    table = stream_product_upserts(spark, products, f"{src}/*", f"{scratch}/stream", max_files_per_trigger=1)
    replayed = replay_catalog(spark, products, spark.createDataFrame(changes, UPDATES_SCHEMA), f"{scratch}/replay")
    assert as_set(current_products(table)) == as_set(replayed.read().select(*PRODUCT_COLUMNS))
    versions = [r.version for r in table.history().collect()]
    assert versions == list(range(len(versions) - 1, -1, -1)) and len(versions) == 5


def test_paid_orders_resume_and_match_batch(spark, scratch):
    orders = made_up_orders()
    rnd = random.Random(4)
    # Some orders have several payments, some none; some payments have no order, and some come twice.
    payments = [(f"o{i:03d}", n + 1, "voucher", 1, 0.1 * i + n) for i in range(0, 80, 2) for n in range(1 + i % 3)]
    payments += payments[:15]
    rnd.shuffle(payments)
    landed, work = f"{scratch}/landing", f"{scratch}/work"

    def expected(some_orders, some_payments):
        bought, paid = {}, {}
        for r in some_orders:
            bought[r[0]] = min(r[3], bought.get(r[0], r[3]))
        for p in set(some_payments):
            paid.setdefault(p[0], []).append(p[4])
        return {o: (t, len(paid[o]), round(sum(paid[o]), 6)) for o, t in bought.items() if o in paid}

    def arrive(some_orders, some_payments, start):
        write_parts(spark, some_orders, ORDERS_SCHEMA, f"{landed}/orders", start, 3)
        write_parts(spark, some_payments, PAYMENTS_SCHEMA, f"{landed}/payments", start, 2)
        rows = stream_paid_orders(spark, f"{landed}/orders/*", f"{landed}/payments/*", work, 2).collect()
        found = {r.order_id: (r.purchase_time, r.payments, round(r.total_paid, 6)) for r in rows}
        assert len(found) == len(rows)
        return found

    assert arrive(orders[:20], payments[:50], 0) == expected(orders[:20], payments[:50])
    assert arrive(orders[20:], payments[50:], 3) == expected(orders, payments)
