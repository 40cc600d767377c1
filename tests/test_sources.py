"""CSV and Parquet sources and sinks."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans.ingest import csv_roundtrip, ingest_landing
from tessera.sources.csv import csv_scan, write_csv
from tessera.sources.parquet import file_inventory

SCHEMA = "id bigint, name string, ts timestamp_ntz, d date, v double"


def tricky_rows():
    # Made-up values chosen to break naive CSV handling.
    return [
        (1, 'He said "hi", then left', dt.datetime(2021, 1, 1, 0, 0, 0, 1), dt.date(2020, 2, 29), 1.5),
        (2, "  padded  ", dt.datetime(2022, 6, 30, 23, 59, 59, 999999), None, None),
        (3, "", None, dt.date(1999, 12, 31), -0.25),
        (4, None, dt.datetime(2023, 3, 4, 5, 6, 7), dt.date(2001, 1, 1), 1e10),
        (5, "line one\nline two, with comma", dt.datetime(2020, 1, 1), None, 0.0),
        (6, "O'Hara – São João", dt.datetime(2020, 1, 1), None, 3.0),
        (6, "O'Hara – São João", dt.datetime(2020, 1, 1), None, 3.0),
    ]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(tricky_rows(), SCHEMA)
    back = csv_roundtrip(spark, df, f"{scratch}/csv", options={"multiLine": "true"})
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_header_must_match_declared_schema(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    write_csv(df, f"{scratch}/csv")
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/csv", "id bigint, other string").collect()


def test_landing_ingest_counts_rows_and_nulls(spark, scratch):
    write_csv(spark.createDataFrame([(1, "a"), (None, "b"), (None, "b")], "k bigint, s string"), f"{scratch}/land/one")
    write_csv(spark.createDataFrame([("x", 1.0, None)], "a string, b double, c date"), f"{scratch}/land/Two")
    out = ingest_landing(spark, f"{scratch}/land", f"{scratch}/bronze",
                         {"one": "k bigint, s string", "Two": "a string, b double, c date"})
    got = {r.dataset: (r.rows, r.columns, r.nulls_in_first_column) for r in out.collect()}
    assert got == {"one": (3, 2, 2), "two": (1, 3, 0)}
    again = ingest_landing(spark, f"{scratch}/land", f"{scratch}/bronze",
                           {"one": "k bigint, s string", "Two": "a string, b double, c date"})
    assert {r.dataset: r.rows for r in again.collect()} == {"one": 3, "two": 1}


def test_file_inventory_sums_to_row_count(spark, scratch):
    spark.range(1000).repartition(3).write.parquet(f"{scratch}/p")
    inv = file_inventory(spark, f"{scratch}/p").collect()
    assert len(inv) == 3 and sum(r.rows for r in inv) == 1000 and all(r.bytes > 0 for r in inv)


@pytest.mark.parametrize("quote", ["'", '"'])
def test_csv_keeps_empty_texts_nulls_and_quotes_with_either_quote(spark, scratch, quote):
    rows = [(1, ""), (2, None), (3, "it's"), (4, 'say "hi"'), (5, " a, b "), (6, "'"), (7, '"')]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, f"{scratch}/csv", {"quote": quote})
    back = csv_scan(spark, f"{scratch}/csv", "id long, text string", {"quote": quote})
    assert sorted(map(tuple, back.collect())) == rows


def test_large_csv_file_is_read_by_several_tasks(spark, scratch):
    write_csv(spark.range(200_000).coalesce(1), f"{scratch}/csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        read = csv_scan(spark, f"{scratch}/csv", "id long")
        assert read.rdd.getNumPartitions() > 3 and read.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
