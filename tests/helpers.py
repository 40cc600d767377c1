"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{base_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits) if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize_rows(rows, digits: int = 10) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def compare(spark_df, con, sql: str, ordered: bool = False, digits: int = 10) -> tuple[bool, str]:
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    rel = con.sql(sql)
    dcols = [c for c in rel.columns]
    scols = spark_df.columns
    if dcols != scols:
        return False, f"columns differ: spark {scols} duckdb {dcols}"
    s_rows = normalize_rows(spark_df.collect(), digits)
    d_rows = normalize_rows(rel.fetchall(), digits)
    if ordered:
        if s_rows != d_rows:
            first = next((i for i, (a, b) in enumerate(zip(s_rows, d_rows)) if a != b), None)
            return False, f"order or rows differ at {first}: {len(s_rows)} vs {len(d_rows)}"
        return True, ""
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:3]
        only_d = list((cd - cs).elements())[:3]
        return False, f"rows differ ({len(s_rows)} vs {len(d_rows)}); spark only {only_s}; duckdb only {only_d}"
    return True, ""


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write made-up DataFrames as ``<folder>/<name>.parquet`` so jobs can read them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
