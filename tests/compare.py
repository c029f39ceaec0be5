"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb

TABLES = ["txn_staging", "warehouse_txn", "csv_drops"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def normalize(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def assert_same_bag(spark_rows, oracle_rows, label: str = "") -> None:
    got, want = normalize(spark_rows), normalize(oracle_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected;"
            f" missing {missing}; unexpected {extra}"
        )
