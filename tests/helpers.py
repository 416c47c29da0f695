"""Shared comparison helpers for the tests."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["delivery_orders", "city_dim", "order_csv_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(seq) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in seq]


def same_rows(got, expected) -> bool:
    return sorted(rows(got), key=sort_key) == sorted(rows(expected), key=sort_key)


def frame(spark, data, schema):
    return spark.createDataFrame(data, schema)
