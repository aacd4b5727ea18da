"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_orders", "shop_customers", "shop_products", "retail_sales", "sales_versions", "sales_deletions", "load_marks"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, float_digits: int = 9):
    return sorted((tuple(_norm(v, float_digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(source_dir: str, sql: str, float_digits: int = 9):
    con = duck(source_dir)
    try:
        res = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(v, float_digits) for v in r) for r in res), key=_key)


def assert_same(df, source_dir: str, sql: str, float_digits: int = 9, columns: list[str] | None = None):
    if columns is not None:
        df = df.select(*columns)
    got = rows_of(df, float_digits)
    want = duck_rows(source_dir, sql, float_digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs duckdb {w}"
