"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duckdb_rows(sql: str, folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


ALL_TABLES = ["change_events", "flat_events", "offset_commits", "shop_customers", "shop_products", "shop_orders",
              "shop_order_items", "orders"]


def assert_same(spark_df, sql: str, folder: str):
    got = spark_df.collect()
    want, cols = duckdb_rows(sql, folder, ALL_TABLES)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, w = rows_of(got), rows_of(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
