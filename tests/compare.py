"""Compare a Spark job's rows with a reference query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "run_snapshots",
    "platform_rates",
    "seller_accounts",
    "cost_entries",
    "shop_orders",
    "payouts",
    "return_scans",
    "feed_files",
    "feed_rows",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, label: str = "") -> None:
    """The Spark frame and the SQL give the same multiset of rows, column by column."""
    cols = df.columns
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        if g != w:
            diffs = [(c, a, b) for c, a, b in zip(cols, g, w) if a != b]
            raise AssertionError(f"{label}: first differing row {diffs} in {g} vs {w}")
