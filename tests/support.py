"""Helpers shared by the tests: table folders, result normalisation, DuckDB runs."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ["item_clicks", "add_to_carts", "previous_orders", "impressions", "erasure_requests", "timed_impressions"]


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return os.path.join(os.path.dirname(base.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(base, "odd")
        ) else os.path.join(base, "odd")
    return os.path.join(base, scale)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000 // 1))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, root: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    got, want = spark_rows(spark_df), duckdb_rows(sql, root)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing.items())[:3]}, extra {list(extra.items())[:3]}"
    )
