"""Helpers for comparing Spark jobs with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sensor_feed", "feed_offsets", "topic_records", "devices", "sites",
    "registry_changes", "measurements", "latest_by_type", "resharded_feed", "shard_leases",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a query over the folder's tables, nulls kept apart from NaN."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _row_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> None:
    """Assert that a Spark DataFrame and a DuckDB query return the same multiset of rows."""
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp_cols, exp_rows = duckdb_rows(sql, data_dir)
    assert exp_cols == cols, f"columns differ: {exp_cols} vs {cols}"
    exp = [tuple(_norm(x) for x in r) for r in exp_rows]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    got.sort(key=_row_key)
    exp.sort(key=_row_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            raise AssertionError(f"rows differ:\n spark     {g}\n reference {e}")
