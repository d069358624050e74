"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

import duckdb

TABLES = ["topic_messages", "fixed_requests", "routed_requests", "stored_records", "group_offsets", "topic_routes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
        return int(round(v.timestamp() * 1_000_000))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, con, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got = multiset(spark_df.collect())
    want = multiset(con.execute(sql).fetchall())
    if got == want:
        return None
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n  extra: {extra}\n  missing: {missing}"
