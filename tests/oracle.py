"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "feed_lines",
    "staged_files",
    "process_log",
    "process_detail_log",
    "process_status",
    "process_def",
    "sor_edges",
    "sor_files",
    "ledger_events",
    "events",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    a = rows_of_spark(df)
    b = rows_of_duck(con, sql, df.columns)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
            f"only spark: {only_spark}; only duckdb: {only_duck}"
        )
