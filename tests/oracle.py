"""Compare a Spark job with a SQL statement of its result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "captures", "run_logs", "status_events", "city_queue", "venues", "run_outputs",
    "index_pages", "detail_pages", "city_configs",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, columns: list[str] | None = None) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    if columns is not None:
        s_idx = [s_cols.index(c) for c in columns]
        d_idx = [d_cols.index(c) for c in columns]
        s_rows = [tuple(r[i] for i in s_idx) for r in s_rows]
        d_rows = [tuple(r[i] for i in d_idx) for r in d_rows]
    else:
        assert s_cols == d_cols, (s_cols, d_cols)
    assert sorted(s_rows, key=_sort_key) == sorted(d_rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, repr(x)) for x in row)
