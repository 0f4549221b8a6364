"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["purchases", "change_records", "connections", "upload_files", "upload_lines",
          "query_requests", "data_files", "table_versions", "version_tags"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(value, json_columns: bool = False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    if json_columns and isinstance(value, str) and value[:1] in "[{":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def spark_rows(df: DataFrame, json_columns: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(_norm(r[c], c in json_columns) for c in cols) for r in df.collect()]
    return cols, rows


def duck_rows(con, sql: str, json_columns: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v, c in json_columns) for c, v in zip(cols, r)) for r in cur.fetchall()]
    return cols, rows


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False,
                json_columns: tuple[str, ...] = ()) -> None:
    s_cols, s_rows = spark_rows(df, json_columns)
    d_cols, d_rows = duck_rows(con, sql, json_columns)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert s_rows == d_rows
        return
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    missing = list((d_count - s_count).elements())[:5]
    extra = list((s_count - d_count).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(s_rows)} vs {len(d_rows)})"
