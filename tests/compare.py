"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "cart_log",
    "click_log",
    "order_log",
    "conversion_rates",
    "conversion_rate_history",
    "experiment_registry",
    "analysis_requests",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two results compared as sorted bags of rows; empty when equal."""
    left = normalized_rows(spark_rows)
    right = normalized_rows(duck_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs duckdb {b}")
            if len(problems) >= show:
                break
    return problems


def spark_vs_sql(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> list[str]:
    con = duckdb_connection(data_dir)
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    problems = []
    if names != spark_df.columns:
        problems.append(f"columns differ: spark {spark_df.columns} vs duckdb {names}")
    return problems + diff_rows(spark_df.collect(), duck_rows, rel)
