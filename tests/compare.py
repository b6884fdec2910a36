"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("card_transactions", "card_users", "mcc_codes", "loan_requests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{round(v, 4):.4f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        return [f"columns differ: {list(spark_cols)} vs {list(duck_cols)}"]
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        problems.append(f"row counts differ: {len(s)} vs {len(d)}")
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row: {a} vs {b}")
            break
    return problems
