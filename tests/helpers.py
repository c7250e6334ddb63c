"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from importlib import resources

import duckdb

TABLES = ["retail_lines", "object_events", "audit_events", "workflow_runs", "workflow_lookup"]


def reference_sql(name: str) -> str:
    return resources.files("tillroll.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, float):
        return ("n", 0.0) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("s", v)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, x) for x in r))


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    a, b = normalised(spark_rows), normalised(sql_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; only spark {only_a}; only sql {only_b}")
