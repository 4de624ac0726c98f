"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("green_trips", "trip_files", "taxi_zones", "applicants")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") or isinstance(v, int):
        return float(v) if not isinstance(v, bool) else v
    if v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) and math.isfinite(v)
                 else (2, str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows, spark_cols, ref_cols, ref_rows, rel=1e-9) -> list[str]:
    """Problems found; empty when both sides hold the same rows (any order)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
        return problems
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in ref_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
        return problems
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row differs: {x} vs {y}")
            if len(problems) > 3:
                break
    return problems
