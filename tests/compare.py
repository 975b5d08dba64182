"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["places", "replies", "messages", "readings", "archive"]
SQL_DIR = Path(__file__).resolve().parent.parent / "meteoflow" / "plans" / "sql"


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()]


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in rows)


def _coarse(row: tuple) -> tuple:
    return tuple((0, float(f"{v:.6g}")) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Rows equal as multisets; floats equal within a relative 1e-9."""
    a, e = multiset(actual), multiset(expected)
    if a == e:
        return
    left = sorted(a.elements(), key=_coarse)
    right = sorted(e.elements(), key=_coarse)
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
                         f"missing: {missing}\nextra: {extra}")
