"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["statement_files", "statement_lines", "product_list"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((2, repr(v)) if not isinstance(v, (int, str)) else (1 if isinstance(v, int) else 3, v))
    return out


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, columns: list[str]) -> None:
    left, right = normalized(spark_rows), normalized(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for name, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {name}: spark {x!r} vs oracle {y!r}\n{a}\n{b}"
