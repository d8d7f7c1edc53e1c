"""Helpers that compare a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "symbols",
    "bars",
    "chart_payloads",
    "macro_payloads",
    "dashboard_requests",
    "news_feeds",
    "company_names",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in value.items()}
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=rel, abs_tol=rel * 1e-3)
        return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], rel) for k in a)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_matches(df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-9) -> int:
    """Spark rows equal the SQL rows (any order), doubles within ``rel``."""
    spark_cols = df.columns
    got = [r.asDict(recursive=True) for r in df.collect()]
    cols, rows = duck_rows(sql, data_dir)
    assert cols == spark_cols, f"columns differ: {spark_cols} vs {cols}"
    want = [dict(zip(cols, r)) for r in rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key(row):
        return tuple((v is None, str(_norm(v))) for v in (row[k] for k in keys))

    got_by = {key(r): r for r in got}
    want_by = {key(r): r for r in want}
    assert len(got_by) == len(got), "duplicate keys in Spark result"
    assert got_by.keys() == want_by.keys(), f"key sets differ, e.g. {list(set(got_by) ^ set(want_by))[:3]}"
    bad = []
    for k, w in want_by.items():
        g = got_by[k]
        for c in cols:
            if not _same(g[c], w[c], rel):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:5]}"
    return len(got)
