"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["regions", "interval_readings", "stored_readings", "api_responses",
          "factor_snapshots", "fuel_factors", "events", "part"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    cur = connect(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, folder: str, digits: int = 6) -> int:
    cols = list(df.columns)
    got = normalized([tuple(r) for r in df.collect()], digits)
    ref_cols, ref = duck(sql, folder)
    assert cols == ref_cols, (cols, ref_cols)
    want = normalized(ref, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
