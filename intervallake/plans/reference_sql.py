"""DuckDB SQL stating what each view returns, used to test the Spark plans.

The SQL files sit beside this module, one per view, named for the view.  Views
over the silver detail refer to a ``silver_detail`` relation, defined once in
``silver_detail.sql`` and put in front of them here.
"""

from __future__ import annotations

import re
from importlib import resources

_DIR = resources.files("intervallake.plans") / "sql"

# DuckDB twins of the lenient parsers, written as @TS(column) and @NUM(column)
# in the SQL files.
_TS_RE = r"'^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$'"
_TS_SQL = r"""(CASE WHEN regexp_matches({c}, {rx})
  AND CAST(coalesce(nullif(regexp_extract({c}, {rx}, 6), ''), '0') AS INTEGER) < 60
 THEN timezone('UTC', try(make_timestamp(
   CAST(regexp_extract({c}, {rx}, 1) AS BIGINT), CAST(regexp_extract({c}, {rx}, 2) AS BIGINT),
   CAST(regexp_extract({c}, {rx}, 3) AS BIGINT), CAST(regexp_extract({c}, {rx}, 4) AS BIGINT),
   CAST(regexp_extract({c}, {rx}, 5) AS BIGINT),
   CAST(coalesce(nullif(regexp_extract({c}, {rx}, 6), ''), '0') || coalesce(left(regexp_extract({c}, {rx}, 7), 7), '') AS DOUBLE)))
   - to_minutes(CAST(CASE WHEN regexp_extract({c}, {rx}, 8) IN ('', 'Z') THEN 0
       ELSE (CASE WHEN left(regexp_extract({c}, {rx}, 8), 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(regexp_extract({c}, {rx}, 8), 2, 2) AS BIGINT) * 60
               + CAST(substr(regexp_extract({c}, {rx}, 8), 5, 2) AS BIGINT)) END AS BIGINT)))
 END)"""
_NUM_SQL = r"""(CASE WHEN regexp_matches(regexp_replace({c}, '^[\s\pZ\x0B\x{{85}}]+|[\s\pZ\x0B\x{{85}}]+$', '', 'g'),
   '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
 THEN CAST(regexp_replace({c}, '^[\s\pZ\x0B\x{{85}}]+|[\s\pZ\x0B\x{{85}}]+$', '', 'g') AS DOUBLE) END)"""


def _expand(sql: str) -> str:
    sql = re.sub(r"@TS\(([\w.]+)\)", lambda m: _TS_SQL.format(c=m.group(1), rx=_TS_RE), sql)
    return re.sub(r"@NUM\(([\w.]+)\)", lambda m: _NUM_SQL.format(c=m.group(1)), sql)


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


# Shared relations a view may refer to, in dependency order.
_SHARED = ["landed_typed", "bulk_appended", "silver_detail", "response_records",
           "typed_response_records", "clean_response_records", "attempts_ranked",
           "request_outcomes", "snapshot_pairs", "latest"]


def _body(name: str) -> str:
    return "\n".join(l for l in _expand(_text(name)).splitlines() if not l.startswith("--"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of view ``name`` over tables registered under their own names."""
    body = _body(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for shared in _SHARED:
            if shared != name and shared not in needed and re.search(rf"\b{shared}\b", text):
                needed.append(shared)
                pending.append(_body(shared))
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in _SHARED if n in needed]
    if not ctes:
        return body
    prefix = "WITH " + ",\n".join(ctes)
    if body.upper().startswith("WITH "):
        return f"{prefix},\n{body[5:]}"
    return f"{prefix}\n{body}"


def available() -> list[str]:
    """Names of all views that have reference SQL."""
    return sorted(p.name[:-4] for p in _DIR.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in _SHARED)
