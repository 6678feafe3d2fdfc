"""Queries without a DuckDB statement, checked against plain-Python versions."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from intervallake.plans import fetching, silver, views

from .conftest import data_dir


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def _table(src, name):
    return pq.read_table(f"{src}/{name}.parquet").to_pylist()


def test_approx_quartiles_are_within_one_percent_of_exact_ranks(spark, src):
    values = defaultdict(list)
    for r in silver.detail_of(spark, src).select("series_id", "intensity_value").collect():
        if r.intensity_value is not None:
            values[r.series_id].append(r.intensity_value)
    got = {r.series_id: r for r in views.approx_summary_stats(spark, src).collect()}
    assert set(got) == set(values)
    for series, vals in values.items():
        vals.sort()
        n, row = len(vals), got[series]
        assert (row.value_count, row.min, row.max) == (n, vals[0], vals[-1])
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def _snake(key):
    return re.sub(r"[^a-z0-9]+", "_", key.lower().strip()).strip("_")


def _latest_valid_snapshot(src):
    best = None
    for r in _table(src, "factor_snapshots"):
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        data = body.get("data") if isinstance(body, dict) else None
        if isinstance(data, list) and data:
            if best is None or (r["fetched_at"], r["snapshot_id"]) > (best[0], best[1]):
                best = (r["fetched_at"], r["snapshot_id"], data)
    return best[2]


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def test_fetch_landing_follows_the_retry_rule(spark, src, tmp_path):
    by_request = defaultdict(list)
    for r in _table(src, "api_responses"):
        by_request[r["request_id"]].append(r)
    want = Counter()
    for attempts in by_request.values():
        attempts.sort(key=lambda r: (r["attempt"], r["requested_at"], r["response_id"]))
        path = attempts[0]["request_path"]
        for rank in 1, 2, 3:
            if rank > len(attempts):  # beyond the record there is no answer
                want[path, rank, None, None] += 1
                continue
            r = attempts[rank - 1]
            want[path, rank, r["status"], r["body"]] += 1
            ok = r["status"] == 200 and r["body"] is not None and _valid_object(r["body"])
            if ok:
                break
    landed = fetching.fetch_landing(spark, src, lake_root=str(tmp_path))
    got = Counter((r.request_path, r.attempt, r.status, r.body)
                  for r in landed.where("source = 'intensity'").collect())
    assert got == want
    assert landed.where("source = 'factors' and attempt = 1").count() == len(_table(src, "factor_snapshots"))


def _valid_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_table_overview_sections(spark, src):
    rows = views.table_overview(spark, src).collect()
    sections = defaultdict(list)
    for r in rows:
        sections[r.section].append(r)
    assert [r.item for r in sections["row_count"]] == [
        "bronze_intensity", "intensity", "intensity_daily", "factors", "silver_factors"]
    assert len(sections["preview"]) == 5
    assert {r.item for r in sections["statistic"]} == {
        "value_count", "mean", "std", "min", "q25", "q50", "q75", "max"}
