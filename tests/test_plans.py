"""Plan checks: pushed filters, partial aggregation and no Python in the views."""

from __future__ import annotations

import pytest

from intervallake.plans import views

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def test_range_filter_reaches_the_scan(spark, src):
    plan = _plan(views.readings_in_range(spark, src))
    assert "PushedFilters: [IsNotNull(from_ts), GreaterThanOrEqual(from_ts" in plan


@pytest.mark.parametrize("name", ["daily_rollup", "series_daily_rollup", "level_distribution",
                                  "summary_stats", "region_daily_rollup", "missing_intervals",
                                  "series_coverage", "daily_peak_intervals"])
def test_views_stay_in_the_jvm(spark, src, name):
    plan = _plan(getattr(views, name)(spark, src))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_dedupe_combines_before_the_shuffle(spark, src):
    plan = _plan(views.series_daily_rollup(spark, src))
    assert plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning(series_id", plan.index("Window "))) > 0


def test_scan_reads_only_needed_columns(spark, src):
    plan = _plan(views.high_water_marks(spark, src))
    assert "ReadSchema: struct<series_id:bigint,from_ts:timestamp>" in plan
