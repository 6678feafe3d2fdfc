"""Grid gaps found day by day equal a plain walk over each series' grid."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from intervallake.operators.gaps import grid_gaps

STEP = timedelta(minutes=30)
BASE = datetime(2024, 3, 30, 20, 0)


def brute_force(starts_by_series):
    out = set()
    for series, starts in starts_by_series.items():
        present = sorted(set(starts))
        if not present:
            continue
        first, last = present[0], present[-1]
        have = set(present)
        t, run_start, run_len = first, None, 0
        while t <= last:
            if t in have:
                if run_len:
                    out.add((series, run_start, t, run_len))
                run_start, run_len = None, 0
            else:
                run_start = run_start or t
                run_len += 1
            t += STEP
        if run_len:  # the last start lies off the grid and ends the run
            out.add((series, run_start, last, run_len))
    return out


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(
    st.integers(1, 4),
    st.lists(st.one_of(st.integers(0, 300).map(lambda k: BASE + k * STEP),
                       st.integers(0, 9000).map(lambda m: BASE + timedelta(minutes=m))),
             min_size=1, max_size=60),
    min_size=1, max_size=4))
def test_gaps_match_a_plain_walk(spark, starts_by_series):
    rows = [(s, t) for s, ts in starts_by_series.items() for t in ts]
    df = spark.createDataFrame(rows, "series_id long, from_ts timestamp")
    got = {(r.series_id, r.gap_start, r.gap_end, r.missing_count)
           for r in grid_gaps(df).collect()}
    assert got == brute_force(starts_by_series)


def test_starts_are_shuffled_once(spark):
    """By ranges of series and day; only what is summed up per series or day moves again."""
    starts = spark.createDataFrame([(1, BASE), (1, BASE + 3 * STEP)], "series_id long, from_ts timestamp")
    plan = grid_gaps(starts)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert all(keys.count("#") == 1 for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))
