"""Hand-written cases: envelope to silver, rollups, levels, statistics, merges, windows, factors.

All values are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from intervallake.operators import summary_statistics
from intervallake.plans.loads import insert_if_absent
from intervallake.plans.silver import refine_detail
from intervallake.sources import BronzeTable

from .helpers import rec

UTC = timezone.utc

FIRST_BATCH = {"data": [
    rec("2024-01-31T22:30Z", "2024-01-31T23:00Z", 100, 110),
    rec("2024-01-31T23:00Z", "2024-01-31T23:30Z", None, 200),
    rec("2024-01-31T23:00Z", "2024-01-31T23:30Z", 999, 999),
    rec("2024-01-31T23:30Z", "2024-02-01T00:00Z", "300", 1),
    rec("2024-02-01T00:00Z", "2024-02-01T00:30Z", 0, 250),
    rec("2024-02-01T01:30+01:00", "2024-02-01T02:00+01:00", "n/a", 300.5),
    rec("2024-02-01T01:00Z", "2024-02-01T01:30Z", None, None),
    {"from": "2024-02-02T00:00Z", "to": "2024-02-02T00:30Z", "intensity": {}},
]}

SECOND_BATCH = {"data": [
    rec("2024-01-31T23:00Z", "2024-01-31T23:30Z", 190, 200),
    rec("2024-02-02T00:30Z", "2024-02-02T01:00Z", 101, 90),
    rec("2024-01-31T22:00Z", "2024-01-31T22:30Z", 50, 60),
]}

NOW = datetime(2024, 2, 2, 6, tzinfo=UTC)


@pytest.fixture()
def bronze(spark, tmp_path):
    return BronzeTable(appended=str(tmp_path / "bronze"))


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0]], "intensity_value double")
    s = summary_statistics(df, [], "intensity_value").first()
    assert (s.q25, s.q50, s.q75) == (1.75, 2.5, 4.75)


def test_empty_statistics_keep_one_row(spark):
    df = spark.createDataFrame([], "intensity_value double")
    s = summary_statistics(df, [], "intensity_value").collect()
    assert len(s) == 1 and s[0].value_count == 0 and s[0].mean is None and s[0].q50 is None


FACTORS = [("solar", 0.0, "low"), ("wind", 0.0, "low"), ("biomass", 150.0, "low"),
           ("gas (peak)", 400.0, "medium"), ("coal", 900.0, "high"), ("other", None, "unknown")]
