"""Civil days against plain Python clocks."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from intervallake.plans.civil import civil_day_rollup, civil_days, with_local_time
from intervallake.plans.silver import detail_of
from intervallake.sources import source_table

from .conftest import data_dir


def plain_days(rows, zones):
    days = defaultdict(list)
    for r in rows:
        zone = ZoneInfo(zones.get(r.region_id) or "UTC")
        local = r.from_ts and r.from_ts.replace(tzinfo=timezone.utc).astimezone(zone)
        days[r.series_id, r.region_id, local and local.date()].append((local and local.hour, r.intensity_value))
    for (series, region, date), found in days.items():
        values = [v for _, v in found if v is not None]
        hours, expected = defaultdict(list), None
        if date:
            zone = ZoneInfo(zones.get(region) or "UTC")
            ends = [datetime.combine(d, datetime.min.time(), zone).timestamp() for d in (date, date + timedelta(days=1))]
            expected = int((ends[1] - ends[0]) / 1800)
            for hour, v in found:
                if v is not None:
                    hours[hour].append(v)
        peak = min(hours, key=lambda h: (-round(sum(hours[h]) / len(hours[h]), 9), h), default=None)
        yield (series, region, date), (round(sum(values) / len(values), 6) if values else None,
                                       max(values, default=None), len(values), expected, peak)


def by_key(df):
    return {tuple(r[:3]): (r[3] if r[3] is None else round(r[3], 6), *r[4:]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_civil_day_rollup(spark, folder, tmp_path):
    src = data_dir(folder)
    zones = dict(source_table(spark, src, "region_zones").collect())
    got = by_key(civil_day_rollup(spark, src, silver_root=str(tmp_path)))
    assert got == dict(plain_days(detail_of(spark, src).collect(), zones))
    written = spark.read.parquet(f"{tmp_path}/intensity_local")
    assert {"date", "hour", "local_date", "local_hour"} <= set(written.columns)


def test_days_on_which_clocks_change(spark):
    zones = {1: "Europe/London", 2: "Australia/Lord_Howe", 3: "Africa/Cairo"}
    schema = "series_id long, region_id long, from_ts timestamp, intensity_value double"
    start = datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(9, region, start + timedelta(minutes=30 * i), float(i % 7)) for region in (1, 2, 3, 4) for i in range(366 * 48)]
        + [(9, 4, None, 5.0), (9, 4, None, None)], schema)
    got = by_key(civil_days(with_local_time(rows, spark.createDataFrame(list(zones.items()), "region_id long, time_zone string"))))
    assert got == dict(plain_days(rows.collect(), zones))
    assert {v[3] for k, v in got.items() if k[1] == 1} == {46, 48, 50}
    assert {v[3] for k, v in got.items() if k[1] == 2} == {47, 48, 49}
