"""Corrections, factor periods, mixes, the forecast and a whole run, on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from intervallake.jobs.lake import lake_run
from intervallake.plans import corrections, forecast, landed, mix
from intervallake.plans.loads import accepted_after_quarantine
from intervallake.plans.silver import detail_of
from intervallake.schemas import BRONZE_READINGS, LANDED_READINGS
from intervallake.sources import source_table

from .conftest import data_dir
from .helpers import responses_df

UTC = timezone.utc
NAN = float("nan")


def at(hour, minute=0, day=1):
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_corrections_replace_and_fill_but_never_erase(spark):
    stored = spark.createDataFrame([
        (1, 7, at(0), at(1), 10.0, 20.0, 1, at(2), at(0).date()),
        (1, 7, at(0), at(1), 99.0, 99.0, 2, at(2), at(0).date()),  # a second copy, which silver ignores
        (1, 7, at(1), at(2), None, 30.0, 3, at(2), at(0).date()),
        (1, 7, at(2), at(3), 5.0, NAN, 4, at(2), at(0).date()),
        (1, 7, None, None, 1.0, None, 5, at(2), None)], BRONZE_READINGS)
    new = spark.createDataFrame([
        (1, 7, 1, 0, at(0), at(1), None, 21.0, at(5)), (1, 7, 2, 0, at(0), at(1), NAN, None, at(6)),
        (1, 7, 1, 1, at(1), at(2), 31.0, None, at(5)), (1, 7, 1, 1, at(1), at(2), 32.0, None, at(5)),
        (1, 7, 1, 2, at(4), at(5), 8.0, None, at(1)), (1, 7, 1, 3, None, None, 1.0, None, at(5))],
        "series_id long, region_id long, batch_id long, seq int, from_ts timestamp, to_ts timestamp, "
        "intensity_actual double, intensity_forecast double, ingestion_ts timestamp")
    merged = corrections.upserted(stored, new)
    got = [(r.intensity_actual, r.intensity_forecast, r.change) for r in merged.collect()]
    assert sorted(got, key=str) == sorted([
        (10.0, 21.0, "updated"), (32.0, 30.0, "updated"), (5.0, None, "unchanged"),
        (8.0, None, "inserted"), (1.0, None, "unchanged")], key=str)
    again = corrections.upserted(merged.drop("change"), new)
    assert again.where("change <> 'unchanged'").count() == 0


def test_quarantine_keeps_every_column_once(spark, tmp_path):
    row = (1, 7, 1, 0, "junk", "2024-01-01T00:30Z", "1", "2", "low", at(0))
    rows = spark.createDataFrame([row, (1, 7, 1, 1, "2024-01-01T00:00Z", None, "1", None, None, at(0))], LANDED_READINGS)
    for _ in range(2):
        assert accepted_after_quarantine(spark, rows, str(tmp_path / "q")).count() == 1
    kept = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r.interval_from, r.intensity_index, r.failing_column) for r in kept] == [("junk", "low", "interval_from")]


def test_mix_uses_factors_in_force(spark):
    share = [{"fuel": "Gas", "perc": 60}, {"fuel": " coal", "perc": "20"}, {"fuel": "sun", "perc": 20}, {"fuel": "gas"}]
    data = [{"from": "a", "to": "b", "intensity": {"actual": None, "forecast": 10}}, {"intensity": {"actual": 20}}, {}]
    responses = responses_df(spark, [
        {"data": data, "region": {"generationmix": share}}, {"data": [], "region": {"generationmix": []}},
        {"data": data}, json.dumps({"region": {"generationmix": share}})[:-3]])
    day = datetime(2024, 2, 1, tzinfo=UTC)
    known = spark.createDataFrame([
        (1, day, 0, "gas", 1.0), (2, day + timedelta(days=1), 0, "gas", 100.0), (3, day + timedelta(days=1, hours=3), 0, "gas", None),
        (4, day + timedelta(days=9), 0, "gas", 7.0), (1, day, 0, "coal", 200.0)],
        "snapshot_id long, fetched_at timestamp, position int, fuel string, gco2_value double")
    got = mix.estimated_intensity(responses, mix.factor_periods(known)).orderBy("response_id").collect()
    assert [(r.covered_perc, r.estimated_intensity, r.reported_intensity) for r in got] == [
        (80.0, 125.0, 15.0), (0.0, None, None)]


def test_forecast_beats_repeating_the_last_day(spark):
    src = data_dir("sf0.01")
    detail = detail_of(spark, src)
    known = detail.where("from_ts is not null and intensity_value is not null").select(
        "series_id", (F.col("from_ts") + F.expr("interval 24 hours")).alias("from_ts"), F.col("intensity_value").alias("day_before"))
    first = landed.dedupe_landed(landed.type_landed(source_table(spark, src, "interval_readings")))
    truth = first.select("series_id", "from_ts", F.coalesce("intensity_actual", "intensity_forecast").alias("truth"))
    rows = forecast.next_day_forecast(spark, src)
    assert rows.count() == 48 * detail.where("from_ts is not null and intensity_value is not null").select("series_id").distinct().count()
    both = rows.join(truth.where("truth is not null"), ["series_id", "from_ts"]).join(known, ["series_id", "from_ts"])
    mine, repeated, n = both.agg(F.avg(F.abs(F.col("predicted") - F.col("truth"))),
                                 F.avg(F.abs(F.col("day_before") - F.col("truth"))), F.count("*")).first()
    assert n > 0 and mine <= 0.9 * repeated, (mine, repeated, n)


def test_second_run_on_a_lake_changes_nothing(spark, tmp_path):
    src = data_dir("sf0.001")
    one, two = (sorted(map(tuple, lake_run(spark, src, lake_root=str(tmp_path)).collect()), key=str) for _ in range(2))
    assert one == two and {r[0] for r in one} == {"rows", "statistics", "daily_mean", "level", "fuel"}
