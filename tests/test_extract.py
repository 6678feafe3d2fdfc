"""Extracts from a service whose answers are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from intervallake.plans import loads
from intervallake.schemas import BRONZE_READINGS
from intervallake.sources import BronzeTable, cursors

NOW = datetime(2024, 1, 3, 12, tzinfo=timezone.utc)
DOWN = datetime(2024, 1, 2, tzinfo=timezone.utc)


def half_hours(first, last):
    while first < last:
        yield first
        first += timedelta(minutes=30)


class Service:
    """Answers with one record for each half-hour; days of series 2 from ``down`` on get an error."""

    def __init__(self, down=None):
        self.down = down

    def __call__(self, path):
        if path.endswith("factors"):
            return 200, '{"data": [{"Coal": 900}]}'
        _, _, series, _, first, last = path.split("/")
        first, last = map(datetime.fromisoformat, (first, last))
        if series == "2" and self.down and first >= self.down:
            return 503, "down"
        return 200, json.dumps({"data": [
            {"from": t.isoformat(), "to": (t + timedelta(minutes=30)).isoformat(), "intensity": {"actual": 7}}
            for t in half_hours(first, last)]})


def readings(spark, hours, series=1):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(series, 7, start + timedelta(hours=h), start + timedelta(hours=h + 1), 1.0, None, h, start, start) for h in hours]
    return spark.createDataFrame(rows, BRONZE_READINGS).drop("seq", "date_part").withColumn("position", F.lit(0))


def insert(spark, bronze, rows):
    return loads.insert_if_absent(spark, rows, bronze, ["from_ts"], ["position"]).count()


@pytest.mark.parametrize("stop_at", ["append", "save_cursors"])
def test_cursors_survive_a_stopped_load(spark, tmp_path, monkeypatch, stop_at):
    bronze = BronzeTable(appended=str(tmp_path / "bronze"))
    insert(spark, bronze, readings(spark, range(5)))
    with monkeypatch.context() as patched:
        patched.setattr(loads, stop_at, lambda *args, **more: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            insert(spark, bronze, readings(spark, range(3, 60)))
    assert cursors.unfinished_loads(spark, bronze).count() == 1
    stored = 5 if stop_at == "append" else 60
    row = cursors.series_cursors(spark, bronze).first()
    assert (row.mark, row.max_seq) == (datetime(2024, 1, 1) + timedelta(hours=stored - 1), stored - 1)
    assert cursors.unfinished_loads(spark, bronze).count() == 0
    assert insert(spark, bronze, readings(spark, range(61))) == 61 - stored


def test_a_load_reads_saved_cursors_only(spark, tmp_path, monkeypatch):
    bronze = BronzeTable(appended=str(tmp_path / "bronze"))
    insert(spark, bronze, readings(spark, range(5)))
    monkeypatch.setattr(BronzeTable, "read", lambda *args, **more: 1 / 0)
    assert cursors.series_cursors(spark, bronze).first().max_seq == 4
