"""Odd response bodies, all made up for the tests: what counts as valid, and which records they give."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from intervallake.plans import loads
from intervallake.schemas import API_RESPONSES
from intervallake.sources.responses import failure_reason, parse_envelope, record_texts, usable

from .conftest import data_dir

AT = datetime(2024, 1, 2, tzinfo=timezone.utc)
GOOD = {"from": "2024-01-01T00:00Z", "to": "2024-01-01T00:30Z",
        "intensity": {"actual": 5, "forecast": "6", "index": "low"}}


def responses(spark, bodies):
    return spark.createDataFrame(
        [(i, i, 1, 1, "/x", None, None, 1, AT, 200, body) for i, body in enumerate(bodies)], API_RESPONSES)


@pytest.mark.parametrize("body, reason", [
    (None, "corrupt"), ("", "corrupt"), ('{"data": [', "corrupt"), ('{"data": []} x', "corrupt"),
    ("null", "no_data"), ("[]", "no_data"), ("{}", "no_data"),
    ('{"data": null}', None), ('{"data": []}', None), ('{"data": "text"}', None),
])
def test_reason_of_a_body(spark, body, reason):
    parsed = parse_envelope(responses(spark, [body]))
    assert parsed.select(failure_reason()).first()[0] == reason


@pytest.mark.parametrize("odd", [[], "text", None, 7, {"actual": [1]}])
def test_an_odd_measure_keeps_the_other_records(spark, odd):
    body = json.dumps({"data": [GOOD, {**GOOD, "intensity": odd}, GOOD]})
    rows = record_texts(parse_envelope(responses(spark, [body])).where(usable()), ["response_id"]).collect()
    assert [r.position for r in rows] == [0, 1, 2]
    assert [(r.intensity_actual, r.intensity_forecast, r.intensity_index) for r in rows[::2]] == [
        ("5", "6", "low")] * 2
    assert rows[1].from_text == GOOD["from"]


def test_numbers_keep_their_text(spark):
    body = """{"data": [{"from": "at 1.50, \\"2.0\\": 3", "to": 7.0,
                         "intensity": {"actual": 1.50, "forecast": -1e2, "index": "1.0"}}], "n": 0.10}"""
    parsed = parse_envelope(responses(spark, [body]), literal_numbers=True).where(usable())
    row = record_texts(parsed, ["response_id"]).first()
    assert (row.intensity_actual, row.intensity_forecast, row.intensity_index) == ("1.50", "-1e2", "1.0")
    assert (row.from_text, row.to_text) == ('at 1.50, "2.0": 3', "7.0")


@pytest.mark.parametrize("body", ['{"data": [01]}', '{"data": [1.]}', '{1: 2}', '{"data": [1 2]}', '{"data": ["2024-01'])
def test_quoting_numbers_mends_no_broken_body(spark, body):
    parsed = parse_envelope(responses(spark, [body]), literal_numbers=True)
    assert parsed.select(failure_reason()).first()[0] == "corrupt"


def test_a_second_refresh_leaves_silver_files_in_place(spark, tmp_path):
    def files():
        return set(spark.read.parquet(str(tmp_path / "silver" / "intensity")).select(
            F.input_file_name()).distinct().toPandas().iloc[:, 0])

    loads.incremental_refresh(spark, data_dir("sf0.001"), lake_root=str(tmp_path))
    before = files()
    assert loads.incremental_refresh(spark, data_dir("sf0.001"), lake_root=str(tmp_path)).count() == 0
    assert before and files() == before
