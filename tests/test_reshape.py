"""Flattening records read with an inferred schema, and pattern selection."""

from __future__ import annotations

import json

import pytest

from intervallake.functions import parse_number
from intervallake.operators import cast_columns, columns_matching, flatten


def test_flatten_inferred_records(spark, tmp_path):
    lines = [{"from": "2024-01-01T00:00Z", "intensity": {"actual": 10, "forecast": "12"},
              "region": {"name": "x", "ids": [1, 2]}},
             {"from": "2024-01-01T00:30Z", "intensity": {}}]
    path = tmp_path / "records.json"
    path.write_text("\n".join(json.dumps(r) for r in lines))
    flat = flatten(spark.read.json(str(path)))
    assert sorted(flat.columns) == ["from", "intensity_actual", "intensity_forecast",
                                    "region_ids", "region_name"]
    numeric = columns_matching(flat, prefix="intensity_")
    typed = cast_columns(flat, numeric, lambda c: parse_number(c.cast("string")))
    rows = sorted((r["from"], r.intensity_actual, r.intensity_forecast) for r in typed.collect())
    assert rows == [("2024-01-01T00:00Z", 10.0, 12.0), ("2024-01-01T00:30Z", None, None)]


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError):
        flatten(df)
