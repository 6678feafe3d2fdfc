"""Builders of small input tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from intervallake.schemas import API_RESPONSES

UTC = timezone.utc


def responses_df(spark, bodies, series_id=1, start_id=1, at=datetime(2024, 2, 2, 6, tzinfo=UTC)):
    """One landed response row per body (status 200), in order of request time."""
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((start_id + i, start_id + i, series_id, 7, f"/series/{series_id}/intensity/a/b",
                     "a", "b", 1, at.replace(minute=i), 200, text))
    return spark.createDataFrame(rows, API_RESPONSES)


def rec(frm, to, actual="absent", forecast="absent"):
    """A reading record of the readings envelope; 'absent' leaves the key out."""
    intensity = {}
    if actual != "absent":
        intensity["actual"] = actual
    if forecast != "absent":
        intensity["forecast"] = forecast
    return {"from": frm, "to": to, "intensity": intensity}
