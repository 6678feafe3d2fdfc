"""Fetching with bounded retries through scripted transports; no network, no server."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from intervallake.plans.fetching import fetch_catalogue


class FlakyTransport:
    """Fails the first ``failures`` calls per path (transport error), then answers 200."""

    def __init__(self, failures: int, status: int | None = None):
        self.failures, self.status, self.calls = failures, status, {}

    def __call__(self, path):
        n = self.calls.get(path, 0) + 1
        self.calls[path] = n
        if n <= self.failures:
            if self.status is None:
                raise ConnectionError("made-up transport failure for the test")
            return self.status, "<html>made-up error page</html>"
        return 200, json.dumps({"data": []})


def _requests(spark, paths):
    return spark.createDataFrame(
        [(i, 1, 7, p, "a", "b") for i, p in enumerate(paths)],
        "request_id long, series_id long, region_id long, request_path string, "
        "window_from string, window_to string")


class CutShort:
    """Answers 200 with a truncated body (made up for the test) once per path, then whole; logs calls."""

    def __init__(self, log):
        self.log, self.seen = str(log), set()

    def __call__(self, path):
        with open(self.log, "a") as f:
            f.write(path + "\n")
        first = path not in self.seen
        self.seen.add(path)
        return 200, '{"data": [' if first else '{"data": []}'


def test_truncated_success_is_retried_and_landing_sends_each_attempt_once(spark, tmp_path):
    log = tmp_path / "calls"
    landed = fetch_catalogue(spark, CutShort(log), str(tmp_path / "landing"))
    assert sorted((r.attempt, r.status) for r in landed.collect()) == [(1, 200), (2, 200)]
    assert len(log.read_text().splitlines()) == 2
