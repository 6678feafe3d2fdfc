"""Parameters shared by the jobs and views."""

from __future__ import annotations

import functools
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from intervallake.session import configure

# The clock is read once per run, at the entry point, and passed down; nothing
# below reads it.  This default makes results repeatable.
DEFAULT_NOW = datetime(2025, 3, 15, tzinfo=timezone.utc)

# Reading granularity and first-load lookback.
STEP = timedelta(minutes=30)
LOOKBACK = timedelta(days=7)


def stamp(now: datetime) -> Column:
    """The run's audit stamp as a TIMESTAMP literal, the same for every row."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now.astimezone(timezone.utc)).cast("timestamp")


def entry_point(fn):
    """Mark a job or view taking (spark, source folder, ...) and apply the session settings.

    The caller supplies the session, so every entry point pins what the
    results depend on (UTC session zone, adaptive execution) before planning.
    """
    @functools.wraps(fn)
    def run(spark, source_dir, *args, **kwargs):
        configure(spark)
        return fn(spark, source_dir, *args, **kwargs)
    return run
