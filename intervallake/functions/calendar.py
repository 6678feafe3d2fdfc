"""UTC calendar parts of an interval start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday_name(c) -> Column:
    """Full English weekday name ('Wednesday'); ``dayname`` would give 'Wed'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "EEEE")


def calendar_columns(df: DataFrame, ts: str = "from_ts") -> DataFrame:
    """Add date, year, month, day, hour and weekday of ``ts`` (all NULL when it is NULL).

    The session zone must be UTC (see :func:`intervallake.configure`): an
    interval belongs to the UTC day it starts in.
    """
    t = F.col(ts)
    return df.withColumns({
        "date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "weekday": weekday_name(t),
    })
