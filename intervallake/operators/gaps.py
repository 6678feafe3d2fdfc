"""Gaps in a series' fixed-step time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_MINUTES = 30


def grid_starts(df: DataFrame, series: str = "series_id", ts: str = "from_ts",
                step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Distinct non-NULL starts per series, with the series' first start and grid flag.

    The grid of a series is first + k * step.  A start off that grid fills no
    slot of it.
    """
    starts = df.where(F.col(ts).isNotNull()).select(series, ts).distinct()
    return _on_grid(starts, _ends(starts, series, ts), series, ts, step_minutes)


def _ends(starts: DataFrame, series: str, ts: str) -> DataFrame:
    return starts.groupBy(series).agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))


def _on_grid(starts: DataFrame, ends: DataFrame, series: str, ts: str, step_minutes: int) -> DataFrame:
    step = step_minutes * 60 * 1_000_000
    return starts.join(ends, series).withColumn(
        "on_grid", ((F.unix_micros(ts) - F.unix_micros("__first")) % step) == 0)


def grid_gaps(df: DataFrame, series: str = "series_id", ts: str = "from_ts",
              step_minutes: int = STEP_MINUTES) -> DataFrame:
    """One row per maximal run of absent grid starts between a series' first and last start.

    gap_start is the first absent start, gap_end the present start that ends
    the run, missing_count the number of absent starts.  The last start ends the
    final run even if it lies off the grid.  Neighbours are found
    inside each UTC day and then across days from per-day first and last
    starts, so no window spans a whole series: the per-day table has one row
    per day, whatever the series' size.  Starts are shuffled once, by ranges of
    series and day.
    """
    step = step_minutes * 60 * 1_000_000
    starts = df.where(F.col(ts).isNotNull()).select(series, ts, F.date_trunc("day", ts).alias("__day"))
    # One row for each series, so that the starts stay where they are.
    ends = F.broadcast(_ends(starts, series, ts))
    present = (_on_grid(starts.repartitionByRange(series, "__day").distinct(), ends, series, ts, step_minutes)
               .where(F.col("on_grid") | (F.col(ts) == F.col("__last"))).select(series, ts, "__day"))
    us = F.unix_micros

    within = Window.partitionBy(series, "__day").orderBy(ts)
    inner = (present.withColumn("__next", F.lead(ts).over(within))
             .where(us("__next") - us(ts) > step)
             .select(series, F.col(ts).alias("__prev"), "__next"))

    days = present.groupBy(series, "__day").agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
    across = (days.withColumn("__next", F.lead("__lo").over(Window.partitionBy(series).orderBy("__day")))
              .where(us("__next") - us("__hi") > step)
              .select(series, F.col("__hi").alias("__prev"), "__next"))

    gaps = inner.unionByName(across)
    return gaps.select(
        series,
        F.timestamp_micros(us("__prev") + step).alias("gap_start"),
        F.col("__next").alias("gap_end"),
        (F.ceil((us("__next") - us("__prev")) / step) - 1).cast("bigint").alias("missing_count"),
    )
