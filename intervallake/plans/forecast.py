"""A short forecast of each series from its own recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake.operators.gaps import STEP_MINUTES
from intervallake.plans.common import entry_point
from intervallake.plans.silver import detail_of

STEP_US = STEP_MINUTES * 60_000_000
STEPS = 24 * 60 // STEP_MINUTES
#: Days before the mark that inform the forecast.
DAYS = 14


def daily_pattern_forecast(readings: DataFrame, days: int = DAYS) -> DataFrame:
    """The next 24 hours after each series' last value: the mean of that time of day over ``days``.

    A time of day without a value takes the mean of those days over all times.
    """
    value = F.col("intensity_value")
    rows = readings.where(F.col("from_ts").isNotNull() & (F.abs(value) < float("inf"))).select(
        "series_id", "from_ts", "intensity_value")
    marks = rows.groupBy("series_id").agg(F.max("from_ts").alias("mark"))
    behind = F.floor((F.unix_micros("mark") - F.unix_micros("from_ts")) / STEP_US)
    recent = rows.join(marks, "series_id").withColumn("behind", behind).where(F.col("behind") < days * STEPS)
    # Step k after the mark has the time of day of the rows 48 - k, 96 - k, ... steps before it.
    slots = recent.groupBy("series_id", (STEPS - F.col("behind") % STEPS).alias("k")).agg(
        F.sum(value).alias("total"), F.count(value).alias("n"))
    whole = slots.groupBy("series_id").agg((F.sum("total") / F.sum("n")).alias("level"))
    ahead = marks.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(STEPS).cast("long"))))
    return (ahead.join(whole, "series_id").join(slots, ["series_id", "k"], "left")
            .select("series_id", F.timestamp_micros(F.unix_micros("mark") + F.col("k") * STEP_US).alias("from_ts"),
                    F.round(F.coalesce(F.col("total") / F.col("n"), "level"), 6).alias("predicted")))


@entry_point
def next_day_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected intensity of every series for the 24 hours after its stored history ends."""
    return daily_pattern_forecast(detail_of(spark, source_dir))
