"""Readings by the civil days and hours of their region, where clocks change and days differ in length."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.operators import stable
from intervallake.operators.gaps import STEP_MINUTES
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.plans.silver import detail_of
from intervallake.sinks import overwrite
from intervallake.sources import scan_or_empty, source_table


def with_local_time(detail: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``time_zone``, ``local_date`` and ``local_hour`` of from_ts on the region's clocks.

    ``zones`` has one row per region; a region that it lacks keeps UTC.
    """
    known = zones.where("time_zone is not null").select("region_id", "time_zone")
    zone = F.coalesce("time_zone", F.lit("UTC"))
    local = F.from_utc_timestamp("from_ts", F.col("time_zone"))
    return (detail.join(known, "region_id", "left").withColumn("time_zone", zone)
            .withColumns({"local_date": F.to_date(local), "local_hour": F.hour(local)})
            .select(*detail.columns, "time_zone", "local_date", "local_hour"))


def civil_days(local: DataFrame) -> DataFrame:
    """Per series, region and civil day: mean, peak and count of values, length and peak hour.

    Values are first summed per local hour, so a day costs at most 24 rows afterwards, and rows
    without a start are combined before they are sent anywhere.  An hour that the clocks repeat
    is one hour.  Hours are compared by their rounded means, so equal ones stay equal however
    rows are partitioned.
    """
    day = ["series_id", "region_id", "local_date", "time_zone"]
    value = F.col("intensity_value")
    hours = local.groupBy(*day, "local_hour").agg(
        F.sum(value).alias("total"), F.max(value).alias("peak"), F.count(value).alias("n"))
    rank = F.when((F.col("n") > 0) & F.col("local_hour").isNotNull(), F.struct(
        stable(F.col("total") / F.col("n")).alias("mean"), (-F.col("local_hour")).alias("earliest")))
    midnight = [F.unix_seconds(F.to_utc_timestamp(F.date_add("local_date", days).cast("timestamp"), F.col("time_zone")))
                for days in (0, 1)]
    total, n = F.sum("total"), F.sum("n")
    return hours.groupBy(*day).agg(
        stable(F.when(n > 0, total / n)).alias("intensity_mean"), F.max("peak").alias("intensity_max"),
        n.alias("interval_count"), (-F.max(rank)["earliest"]).alias("peak_hour")).select(
        "series_id", "region_id", "local_date", "intensity_mean", "intensity_max", "interval_count",
        ((midnight[1] - midnight[0]) / (STEP_MINUTES * 60)).cast("int").alias("expected_intervals"), "peak_hour")


@entry_point
def civil_day_rollup(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
                     silver_root: str | None = None) -> DataFrame:
    """Write silver detail with local date and hour, and roll it up by civil day."""
    path = f"{silver_root or session.work_dir(spark, 'civil')}/intensity_local"
    local = with_local_time(detail_of(spark, source_dir, now), source_table(spark, source_dir, "region_zones"))
    overwrite(local, path, ["year", "month"], what="detail rows with local time")
    return civil_days(scan_or_empty(spark, path, local.schema))
