"""Views over the silver detail of stored readings: rollups, distributions, statistics.

Each view takes the source folder and returns a lazy DataFrame; the silver
detail they start from is the refine of the stored bronze readings, so every
view reads the whole table and grows with it.  Aggregations run with partial
aggregation before their shuffle; the few windows run over aggregated tables
whose size is bounded (levels, regions, days), never over raw rows of a
series.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intervallake.functions import nan_to_null
from intervallake.operators import measure_rollup, small_position, stable, summary_statistics
from intervallake.operators.gaps import STEP_MINUTES, grid_gaps, grid_starts
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.plans.factors import transform_factors
from intervallake.plans.silver import all_series_daily, detail_of, series_daily
from intervallake.schemas import READING_KEY
from intervallake.sources import scan_or_empty, source_table, table_path
from intervallake.schemas import BRONZE_READINGS


@entry_point
def _regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "regions").select("region_id", "code", "name")


@entry_point
def daily_rollup(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Mean, peak and number of valid readings per UTC day over all series."""
    return all_series_daily(detail_of(spark, source_dir, now), now)


@entry_point
def series_daily_rollup(spark: SparkSession, source_dir: str,
                        now: datetime = DEFAULT_NOW) -> DataFrame:
    """Mean, peak and number of valid readings per series and UTC day (the silver daily table)."""
    return series_daily(detail_of(spark, source_dir, now), now)


@entry_point
def daily_mean_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mean in date order, NULL date last: the data behind the daily trend chart."""
    daily = daily_rollup(spark, source_dir)
    return small_position(daily, [F.asc_nulls_last("date")]).select("pos", "date", "intensity_mean")


def level_counts(detail: DataFrame, groups=()) -> DataFrame:
    return detail.groupBy(*groups, "intensity_level").agg(F.count(F.lit(1)).alias("count"))


@entry_point
def level_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows per intensity level, labels in code-point order (not by severity)."""
    counts = level_counts(detail_of(spark, source_dir))
    return small_position(counts, ["intensity_level"]).select("pos", "intensity_level", "count")


@entry_point
def daily_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows per UTC day and intensity level: the level mix over time."""
    return level_counts(detail_of(spark, source_dir), ["date"]).select("date", "intensity_level", "count")


@entry_point
def level_distribution_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows per region and level, with the level's share of the region's rows."""
    counts = level_counts(detail_of(spark, source_dir), ["region_id"])
    total = F.sum("count").over(Window.partitionBy("region_id"))
    return counts.withColumn("share", F.col("count") / total).select(
        "region_id", "intensity_level", "count", "share")


@entry_point
def summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of silver intensity values."""
    return summary_statistics(detail_of(spark, source_dir), [], "intensity_value")


@entry_point
def region_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics of :func:`summary_stats` per region."""
    return summary_statistics(detail_of(spark, source_dir), ["region_id"], "intensity_value")


# Relative accuracy 1 / APPROX_ACCURACY of approximate quantiles.
APPROX_ACCURACY = 10_000


@entry_point
def approx_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-series count, min, max and approximate quartiles, for inputs too large for exact ones.

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    distinct value; count, min and max stay exact.
    """
    v = nan_to_null(F.col("intensity_value"))
    detail = detail_of(spark, source_dir).select("series_id", v.alias("v")).where("v IS NOT NULL")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    return (detail.groupBy("series_id")
            .agg(F.count("v").alias("value_count"), F.min("v").alias("min"),
                 F.max("v").alias("max"), q.alias("q"))
            .select("series_id", "value_count", "min", "max",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


@entry_point
def region_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, peak and count of valid readings per region and UTC day, with region code and name.

    The rollup is computed first and joined to the catalogue afterwards, so the
    join sees one row per (region, day) and Spark can broadcast the small side
    when its measured size allows.
    """
    rolled = measure_rollup(detail_of(spark, source_dir), ["region_id", "date"])
    return rolled.join(_regions(spark, source_dir), "region_id", "left").select(
        "region_id", "code", "name", "date", "intensity_mean", "intensity_max", "interval_count")


@entry_point
def monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, peak and count per series and UTC month, plus days that have a valid value."""
    detail = detail_of(spark, source_dir)
    v = F.col("intensity_value")
    return detail.groupBy("series_id", "year", "month").agg(
        stable(F.avg(v)).alias("intensity_mean"), F.max(v).alias("intensity_max"),
        F.count(v).alias("interval_count"),
        F.count_distinct(F.when(v.isNotNull(), F.col("date"))).alias("days"),
    )


@entry_point
def hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average intensity per region and UTC hour of day."""
    detail = detail_of(spark, source_dir).where(F.col("from_ts").isNotNull())
    return measure_rollup(detail, ["region_id", "hour"], peak=None).select(
        "region_id", "hour", "intensity_mean", "interval_count")


@entry_point
def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average intensity per region and UTC weekday; day_number 1 is Monday, 7 Sunday."""
    detail = (detail_of(spark, source_dir).where(F.col("from_ts").isNotNull())
              .withColumn("day_number", (F.weekday("from_ts") + 1).cast("int")))
    return measure_rollup(detail, ["region_id", "weekday", "day_number"], peak=None).select(
        "region_id", "weekday", "day_number", "intensity_mean", "interval_count")


@entry_point
def region_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions from lowest to highest mean intensity; ties share a rank.

    The rank window runs over one row per region.
    """
    rolled = (measure_rollup(detail_of(spark, source_dir), ["region_id"], peak=None)
              .where(F.col("interval_count") > 0))
    ranked = rolled.withColumn("rank", F.rank().over(Window.orderBy("intensity_mean")).cast("bigint"))
    return ranked.join(_regions(spark, source_dir), "region_id", "left").select(
        "rank", "region_id", "code", "name", "intensity_mean", "interval_count")


@entry_point
def forecast_fallback_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and day: intervals using the actual, falling back to the forecast, or neither."""
    detail = detail_of(spark, source_dir)
    actual = nan_to_null(F.col("intensity_actual"))
    forecast = nan_to_null(F.col("intensity_forecast"))
    n = F.count(F.lit(1))
    return detail.groupBy("series_id", "date").agg(
        n.alias("intervals"),
        F.count(actual).alias("actual_count"),
        F.count(F.when(actual.isNull() & forecast.isNotNull(), 1)).alias("forecast_count"),
        F.count(F.when(actual.isNull() & forecast.isNull(), 1)).alias("missing_count"),
    ).withColumn("forecast_share", F.col("forecast_count") / F.col("intervals"))


@entry_point
def daily_peak_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interval(s) of each series and UTC day at which the day's highest value occurs.

    The window runs per (series, day), which holds at most a day of intervals.
    """
    detail = detail_of(spark, source_dir).where(
        F.col("from_ts").isNotNull() & F.col("intensity_value").isNotNull())
    peak = F.max("intensity_value").over(Window.partitionBy("series_id", "date"))
    return (detail.withColumn("peak_value", peak)
            .where(F.col("intensity_value") == F.col("peak_value"))
            .select("series_id", "date", F.col("from_ts").alias("peak_from"),
                    F.col("to_ts").alias("peak_to"), "peak_value",
                    F.hour("from_ts").alias("peak_hour")))


@entry_point
def missing_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of half-hour starts absent between each series' first and last stored interval."""
    return grid_gaps(detail_of(spark, source_dir))


@entry_point
def series_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: span, distinct and missing half-hour starts, rows and rows with a value."""
    detail = detail_of(spark, source_dir)
    step = STEP_MINUTES * 60 * 1_000_000
    base = detail.groupBy("series_id").agg(
        F.min("from_ts").alias("first_from"), F.max("from_ts").alias("last_from"),
        F.count_distinct("from_ts").alias("distinct_intervals"),
        F.count(F.lit(1)).alias("detail_rows"), F.count("intensity_value").alias("value_rows"),
    )
    on_grid = (grid_starts(detail).where("on_grid").groupBy("series_id")
               .agg(F.count(F.lit(1)).alias("__on_grid")))
    slots = F.floor((F.unix_micros("last_from") - F.unix_micros("first_from")) / step) + 1
    return base.join(on_grid, "series_id", "left").select(
        "series_id", "first_from", "last_from", "distinct_intervals",
        F.when(F.col("first_from").isNull(), F.lit(0))
        .otherwise(slots - F.col("__on_grid")).cast("bigint").alias("missing_intervals"),
        "detail_rows", "value_rows",
    )


@entry_point
def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` silver detail rows by key, NULLs last: a repeatable preview.

    The sort and limit become one top-k step that keeps ``n`` rows per task.
    """
    order = [F.asc_nulls_last(c) for c in READING_KEY]
    top = detail_of(spark, source_dir).orderBy(*order).limit(n)
    return small_position(top, order).select(
        "pos", *READING_KEY, "intensity_value", "intensity_level")


@entry_point
def readings_in_range(spark: SparkSession, source_dir: str,
                      lo: datetime = datetime(2024, 6, 1),
                      hi: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """Silver readings of all series whose interval starts in [lo, hi).

    Half-open bounds make adjacent ranges tile.  The predicate is on a key
    column, so Catalyst pushes it below the dedupe into the Parquet scan.
    """
    from intervallake.plans.common import stamp
    detail = detail_of(spark, source_dir)
    ts = F.col("from_ts")
    return detail.where((ts >= stamp(lo)) & (ts < stamp(hi))).select(
        *READING_KEY, "intensity_value", "intensity_level")


@entry_point
def stored_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys stored more than once, with the row silver keeps and the distinct value pairs."""
    bronze = source_table(spark, source_dir, "stored_readings")
    pair = F.struct("intensity_actual", "intensity_forecast")
    return (bronze.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("ingestion_ts", "seq", "intensity_actual", "intensity_forecast")).alias("k"),
        F.count_distinct(pair).alias("distinct_pairs"))
        .where(F.col("copies") > 1)
        .select(*READING_KEY, "copies", F.col("k.seq").alias("kept_seq"),
                F.col("k.intensity_actual").alias("kept_actual"),
                F.col("k.intensity_forecast").alias("kept_forecast"), "distinct_pairs"))


@entry_point
def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stored interval start per series: the cursor an incremental load resumes from.

    A missing table reads as empty (no rows), any other error is raised.
    """
    bronze = scan_or_empty(spark, table_path(source_dir, "stored_readings"), BRONZE_READINGS)
    return marks_of(bronze)


def marks_of(bronze: DataFrame) -> DataFrame:
    """mark = latest non-NULL from_ts (NULL if none), stored_rows = rows, per series."""
    return bronze.groupBy("series_id").agg(
        F.max("from_ts").alias("mark"), F.count(F.lit(1)).alias("stored_rows"))


@entry_point
def table_counts(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Row counts per stored table and refine stage.

    bronze_intensity counts stored readings (duplicates included), intensity
    the silver detail, intensity_daily the series daily rows, factors the long
    catalogue and silver_factors its refine (one row per input row).
    """
    bronze = source_table(spark, source_dir, "stored_readings")
    detail = detail_of(spark, source_dir, now)
    factors = source_table(spark, source_dir, "fuel_factors")
    parts = [
        ("bronze_intensity", bronze),
        ("intensity", detail),
        ("intensity_daily", series_daily(detail, now)),
        ("factors", factors),
        ("silver_factors", transform_factors(factors, now)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count") for name, df in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


@entry_point
def table_overview(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Overview of the stored tables as one long table of (section, item, value).

    Sections: 'row_count' (one item per table of :func:`table_counts`),
    'preview' (the first detail rows of :func:`preview_rows`, rendered as
    text) and 'statistic' (the values of :func:`summary_stats`).
    """
    counts = table_counts(spark, source_dir, now).select(
        F.lit("row_count").alias("section"), F.col("table_name").alias("item"),
        F.col("row_count").cast("string").alias("value"))
    preview = preview_rows(spark, source_dir).select(
        F.lit("preview").alias("section"), F.col("pos").cast("string").alias("item"),
        F.to_json(F.struct("series_id", "from_ts", "to_ts", "intensity_value",
                           "intensity_level")).alias("value"))
    stats = summary_stats(spark, source_dir)
    names = stats.columns
    stacked = stats.select(*[F.col(c).cast("string") for c in names]).unpivot(
        [], names, "item", "value").select(F.lit("statistic").alias("section"), "item", "value")
    return counts.unionByName(preview).unionByName(stacked)


@entry_point
def forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and UTC day, how far the forecast was from the actual where both exist.

    pairs = detail rows with both measures; mean_error = mean of actual minus
    forecast (positive when the forecast ran low); mean_abs_error and
    max_abs_error of the absolute difference.  Days without a pair get no row.
    """
    detail = detail_of(spark, source_dir)
    diff = nan_to_null(F.col("intensity_actual")) - nan_to_null(F.col("intensity_forecast"))
    pairs = detail.select("series_id", "date", diff.alias("d")).where(F.col("d").isNotNull())
    return pairs.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("pairs"),
        stable(F.avg("d")).alias("mean_error"),
        stable(F.avg(F.abs("d"))).alias("mean_abs_error"),
        F.max(F.abs("d")).alias("max_abs_error"),
    )


@entry_point
def region_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error per region and UTC hour; ``miss_rank`` 1 is the region's worst hour.

    Only rows with two finite measures count.  The rank runs over at most 24 rows a region.
    """
    def finite(name: str):
        return F.when(F.abs(F.col(name)) < float("inf"), F.col(name))

    error = (finite("intensity_actual") - finite("intensity_forecast")).alias("d")
    pairs = detail_of(spark, source_dir).select("region_id", "hour", error).where("hour is not null and d is not null")
    rolled = pairs.groupBy("region_id", "hour").agg(
        F.count(F.lit(1)).alias("pairs"), stable(F.avg("d")).alias("mean_error"),
        stable(F.avg(F.abs("d"))).alias("mean_abs_error"), F.max(F.abs("d")).alias("max_abs_error"))
    worst = Window.partitionBy("region_id").orderBy(F.desc("mean_abs_error"))
    return rolled.withColumn("miss_rank", F.rank().over(worst).cast("bigint"))


@entry_point
def greenest_slots(spark: SparkSession, source_dir: str, intervals: int = 6) -> DataFrame:
    """Per series and day, the run of ``intervals`` half-hours with the lowest mean intensity.

    It belongs to the day on which it starts and never spans a gap; of equal
    means the earliest wins.  Starts are unique within a series and at least
    one time of the half-hour grid apart, so a window holds no more than the time span allows.
    """
    step = STEP_MINUTES * 60 * 1_000_000
    start = F.unix_micros("from_ts")
    rows = detail_of(spark, source_dir).where(
        F.col("intensity_value").isNotNull() & (F.unix_micros("to_ts") - start == step)).select(
        "series_id", "date", "from_ts", "to_ts", "intensity_value", F.pmod(start, F.lit(step)).alias("phase"))
    series = Window.partitionBy("series_id", "phase").orderBy("from_ts")
    slots = rows.select(
        "series_id", "date", F.col("from_ts").alias("slot_start"),
        F.lead("to_ts", intervals - 1).over(series).alias("slot_end"),
        stable(F.avg("intensity_value").over(series.rowsBetween(0, intervals - 1))).alias("slot_mean"),
    ).where(F.unix_micros("slot_end") - F.unix_micros("slot_start") == intervals * step)
    best = slots.groupBy("series_id", "date").agg(
        F.min(F.struct("slot_mean", "slot_start", "slot_end")).alias("best"))
    return best.select("series_id", "date", "best.slot_start", "best.slot_end", "best.slot_mean")
