"""All stages on one lake, and every figure that they lead to in one table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.jobs.stages import run_extract, run_refine, run_views
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.sources import table_path


@entry_point
def lake_run(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
             lake_root: str | None = None) -> DataFrame:
    """Extract landed responses, refine, and return what the views show as (view, label, value).

    Another run on the same lake at the same time appends nothing.
    """
    lake = lake_root or session.work_dir(spark, "lake")
    history = [table_path(source_dir, "stored_readings")]
    run_extract(spark, lake, table_path(source_dir, "api_responses"),
                table_path(source_dir, "factor_snapshots"), now, history)
    run_refine(spark, lake, now, history)
    shown = run_views(spark, lake, now)
    statistics = shown["statistics"].withColumnRenamed("value_count", "count")
    names = statistics.columns
    parts = {
        "rows": shown["table_counts"].select("table_name", "row_count"),
        "statistics": statistics.select(*[F.col(c).cast("double") for c in names]).unpivot(
            [], names, "label", "value"),
        "daily_mean": shown["daily_mean_series"].select(F.col("date").cast("string"), "intensity_mean"),
        "level": shown["level_distribution"].select("intensity_level", "count"),
    }
    if "factors_by_fuel" in shown:
        parts["fuel"] = shown["factors_by_fuel"].select("fuel", "gco2_value")
    return reduce(DataFrame.unionByName, [
        df.toDF("label", "value").select(F.lit(view).alias("view"), "label", F.col("value").cast("double").alias("value"))
        for view, df in parts.items()])
