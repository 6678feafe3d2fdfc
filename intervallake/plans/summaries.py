"""Monthly summaries of intensity that can be merged, for ranges over any span of months.

A summary has the number, minimum and maximum of a region's values and a quantile sketch of
them.  Its size does not grow with the values, and merging months gives the sketch of the span, so
no question about quartiles reads the detail again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.plans.silver import refine_readings
from intervallake.sinks import overwrite

#: Size of a sketch: ranks are within half a percent, and up to this many values they are exact.
SKETCH_SIZE = 800
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def monthly_summaries(detail: DataFrame) -> DataFrame:
    """One summary per region and UTC month with values."""
    counting = detail.where("from_ts is not null and intensity_value is not null")
    return counting.groupBy("region_id", F.to_date(F.date_trunc("month", "from_ts")).alias("month")).agg(
        F.count("*").alias("value_count"), F.min("intensity_value").alias("min"), F.max("intensity_value").alias("max"),
        F.kll_sketch_agg_double("intensity_value", SKETCH_SIZE).alias("sketch"))


def merged(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Summaries of the same ``by`` as one, with quartiles: each is one of the values."""
    whole = summaries.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return whole.withColumns({name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
                              for name, rank in QUARTILES.items()}).drop("sketch")


@entry_point
def trailing_quartiles(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW, months: int = 3,
                       silver_root: str | None = None) -> DataFrame:
    """Each region's usual range of intensity, for every month together with those just before it."""
    root = silver_root or session.work_dir(spark, "summaries")
    path = f"{root}/intensity_summaries"
    overwrite(monthly_summaries(refine_readings(spark, source_dir, now, root)), path, what="summaries")
    summaries = spark.read.parquet(path)
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    spread = summaries.select("*", later).withColumn("month", F.add_months("month", F.col("later")))
    return merged(spread, "region_id", "month").join(summaries, ["region_id", "month"], "left_semi")
