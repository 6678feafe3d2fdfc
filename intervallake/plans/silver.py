"""Bronze readings -> silver detail and daily tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.functions import calendar_columns, intensity_level, nan_to_null
from intervallake.operators import keep_first, measure_rollup
from intervallake.plans.common import DEFAULT_NOW, entry_point, stamp
from intervallake.schemas import READING_KEY, SILVER_DAILY, SILVER_DETAIL
from intervallake.sinks import overwrite
from intervallake.sources import scan_or_empty, source_table

log = logging.getLogger("intervallake")

DETAIL_COLUMNS = SILVER_DETAIL.fieldNames()
DAILY_COLUMNS = SILVER_DAILY.fieldNames()


def unified_measure(df: DataFrame, actual: str = "intensity_actual",
                    forecast: str = "intensity_forecast") -> DataFrame:
    """intensity_value = actual, else forecast (an absent column counts as all NULL).

    NaN counts as NULL; zero is a value.
    """
    def measure(name: str):
        return nan_to_null(F.col(name)) if name in df.columns else F.lit(None).cast("double")
    return df.withColumn("intensity_value", F.coalesce(measure(actual), measure(forecast)))


def enrich(df: DataFrame, now: datetime) -> DataFrame:
    """Calendar columns, unified measure, intensity band and processing stamp."""
    out = unified_measure(calendar_columns(df, "from_ts"))
    return out.withColumns({
        "intensity_level": intensity_level(F.col("intensity_value")),
        "processed_ts": stamp(now),
    })


def refine_detail(bronze: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Silver detail: the first stored row per key by (ingestion_ts, seq), enriched.

    Keys are (series_id, from_ts, to_ts) with NULL equal to NULL, so an
    interval stored twice by an undeduplicated first write appears once.
    """
    first = keep_first(bronze, READING_KEY, ["ingestion_ts", "seq"],
                       ties=["intensity_actual", "intensity_forecast"])
    return enrich(first, now).select(*DETAIL_COLUMNS)


def detail_by_month(bronze: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """:func:`refine_detail` for a table partitioned by (year, month), in one shuffle.

    Bronze is dealt out by ranges of month, series and start.  So all copies of a key meet, each
    task has rows of few months, in order, and they can be written as they are.  Neighbours stay
    together, which also keeps the shuffled rows and the files small.
    """
    month = {"__year": F.year("from_ts"), "__month": F.month("from_ts")}
    dealt = bronze.withColumns(month).repartitionByRange(*month, "series_id", "from_ts")
    first = keep_first(dealt, [*month, *READING_KEY], ["ingestion_ts", "seq"],
                       ties=["intensity_actual", "intensity_forecast"])
    # The columns that the rows are sorted by, so that the write need not sort them again.
    return enrich(first, now).withColumns({"year": F.col("__year"), "month": F.col("__month")}).select(*DETAIL_COLUMNS)


def series_daily(detail: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Silver daily table: mean, peak and count of valid values per (series, UTC day)."""
    return (measure_rollup(detail, ["series_id", "date"])
            .withColumns({"year": F.year("date"), "month": F.month("date"),
                          "processed_ts": stamp(now)})
            .select(*DAILY_COLUMNS))


def all_series_daily(detail: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Mean, peak and count of valid values per UTC day over all series."""
    return (measure_rollup(detail, ["date"])
            .withColumns({"year": F.year("date"), "month": F.month("date"),
                          "processed_ts": stamp(now)})
            .select(*DAILY_COLUMNS[1:]))


@entry_point
def detail_of(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Silver detail of the stored bronze readings in ``source_dir``."""
    return refine_detail(source_table(spark, source_dir, "stored_readings"), now)


def write_refined(spark: SparkSession, bronze: DataFrame, silver_root: str,
                  now: datetime = DEFAULT_NOW) -> dict[str, int]:
    """Refine bronze into silver: detail by (year, month), then daily from the written detail.

    The daily table is computed from the detail as written rather than from the
    in-memory plan, so the two tables agree and the dedupe runs once.  An empty
    bronze table writes nothing.
    """
    detail_path, daily_path = f"{silver_root}/intensity", f"{silver_root}/intensity_daily"
    bronze_rows = bronze.count()
    log.info("bronze readings: %d rows", bronze_rows)
    if bronze_rows == 0:
        return {"bronze": 0, "detail": 0, "daily": 0}
    detail_rows = overwrite(detail_by_month(bronze, now), detail_path, ["year", "month"],
                            what="silver detail rows", dealt=True)
    log.info("silver detail: %d rows after dedupe (%d before)", detail_rows, bronze_rows)
    written = read_detail(spark, detail_path)
    daily_rows = overwrite(series_daily(written, now), daily_path, ["year", "month"],
                           what="silver daily rows")
    return {"bronze": bronze_rows, "detail": detail_rows, "daily": daily_rows}


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The written silver detail table (empty if nothing was written)."""
    return scan_or_empty(spark, path, SILVER_DETAIL).select(*DETAIL_COLUMNS)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The written silver daily table (empty if nothing was written)."""
    return scan_or_empty(spark, path, SILVER_DAILY).select(*DAILY_COLUMNS)


@entry_point
def refine_readings(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
                    silver_root: str | None = None) -> DataFrame:
    """Refine stored bronze readings into the silver detail and daily tables.

    Writes both tables (partitioned by year and month) below ``silver_root``,
    a fresh folder under the checkpoint root by default, and returns the
    detail table as written.
    """
    root = silver_root or session.work_dir(spark, "silver")
    write_refined(spark, source_table(spark, source_dir, "stored_readings"), root, now)
    return read_detail(spark, f"{root}/intensity")
