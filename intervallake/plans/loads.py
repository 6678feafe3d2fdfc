"""Loading typed records into bronze without duplicating keys, and what a load touches.

A load is insert-if-absent: a record whose key (series_id, from_ts, to_ts,
NULL equal to NULL) is already stored is dropped, so stored values always win
and replaying a batch appends nothing.  One shuffle by key drops repeats and stored
keys; an append partitioned by ``date_part`` follows.  Stored keys are read only in
the batch's time range, so the bytes read follow the batch, not the whole table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervallake import session
from intervallake.operators import first_of_new_keys, keep_first, new_keys_only, number_after
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.plans.landed import (
    RAW_LANDED, TYPED_COLUMNS, accepted_landed, typed_with_checks,
)
from intervallake.plans.silver import (
    detail_by_month, read_daily, read_detail, series_daily, write_refined,
)
from intervallake.schemas import BRONZE_READINGS, READING_KEY
from intervallake.sinks import append, materialize, replace_partitions
from intervallake.sources import BronzeTable, read_if_present, source_table, table_path
from intervallake.sources.cursors import begin_load, save_cursors, series_cursors

log = logging.getLogger("intervallake")

BRONZE_COLUMNS = BRONZE_READINGS.fieldNames()


def _ts(value: datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def time_range_filter(lo: datetime | None, hi: datetime | None, with_null: bool,
                      column: str = "from_ts") -> Column:
    """``column`` in [lo, hi], or NULL when ``with_null``."""
    cond = F.lit(False)
    if lo is not None:
        c = F.col(column)
        lo_v, hi_v = (_ts(lo), _ts(hi)) if column == "from_ts" else (F.lit(lo.date()), F.lit(hi.date()))
        cond = (c >= lo_v) & (c <= hi_v)
    if with_null:
        cond = cond | F.col(column).isNull()
    return cond


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    bronze: BronzeTable,
    buckets: Sequence[str],
    order: Sequence[str],
    extra_columns: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Append the batch rows whose key is not stored yet; return exactly the rows appended.

    ``batch`` has the bronze measures, ``ingestion_ts`` and the ``buckets``/``order``
    columns.  Of several rows with one key the first by these is stored; they also number
    new rows after the series' stored ones.  The batch is read twice, so write it first if it
    is costly to compute.  The new rows are written once under the checkpoint root and read
    back, so the returned DataFrame is what was stored even after the table has grown,
    and a lost executor recomputes nothing from the source.  An empty result
    writes nothing.  ``extra_columns`` are stored too; ``carried`` ones are only returned.
    """
    bounds = batch.agg(F.min("from_ts").alias("lo"), F.max("from_ts").alias("hi"),
                       F.max(F.col("from_ts").isNull()).alias("nulls"),
                       F.count(F.lit(1)).alias("n")).first()
    columns = BRONZE_COLUMNS + list(extra_columns)
    if not bounds or bounds["n"] == 0:
        return spark.createDataFrame([], T.StructType(
            [bronze.schema[c] for c in columns] + [batch.schema[c] for c in carried]))
    lo, hi, nulls = bounds["lo"], bounds["hi"], bool(bounds["nulls"])
    nearby = bronze.read(spark, where=time_range_filter(lo, hi, nulls),
                         appended_where=time_range_filter(lo, hi, nulls, "date_part"))
    new = first_of_new_keys(batch.drop("seq"), nearby, READING_KEY, [*buckets, *order])
    numbered = number_after(new, series_cursors(spark, bronze), "series_id", buckets, order)
    rows = numbered.select(*_bronze_select(numbered, columns), *carried)
    if rows.isEmpty():
        return rows
    load = begin_load(spark, bronze, lo, hi, nulls)
    appended = append(rows.drop(*carried), bronze.appended, ["date_part"], what="bronze rows")
    save_cursors(rows, bronze, load)
    log.info("insert-if-absent: %d batch rows, %d appended", bounds["n"], appended)
    return rows


def _bronze_select(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    out = []
    for c in columns:
        if c == "date_part" and c not in df.columns:
            out.append(F.to_date("from_ts").alias(c))
        else:
            out.append(F.col(c))
    return out


@entry_point
def bronze_over(spark: SparkSession, source_dir: str, root: str) -> BronzeTable:
    """Bronze readings: the stored history in ``source_dir`` plus this job's appended folder."""
    return BronzeTable(appended=f"{root}/bronze/intensity",
                       history=[table_path(source_dir, "stored_readings")])


def accepted_after_quarantine(spark: SparkSession, landed: DataFrame, quarantine: str) -> DataFrame:
    """Typed landed records whose bounds can be read; the others go to ``quarantine``.

    Quarantined rows keep their landed columns and name the failing one.  Each
    is kept once, however often its batch is loaded.
    """
    checked = typed_with_checks(landed)
    bad = F.col("bad_from") | F.col("bad_to")
    texts = {"intensity_actual": "raw_actual", "intensity_forecast": "raw_forecast"}
    raw = {c: texts.get(c, c) for c in [*RAW_LANDED, "failing_column"] if c in checked.columns}
    # The texts are kept of rejected rows only.
    checked = materialize(checked.select(*TYPED_COLUMNS, F.when(bad, F.struct(
        *(F.col(source).alias(c) for c, source in raw.items()))).alias("rejected")), session.stage_dir(spark, "landed"))
    rejected = checked.where("rejected is not null").select("rejected.*").distinct()
    known = read_if_present(spark, quarantine)
    if known is not None:
        rejected = new_keys_only(rejected, known, rejected.columns)
    append(rejected, quarantine, what="quarantined records")
    return checked.where("rejected is null").select(*TYPED_COLUMNS)


def load_landed(spark: SparkSession, landed: DataFrame, bronze: BronzeTable,
                quarantine: str) -> DataFrame:
    """Validate landed flat records, quarantine unreadable bounds, insert unseen keys.

    Accepted rows are deduplicated (first by ingestion_ts, batch_id, seq), keep
    their own ingestion_ts, and are numbered after the series' stored rows.
    """
    accepted = accepted_after_quarantine(spark, landed, quarantine)
    return insert_if_absent(spark, accepted.withColumnRenamed("seq", "position"), bronze, ["ingestion_ts", "batch_id"],
                            ["position", "from_ts", "to_ts"])


@entry_point
def bulk_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the landed flat records into bronze; returns the appended rows."""
    root = lake_root or session.work_dir(spark, "bulk-load")
    landed = source_table(spark, source_dir, "interval_readings")
    return load_landed(spark, landed, bronze_over(spark, source_dir, root),
                       f"{root}/quarantine/intensity")


def months_of(rows: DataFrame) -> DataFrame:
    """(year, month) of from_ts in UTC with row and series counts; NULL from_ts gives (NULL, NULL)."""
    return rows.groupBy(F.year("from_ts").alias("year"), F.month("from_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.count_distinct("series_id").alias("series"))


@entry_point
def touched_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year-month partitions a bulk load touches."""
    return months_of(bulk_load(spark, source_dir))


def month_filter(months: Sequence[tuple[int | None, int | None]]) -> Column:
    """from_ts within any of the given UTC months; (None, None) selects NULL from_ts."""
    cond = F.lit(False)
    for year, month in months:
        if year is None:
            cond = cond | F.col("from_ts").isNull()
            continue
        lo = datetime(year, month, 1, tzinfo=timezone.utc)
        hi = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        cond = cond | ((F.col("from_ts") >= _ts(lo)) & (F.col("from_ts") < _ts(hi)))
    return cond


def partition_filter(months: Sequence[tuple[int | None, int | None]]) -> Column:
    """Rows of the given (year, month) partitions of a silver table; prunes partitions."""
    cond = F.lit(False)
    for year, month in months:
        if year is None:
            cond = cond | (F.col("year").isNull() & F.col("month").isNull())
        else:
            cond = cond | ((F.col("year") == year) & (F.col("month") == month))
    return cond


def refresh_months(spark: SparkSession, bronze: BronzeTable, silver_root: str,
                   months: Sequence[tuple[int | None, int | None]],
                   now: datetime = DEFAULT_NOW) -> dict[str, int]:
    """Recompute silver detail and daily for the given (year, month) partitions only.

    Keys and days never cross a month, so the months can be refined on their
    own.  Only their partitions are replaced; files of other months stay.
    """
    if not months:
        return {"detail": 0, "daily": 0}
    merged = bronze.read(spark).where(month_filter(months))
    detail_path, daily_path = f"{silver_root}/intensity", f"{silver_root}/intensity_daily"
    detail_rows = replace_partitions(detail_by_month(merged, now), detail_path, ["year", "month"],
                                     what="refreshed detail rows", dealt=True)
    written = read_detail(spark, detail_path).where(partition_filter(months))
    daily_rows = replace_partitions(series_daily(written, now), daily_path, ["year", "month"],
                                    what="refreshed daily rows")
    log.info("refreshed months %s: %d detail, %d daily rows", months, detail_rows, daily_rows)
    return {"detail": detail_rows, "daily": daily_rows}


@entry_point
def incremental_refresh(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
                        lake_root: str | None = None) -> DataFrame:
    """Bulk-load the landed records, then refresh only the months of silver they touch.

    Stored bronze is refined in full only where there is no silver yet.
    Returns the recomputed series daily rows of the touched partitions.
    """
    root = lake_root or session.work_dir(spark, "incremental-refresh")
    bronze = bronze_over(spark, source_dir, root)
    silver = f"{root}/silver"
    if read_if_present(spark, f"{silver}/intensity") is None:
        write_refined(spark, bronze.read(spark), silver, now)
    appended = load_landed(spark, source_table(spark, source_dir, "interval_readings"), bronze,
                           f"{root}/quarantine/intensity")
    months = [(r["year"], r["month"]) for r in months_of(appended).select("year", "month").collect()]
    log.info("touched partitions: %s", months)
    refresh_months(spark, bronze, silver, months, now)
    return read_daily(spark, f"{silver}/intensity_daily").where(partition_filter(months))


@entry_point
def ignored_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored keys whose later landed values differ: corrections insert-if-absent ignores."""
    landed = accepted_landed(source_table(spark, source_dir, "interval_readings"))
    stored = source_table(spark, source_dir, "stored_readings")
    first = keep_first(stored.select(*READING_KEY, "ingestion_ts", "seq", "intensity_actual",
                                     "intensity_forecast"), READING_KEY, ["ingestion_ts", "seq"])
    s = first.select(*[F.col(k).alias(f"s_{k}") for k in READING_KEY],
                     F.col("intensity_actual").alias("stored_actual"),
                     F.col("intensity_forecast").alias("stored_forecast"))
    cond = [landed[k].eqNullSafe(s[f"s_{k}"]) for k in READING_KEY]
    same = (F.col("intensity_actual").eqNullSafe(F.col("stored_actual"))
            & F.col("intensity_forecast").eqNullSafe(F.col("stored_forecast")))
    differing = landed.join(s, cond, "inner").where(~same)
    return differing.groupBy(*READING_KEY).agg(
        F.first("stored_actual").alias("stored_actual"),
        F.first("stored_forecast").alias("stored_forecast"),
        F.count(F.lit(1)).alias("corrections"),
        F.max(F.struct("ingestion_ts", "batch_id", "seq", "intensity_actual",
                       "intensity_forecast")).alias("last"),
    ).select(*READING_KEY, "stored_actual", "stored_forecast", "corrections",
             F.col("last.intensity_actual").alias("latest_actual"),
             F.col("last.intensity_forecast").alias("latest_forecast"))


@entry_point
def late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records behind their series' cursor at arrival.

    The cursor at arrival is the latest from_ts among the series' stored rows
    and its landed rows that arrived strictly earlier.  The running maximum
    runs over one row per (series, arrival time), not over raw rows.
    """
    landed = (accepted_landed(source_table(spark, source_dir, "interval_readings"))
              .where(F.col("from_ts").isNotNull()))
    stored = source_table(spark, source_dir, "stored_readings")
    stored_mark = stored.groupBy("series_id").agg(F.max("from_ts").alias("__stored"))
    arrivals = landed.groupBy("series_id", "ingestion_ts").agg(F.max("from_ts").alias("__max"))
    earlier = Window.partitionBy("series_id").orderBy("ingestion_ts").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = arrivals.withColumn("__prior", F.max("__max").over(earlier)).join(
        stored_mark, "series_id", "left").select(
        "series_id", "ingestion_ts",
        F.greatest("__prior", "__stored").alias("mark_at_arrival"))
    behind = F.floor((F.unix_micros("mark_at_arrival") - F.unix_micros("from_ts")) / 60_000_000)
    return (landed.join(marks, ["series_id", "ingestion_ts"])
            .where(F.col("from_ts") < F.col("mark_at_arrival"))
            .select("series_id", "batch_id", "seq", "from_ts", "ingestion_ts", "mark_at_arrival",
                    behind.cast("bigint").alias("behind_minutes")))
