"""Landed flat reading records: typing, validation, dedupe and refine.

Landed records keep every leaf as text.  Typing is lenient (unreadable text
becomes NULL); validation names the rows a strict load must reject.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.functions import parse_number, parse_timestamp, unreadable_timestamp
from intervallake.operators import keep_first, stable
from intervallake.plans.common import DEFAULT_NOW, entry_point
from intervallake.plans.silver import enrich
from intervallake.schemas import LANDED_DETAIL, READING_KEY
from intervallake.sinks import overwrite
from intervallake.sources import scan_or_empty, source_table

log = logging.getLogger("intervallake")

TYPED_COLUMNS = ["series_id", "region_id", "batch_id", "seq", "from_ts", "to_ts",
                 "intensity_actual", "intensity_forecast", "ingestion_ts"]
LANDED_ORDER = ["ingestion_ts", "batch_id", "seq"]
LANDED_DETAIL_COLUMNS = LANDED_DETAIL.fieldNames()


def _measure(df: DataFrame, name: str):
    return parse_number(F.col(name)) if name in df.columns else F.lit(None).cast("double")


def type_landed(df: DataFrame, keep_index: bool = False) -> DataFrame:
    """Bounds to UTC timestamps, measures to numbers; unreadable text becomes NULL.

    A measure column missing from the landed schema counts as all NULL.  The
    service's own band label (intensity_index) is kept only with ``keep_index``.
    """
    extra = [F.col("intensity_index")] if keep_index else []
    return df.select(
        "series_id", "region_id", "batch_id", "seq",
        parse_timestamp("interval_from").alias("from_ts"),
        parse_timestamp("interval_to").alias("to_ts"),
        _measure(df, "intensity_actual").alias("intensity_actual"),
        _measure(df, "intensity_forecast").alias("intensity_forecast"),
        "ingestion_ts", *extra,
    )


def with_bound_checks(df: DataFrame) -> DataFrame:
    """Flag rows whose non-NULL bounds do not parse (NULL bounds are not errors)."""
    return df.withColumns({
        "bad_from": unreadable_timestamp("interval_from"),
        "bad_to": unreadable_timestamp("interval_to"),
    })


def accepted_landed(df: DataFrame) -> DataFrame:
    """Typed landed rows that a strict load accepts: every non-NULL bound parses."""
    checked = with_bound_checks(df)
    return type_landed(checked.where(~F.col("bad_from") & ~F.col("bad_to")))


def rejected_landed(df: DataFrame) -> DataFrame:
    """Raw landed rows a strict load rejects, with the failing column(s) named."""
    checked = with_bound_checks(df).where(F.col("bad_from") | F.col("bad_to"))
    failing = F.concat_ws(",", F.when(F.col("bad_from"), F.lit("interval_from")),
                          F.when(F.col("bad_to"), F.lit("interval_to")))
    return checked.withColumn("failing_column", failing)


RAW_LANDED = ["series_id", "region_id", "batch_id", "seq", "interval_from", "interval_to",
              "intensity_actual", "intensity_forecast", "intensity_index", "ingestion_ts"]


def typed_with_checks(df: DataFrame) -> DataFrame:
    """Raw landed columns, their typed forms and the bound checks, from one parse of the text.

    The raw measure texts are kept as raw_actual/raw_forecast for quarantine;
    :data:`TYPED_COLUMNS` selects the typed row.  A bound is unreadable when its
    text is not NULL but its parsed value is.
    """
    typed = df.select(
        *[c for c in RAW_LANDED if c in df.columns and c not in ("intensity_actual", "intensity_forecast")],
        F.col("intensity_actual").alias("raw_actual") if "intensity_actual" in df.columns
        else F.lit(None).cast("string").alias("raw_actual"),
        F.col("intensity_forecast").alias("raw_forecast") if "intensity_forecast" in df.columns
        else F.lit(None).cast("string").alias("raw_forecast"),
        parse_timestamp("interval_from").alias("from_ts"),
        parse_timestamp("interval_to").alias("to_ts"),
        _measure(df, "intensity_actual").alias("intensity_actual"),
        _measure(df, "intensity_forecast").alias("intensity_forecast"),
    )
    bad_from = F.col("interval_from").isNotNull() & F.col("from_ts").isNull()
    bad_to = F.col("interval_to").isNotNull() & F.col("to_ts").isNull()
    return typed.withColumns({"bad_from": bad_from, "bad_to": bad_to}).withColumn(
        "failing_column", F.concat_ws(",", F.when(F.col("bad_from"), F.lit("interval_from")),
                                      F.when(F.col("bad_to"), F.lit("interval_to"))))


def dedupe_landed(typed: DataFrame, count_as: str | None = None) -> DataFrame:
    """The first landed row per parsed key by (ingestion_ts, batch_id, seq).

    Keys compare parsed bounds, so one instant written in different text forms
    is one key.  Later revisions are discarded even when they fill a missing
    actual.
    """
    return keep_first(typed, READING_KEY, LANDED_ORDER, count_as=count_as)


@entry_point
def lenient_parse_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed record typed, with the unified measure; repeated rows stay."""
    typed = type_landed(source_table(spark, source_dir, "interval_readings"))
    value = F.coalesce("intensity_actual", "intensity_forecast")
    return typed.withColumn("intensity_value", value).select(
        *TYPED_COLUMNS[:-1], "intensity_value", "ingestion_ts")


@entry_point
def invalid_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records whose non-NULL bounds cannot be read: the rows a strict load rejects."""
    checked = with_bound_checks(source_table(spark, source_dir, "interval_readings"))
    return checked.where(F.col("bad_from") | F.col("bad_to")).select(
        "series_id", "batch_id", "seq", "interval_from", "interval_to",
        "bad_from", "bad_to", "ingestion_ts")


@entry_point
def dedupe_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One landed record per reading key, the first to arrive, with the number of copies."""
    typed = type_landed(source_table(spark, source_dir, "interval_readings"))
    return dedupe_landed(typed, count_as="copies")


def refine_landed(landed: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Landed text records straight to silver detail; nothing unreadable fails the job."""
    return enrich(dedupe_landed(type_landed(landed)), now).select(*LANDED_DETAIL_COLUMNS)


@entry_point
def refine_landed_readings(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
                           silver_root: str | None = None) -> DataFrame:
    """Refine landed records into silver detail, written partitioned by year and month."""
    landed = source_table(spark, source_dir, "interval_readings")
    root = silver_root or session.work_dir(spark, "landed-silver")
    path = f"{root}/intensity"
    before = landed.count()
    written = overwrite(refine_landed(landed, now), path, ["year", "month"],
                        what="silver detail rows")
    log.info("landed records: %d before dedupe, %d after", before, written)
    return scan_or_empty(spark, path, LANDED_DETAIL).select(*LANDED_DETAIL_COLUMNS)


@entry_point
def index_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, how often the service's own band label agrees with the computed level.

    Landed records are typed and deduplicated as for the silver refine, keeping
    the label of the surviving row.  labelled = rows with both a label and a
    value; agreeing = those whose label, lower-cased and stripped, equals the
    intensity level of the unified value; share = agreeing / labelled.
    """
    from intervallake.functions import clean_fuel_name, intensity_level

    landed = source_table(spark, source_dir, "interval_readings")
    typed = type_landed(landed, keep_index=True).withColumn(
        "intensity_index", clean_fuel_name("intensity_index"))
    first = keep_first(typed, READING_KEY, LANDED_ORDER)
    value = F.coalesce("intensity_actual", "intensity_forecast")
    rows = first.where(F.col("intensity_index").isNotNull() & value.isNotNull()).select(
        "region_id", (F.col("intensity_index") == intensity_level(value)).alias("agrees"))
    return rows.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(F.col("agrees"), 1)).alias("agreeing"),
    ).withColumn("share", F.col("agreeing") / F.col("labelled"))


@entry_point
def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and fetch, minutes from an interval's end to the landing of its first record."""
    typed = type_landed(source_table(spark, source_dir, "interval_readings")).select(
        *READING_KEY, *LANDED_ORDER).where("from_ts is not null and to_ts is not null")
    first = keep_first(typed, READING_KEY, LANDED_ORDER)
    delay = (F.unix_micros("ingestion_ts") - F.unix_micros("to_ts")) / 60_000_000
    return first.select("series_id", "batch_id", delay.alias("delay")).groupBy("series_id", "batch_id").agg(
        F.count(F.lit(1)).alias("first_records"), stable(F.min("delay")).alias("min_delay"),
        stable(F.median("delay")).alias("median_delay"), stable(F.max("delay")).alias("max_delay"))
