"""Views over landed range responses: records, failures, retries and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intervallake.operators import stable
from intervallake.plans.common import entry_point
from intervallake.schemas import READING_KEY
from intervallake.sources import source_table
from intervallake.sources.responses import (
    failure_reason, parse_envelope, record_texts, succeeded, typed_records, usable,
)

# Attempts per logical request under the retry rule.
MAX_ATTEMPTS = 3


@entry_point
def unwrap_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per reading record of every successful response; leaves kept as text."""
    parsed = parse_envelope(source_table(spark, source_dir, "api_responses"), literal_numbers=True).where(usable())
    return record_texts(parsed, ["response_id", "series_id"])


@entry_point
def invalid_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed responses that yield no usable records, with the first reason that holds."""
    parsed = parse_envelope(source_table(spark, source_dir, "api_responses"))
    return (parsed.withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())
            .select("response_id", "request_id", "status", "reason"))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Each logical request's outcome under the retry rule, with its first attempt's time.

    Attempts are counted in attempt order, at most three; the first success
    (status 200 and a JSON body) ends the request.  The window that orders
    attempts spans one request (a handful of rows).
    """
    # Only what the outcome needs is shuffled, never the bodies.
    attempts = parse_envelope(responses).select(
        "request_id", "attempt", "requested_at", "response_id", "series_id", "window_from", "window_to",
        "status", succeeded().alias("__ok"),
        F.when(succeeded(), F.coalesce(F.size("env.data"), F.lit(0))).cast("bigint").alias("__records"))
    order = Window.partitionBy("request_id").orderBy("attempt", "requested_at", "response_id")
    ranked = (attempts.withColumn("__rank", F.row_number().over(order))
              .where(F.col("__rank") <= MAX_ATTEMPTS))
    out = ranked.groupBy("request_id").agg(
        F.min(F.struct("__rank", "series_id", "window_from", "window_to", "requested_at")).alias("first"),
        F.min(F.when(F.col("__ok"), F.struct("__rank", "response_id", "__records", "status"))).alias("win"),
        F.max(F.struct("__rank", "status")).alias("last"),
    )
    return out.select(
        "request_id",
        F.col("first.series_id").alias("series_id"),
        F.col("first.window_from").alias("window_from"),
        F.col("first.window_to").alias("window_to"),
        F.coalesce(F.col("win.__rank"), F.col("last.__rank")).cast("int").alias("attempts"),
        F.col("win").isNotNull().alias("succeeded"),
        F.col("win.response_id").alias("response_id"),
        F.col("win.__records").alias("record_count"),
        F.coalesce(F.col("win.status"), F.col("last.status")).alias("last_status"),
        F.col("first.requested_at").alias("first_requested_at"),
    )


@entry_point
def fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logical range request's outcome reconstructed from the logged attempts."""
    return request_outcomes(source_table(spark, source_dir, "api_responses")).drop("first_requested_at")


@entry_point
def fetch_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily fetch health: requests, first-try successes, successes after retry, failures."""
    outcomes = request_outcomes(source_table(spark, source_dir, "api_responses"))
    ok = F.col("succeeded")
    return outcomes.groupBy(F.to_date("first_requested_at").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok & (F.col("attempts") == 1), 1)).alias("first_try"),
        F.count(F.when(ok & (F.col("attempts") > 1), 1)).alias("after_retry"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(ok, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
    )


@entry_point
def response_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading keys that successful responses returned with differing values."""
    parsed = parse_envelope(source_table(spark, source_dir, "api_responses")).where(usable())
    records = typed_records(record_texts(parsed, ["response_id", "series_id", "requested_at"]))
    pair = F.struct("intensity_actual", "intensity_forecast")
    order = F.struct("requested_at", "response_id", "position", "intensity_actual", "intensity_forecast")
    return (records.groupBy(*READING_KEY).agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct(pair).alias("pairs"),
        F.min(order).alias("first"), F.max(order).alias("last"))
        .where(F.col("pairs") > 1)
        .select(*READING_KEY, "responses", "pairs",
                F.col("first.intensity_actual").alias("first_actual"),
                F.col("first.intensity_forecast").alias("first_forecast"),
                F.col("last.intensity_actual").alias("last_actual"),
                F.col("last.intensity_forecast").alias("last_forecast")))


@entry_point
def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how far the values that a load keeps are from those the service gave last."""
    value = {side: F.coalesce(f"{side}_actual", f"{side}_forecast") for side in ("first", "last")}
    keys = response_revisions(spark, source_dir).select(
        F.to_date("from_ts").alias("date"), "first_actual", "last_actual",
        F.when(value["last"].isNotNull(), value["first"]).alias("kept"),
        F.when(value["first"].isNotNull(), value["last"]).alias("latest"))
    difference = F.abs(F.col("latest") - F.col("kept"))
    return keys.groupBy("date").agg(
        F.count(F.lit(1)).alias("revised_keys"), F.count("kept").alias("compared_keys"),
        F.count(F.when(F.col("kept") != F.col("latest"), 1)).alias("changed_keys"),
        stable(F.avg("kept")).alias("mean_kept"), stable(F.avg("latest")).alias("mean_last"),
        stable(F.avg(difference)).alias("mean_abs_difference"), F.max(difference).alias("max_abs_difference"),
        F.count(F.when(F.col("first_actual").isNull() & F.col("last_actual").isNotNull(), 1)).alias("lost_actuals"))
