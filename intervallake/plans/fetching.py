"""Fetching range responses and factor catalogues, and landing them raw with their fetch time.

Both are landed in the schemas that the extract reads, each in a folder of its own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervallake import session
from intervallake.functions import iso_text
from intervallake.plans.common import entry_point
from intervallake.plans.windows import CHUNK, request_chunks
from intervallake.schemas import API_RESPONSES, FACTOR_SNAPSHOTS, I
from intervallake.sinks import write_counted
from intervallake.sources import read_table, source_table
from intervallake.sources.fetch import ATTEMPTS, HELD, PAUSE_SECONDS, Transport, fetch_with_retry

LANDED_SNAPSHOTS = T.StructType([*FACTOR_SNAPSHOTS.fields, T.StructField("attempt", I)])
CATALOGUE_PATH = "/intensity/factors"
BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def land(rows: DataFrame, landing: str, schema: T.StructType, time_column: str) -> DataFrame:
    """Append fetched rows, partitioned by fetch date, and read the folder back.

    The rows are computed by the write alone: each run of their plan sends the requests.
    """
    spark = rows.sparkSession
    # Recorded answers travel with their requests, so a task takes in few requests at a time.
    size = spark.conf.get(BATCH_SIZE)
    spark.conf.set(BATCH_SIZE, min(int(size), HELD) if int(size) > 0 else HELD)
    try:
        write_counted(rows.select(*schema.fieldNames(), F.to_date(time_column).alias("fetch_date")),
                      landing, "append", ["fetch_date"], what="landed responses")
    finally:
        spark.conf.set(BATCH_SIZE, size)
    return read_table(spark, landing, schema)


def land_responses(requests: DataFrame, transport: Transport | None, landing: str,
                   pause_seconds: float = PAUSE_SECONDS) -> DataFrame:
    """Send range requests with retries and land every attempt; returns all that is landed."""
    fetched = fetch_with_retry(requests, transport, pause_seconds=pause_seconds)
    response = F.xxhash64("request_id", "attempt", "requested_at").alias("response_id")
    return land(fetched.select("*", response), landing, API_RESPONSES, "requested_at")


def land_catalogue(requests: DataFrame, transport: Transport | None, landing: str,
                   pause_seconds: float = PAUSE_SECONDS) -> DataFrame:
    """Send catalogue requests with retries and land every attempt; returns all that is landed."""
    fetched = fetch_with_retry(requests, transport, pause_seconds=pause_seconds)
    snapshot = F.xxhash64("request_id", "attempt", "requested_at").alias("snapshot_id")
    return land(fetched.select("*", snapshot, F.col("requested_at").alias("fetched_at")), landing,
                LANDED_SNAPSHOTS, "fetched_at")


def chunk_requests(windows: DataFrame, chunk: timedelta = CHUNK) -> DataFrame:
    """One request for every chunk of the given load windows."""
    return request_chunks(windows, chunk).select(
        F.xxhash64("series_id", "range_start", "range_end").alias("request_id"), "series_id",
        F.lit(None).cast("bigint").alias("region_id"), "request_path",
        iso_text("range_start").alias("window_from"), iso_text("range_end").alias("window_to"))


def fetch_ranges(windows: DataFrame, transport: Transport, landing: str,
                 chunk: timedelta = CHUNK) -> DataFrame:
    """Fetch every chunk of the given load windows and land the answers."""
    return land_responses(chunk_requests(windows, chunk), transport, landing)


def catalogue_request(spark: SparkSession, path: str = CATALOGUE_PATH) -> DataFrame:
    """The request for the whole factor catalogue."""
    return spark.createDataFrame([(0, None, None, path, None, None)],
                                 "request_id long, series_id long, region_id long, "
                                 "request_path string, window_from string, window_to string")


def fetch_catalogue(spark: SparkSession, transport: Transport, landing: str,
                    path: str = CATALOGUE_PATH) -> DataFrame:
    """Fetch the whole factor catalogue (one request) and land the answer."""
    return land_catalogue(catalogue_request(spark, path), transport, landing)


def recorded_requests(responses: DataFrame) -> DataFrame:
    """Each logged request once, with the answers to its first attempts in order."""
    attempt = F.struct("attempt", "requested_at", "response_id", "status", "body")
    columns = ["series_id", "region_id", "request_path", "window_from", "window_to"]
    answers = F.slice(F.array_sort(F.collect_list(attempt)), 1, ATTEMPTS)
    return responses.groupBy("request_id").agg(
        F.min(F.struct("attempt", *columns)).alias("r"), answers.alias("a")).select(
        "request_id", *(F.col(f"r.{c}") for c in columns),
        F.transform("a", lambda x: F.struct(x["status"], x["body"])).alias("recorded"))


@entry_point
def fetch_landing(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fetch all logged ranges and catalogues again, from the recorded answers, and land them raw.

    The records stand in for the remote service: each request is sent until its first whole
    answer, three times at most, and every attempt is landed with its fetch time.  An attempt
    beyond the record gets no answer.
    """
    root = lake_root or session.work_dir(spark, "fetch-landing")
    readings = land_responses(recorded_requests(source_table(spark, source_dir, "api_responses")),
                              None, f"{root}/landing/responses", 0)
    snapshots = source_table(spark, source_dir, "factor_snapshots").select(
        F.col("snapshot_id").alias("request_id"), F.lit(None).cast("bigint").alias("series_id"),
        F.lit(None).cast("bigint").alias("region_id"), F.lit(CATALOGUE_PATH).alias("request_path"),
        F.lit(None).cast("string").alias("window_from"), F.lit(None).cast("string").alias("window_to"),
        F.array(F.struct("status", "body")).alias("recorded"))
    catalogues = land_catalogue(snapshots, None, f"{root}/landing/snapshots", 0)
    return readings.select(
        F.lit("intensity").alias("source"), "response_id", "series_id", "request_path", "attempt",
        F.col("requested_at").alias("fetched_at"), "status", "body").unionByName(catalogues.select(
            F.lit("factors").alias("source"), F.col("snapshot_id").alias("response_id"),
            F.lit(None).cast("bigint").alias("series_id"), F.lit(CATALOGUE_PATH).alias("request_path"),
            "attempt", "fetched_at", "status", "body"))
