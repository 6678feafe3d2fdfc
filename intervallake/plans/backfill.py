"""Requesting the half-hours that loads never delivered.

A load starts behind its series' cursor, so what the service left out once is never asked for
again.  A backfill requests just the gaps, stores what is new and refreshes the months it touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.functions import iso_text
from intervallake.operators.gaps import STEP_MINUTES, grid_gaps
from intervallake.plans.common import stamp
from intervallake.plans.extracts import answers_to
from intervallake.plans.loads import insert_if_absent, months_of, refresh_months
from intervallake.plans.range_loads import first_records
from intervallake.sinks import append, materialize
from intervallake.sources import BronzeTable
from intervallake.sources.fetch import PAUSE_SECONDS, Transport
from intervallake.sources.responses import records_of


def gap_requests(spark: SparkSession, bronze: BronzeTable) -> DataFrame:
    """Every gap in bronze as one request for [gap_start, gap_end), with its number of missing starts."""
    gaps = grid_gaps(bronze.read(spark))
    window = [iso_text("gap_start"), iso_text("gap_end")]
    path = F.concat(F.lit("/series/"), F.col("series_id").cast("string"), F.lit("/intensity/"),
                    window[0], F.lit("/"), window[1])
    requests = gaps.select(
        F.xxhash64("series_id", "gap_start").alias("request_id"), "series_id",
        F.lit(None).cast("long").alias("region_id"), path.alias("request_path"), window[0].alias("window_from"),
        window[1].alias("window_to"), "gap_start", "gap_end", "missing_count")
    return materialize(requests, session.stage_dir(spark, "gaps"))


def backfill(requests: DataFrame, transport: Transport | None, bronze: BronzeTable, lake: str, now: datetime,
             pause_seconds: float = PAUSE_SECONDS) -> DataFrame:
    """Send the requests of :func:`gap_requests`, store new records, refresh silver of their months.

    Returns one row per gap, which is also added to the lake's table ``backfills``: the
    ``records`` answered, the rows ``appended`` and the starts that are ``still_missing``.  Gaps
    do not depend on each other, so one that fails keeps no other from being filled.  Records
    outside their gap are left to the loads.
    """
    spark = requests.sparkSession
    gaps = requests.select("request_id", "gap_start", "gap_end", "missing_count")
    triaged, results = answers_to(requests.drop("gap_start", "gap_end", "missing_count"), transport, lake, pause_seconds)
    inside = records_of(triaged).join(gaps, "request_id").where("from_ts >= gap_start and from_ts < gap_end")
    batch = materialize(first_records(inside, ["request_id"]), session.stage_dir(spark, "answered")).withColumn("ingestion_ts", stamp(now))
    added = insert_if_absent(spark, batch, bronze, ["requested_at", "response_id"], ["position"], carried=["request_id"])

    on_grid = (F.unix_micros("from_ts") - F.unix_micros("gap_start")) % (STEP_MINUTES * 60_000_000) == 0
    filled = added.join(gaps, "request_id").groupBy("request_id").agg(
        F.count("*").alias("appended"), F.count_distinct(F.when(on_grid, F.col("from_ts"))).alias("filled"))
    outcome = (requests.join(results.select("request_id", "calls", "succeeded", "records"), "request_id", "left")
               .join(filled, "request_id", "left")
               .select("series_id", "gap_start", "gap_end", "missing_count", "calls", "succeeded",
                       F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                       F.coalesce("appended", F.lit(0)).alias("appended"),
                       (F.col("missing_count") - F.coalesce("filled", F.lit(0))).alias("still_missing"),
                       stamp(now).alias("backfilled_at")))
    outcome = materialize(outcome, session.stage_dir(spark, "backfill"))
    append(outcome, f"{lake}/backfills", what="backfilled gaps")
    months = [(m.year, m.month) for m in months_of(added).collect()]
    refresh_months(spark, bronze, f"{lake}/silver", months, now)
    return outcome
