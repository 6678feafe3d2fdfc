"""Merging landed readings into bronze so that later values replace stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.functions import nan_to_null
from intervallake.operators import keep_first
from intervallake.plans.common import entry_point
from intervallake.plans.loads import accepted_after_quarantine
from intervallake.schemas import BRONZE_READINGS, READING_KEY, S, struct
from intervallake.sinks import overwrite
from intervallake.sources import scan_or_empty, source_table

MEASURES = ("intensity_actual", "intensity_forecast")


def upserted(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per key of either table, with the last known value of each measure and the ``change``.

    The first stored row of a key comes before its landed rows, which follow by
    (ingestion_ts, batch_id, seq).  NULL and NaN never replace a number.  All
    of it is one aggregate, so a key with many revisions is reduced before the shuffle.
    """
    first = keep_first(stored, READING_KEY, ["ingestion_ts", "seq"], ties=MEASURES)
    columns = [*READING_KEY, "region_id", "seq", "ingestion_ts", *[nan_to_null(F.col(m)).alias(m) for m in MEASURES]]
    rows = (first.select(*columns, F.lit(None).cast("long").alias("batch_id"), F.lit(False).alias("landed"))
            .unionByName(landed.select(*columns, "batch_id", F.lit(True).alias("landed"))))
    when = F.when(F.col("landed"), F.struct("ingestion_ts", "batch_id", "seq"))
    last = {m: F.max(F.when(F.col(m).isNotNull(), F.struct("landed", when.alias("at"), m)))[m] for m in MEASURES}
    merged = rows.groupBy(*READING_KEY).agg(
        F.max("region_id").alias("region_id"), F.max("seq").cast("long").alias("seq"),
        F.max("ingestion_ts").alias("ingestion_ts"), F.bool_and("landed").alias("new"),
        *[value.alias(m) for m, value in last.items()],
        *[F.max(F.when(~F.col("landed"), F.col(m))).alias(f"stored_{m}") for m in MEASURES])
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"stored_{m}"))
    change = F.when(F.col("new"), "inserted").when(~same, "updated").otherwise("unchanged")
    return merged.withColumns({"date_part": F.to_date("from_ts"), "change": change}).select(
        *BRONZE_READINGS.fieldNames(), "change")


@entry_point
def apply_corrections(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze after a merge in which landed corrections win and fill missing actuals."""
    root = lake_root or session.work_dir(spark, "corrections")
    landed = accepted_after_quarantine(spark, source_table(spark, source_dir, "interval_readings"),
                                       f"{root}/quarantine/intensity")
    path = f"{root}/bronze/intensity"
    overwrite(upserted(source_table(spark, source_dir, "stored_readings"), landed), path, ["date_part"],
              what="merged bronze rows")
    schema = struct(*[(f.name, f.dataType) for f in BRONZE_READINGS.fields], ("change", S))
    return scan_or_empty(spark, path, schema).select(*schema.fieldNames())
