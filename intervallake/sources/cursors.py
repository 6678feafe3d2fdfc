"""Load cursors of the bronze readings, kept in a small table of their own between loads.

A series' cursor is its latest stored interval start; with it goes its highest row number.  Both
only ever grow, so a load adds rows for the series that it touched, and the current cursor is the
largest one saved.  A load writes three times: it notes which days it is about to store, appends
its readings, then saves cursors.  A load that is noted but has no cursors stopped in between.
What it stored is then looked up in bronze, in the days that it noted and nowhere else.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake.schemas import DT, L, S, TS, B, struct
from intervallake.sources.tables import BronzeTable, read_if_present, scan_or_empty

log = logging.getLogger("intervallake")

CURSORS = struct(("load", S), ("series_id", L), ("mark", TS), ("max_seq", L))
BEGUN = struct(("load", S), ("first_day", DT), ("last_day", DT), ("undated", B))
#: The name under which cursors of rows from before the first load are saved.
EARLIER = "earlier"


def latest(rows: DataFrame) -> DataFrame:
    """Per series the mark (latest non-NULL from_ts) and the highest row number."""
    mark = "mark" if "mark" in rows.columns else "from_ts"
    number = "max_seq" if "max_seq" in rows.columns else "seq"
    return rows.groupBy("series_id").agg(F.max(mark).alias("mark"), F.max(number).alias("max_seq"))


def save_cursors(rows: DataFrame, bronze: BronzeTable, load: str) -> None:
    """Save the cursors of the rows that a load has stored, which also marks the load as finished."""
    latest(rows).select(F.lit(load).alias("load"), "series_id", "mark", "max_seq").write.mode(
        "append").parquet(f"{bronze.cursors}/saved")


def begin_load(spark: SparkSession, bronze: BronzeTable, first: datetime | None, last: datetime | None,
               undated: bool) -> str:
    """Note that rows of these days are about to be stored; returns the load's name."""
    load = uuid.uuid4().hex
    # A day more on each side, as the session's zone need not be that of the Python process.
    days = [t and (t + by).date() for t, by in ((first, -timedelta(days=1)), (last, timedelta(days=1)))]
    spark.createDataFrame([(load, *days, undated)], BEGUN).coalesce(1).write.mode("append").parquet(
        f"{bronze.cursors}/begun")
    return load


def unfinished_loads(spark: SparkSession, bronze: BronzeTable) -> DataFrame:
    """Loads that were begun and saved no cursors."""
    saved = scan_or_empty(spark, f"{bronze.cursors}/saved", CURSORS)
    return scan_or_empty(spark, f"{bronze.cursors}/begun", BEGUN).join(saved, "load", "left_anti")


def series_cursors(spark: SparkSession, bronze: BronzeTable) -> DataFrame:
    """(series_id, mark, max_seq) for every series in bronze, from the saved cursors.

    The first use builds them from all of bronze.  Later ones read bronze only where a load
    stopped before it had saved its cursors.
    """
    path = f"{bronze.cursors}/saved"
    if read_if_present(spark, path) is None:
        save_cursors(bronze.read(spark), bronze, EARLIER)
    for load in unfinished_loads(spark, bronze).collect():
        log.warning("load %s stopped before saving its cursors; recovering them from %s to %s",
                    load["load"], load.first_day, load.last_day)
        days = F.col("date_part").between(F.lit(load.first_day), F.lit(load.last_day))
        if load.undated:
            days = F.coalesce(days, F.lit(False)) | F.col("date_part").isNull()
        stored = bronze.read_appended(spark).where(days)
        if stored.isEmpty():  # it had not stored anything
            stored = spark.createDataFrame([(None, None, None)], "series_id long, from_ts timestamp, seq long")
        save_cursors(stored, bronze, load["load"])
    return latest(scan_or_empty(spark, path, CURSORS)).where("series_id is not null")
