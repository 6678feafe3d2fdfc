"""Loading fetches whole or not at all.

A bulk load quarantines single rows whose bounds cannot be read.  A strict load takes such a row as
a sign that the fetch is broken: none of its rows is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake import session
from intervallake.functions import strict_timestamp
from intervallake.plans.common import entry_point
from intervallake.plans.landed import TYPED_COLUMNS, type_landed, typed_with_checks
from intervallake.plans.loads import bronze_over, insert_if_absent
from intervallake.sinks import materialize
from intervallake.sources import BronzeTable, source_table


def load_fetch(spark: SparkSession, landed: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Load the records of one fetch; an unreadable bound fails the job with the value in its message."""
    parsed = type_landed(landed.withColumns({
        c: strict_timestamp(c, c).cast("string") for c in ("interval_from", "interval_to")}))
    return _insert(spark, parsed.withColumn("begun", F.col("ingestion_ts")), bronze)


def _insert(spark: SparkSession, typed: DataFrame, bronze: BronzeTable) -> DataFrame:
    return insert_if_absent(spark, typed.withColumnRenamed("seq", "position"), bronze, ["begun", "batch_id"],
                            ["position", "from_ts", "to_ts"], carried=["batch_id"])


def load_fetches(spark: SparkSession, landed: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Load all fetches in order of arrival, leaving out those with an unreadable bound.

    As a stored key stays as it is, the first good fetch that has a key stores it.  So the fetches
    need not be loaded one by one.  Returns per ``batch_id`` its ``records``, how many are
    ``unreadable``, whether it was ``loaded`` and the rows ``appended``.
    """
    typed = materialize(typed_with_checks(landed).select(*TYPED_COLUMNS, (F.col("bad_from") | F.col("bad_to")).alias("bad")),
                        session.stage_dir(spark, "typed"))
    fetches = materialize(typed.groupBy("batch_id").agg(
        F.min("ingestion_ts").alias("begun"), F.count("*").alias("records"), F.count_if("bad").alias("unreadable")),
        session.stage_dir(spark, "fetches"))
    good = fetches.where("unreadable = 0").select("batch_id", "begun")
    appended = _insert(spark, typed.drop("bad").join(good, "batch_id"), bronze).groupBy("batch_id").agg(
        F.count("*").alias("appended"))
    return fetches.join(appended, "batch_id", "left").select(
        "batch_id", "records", "unreadable", (F.col("unreadable") == 0).alias("loaded"),
        F.coalesce("appended", F.lit(0)).alias("appended"))


@entry_point
def strict_load(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """What becomes of each landed fetch when one unreadable bound fails it."""
    root = lake_root or session.work_dir(spark, "strict-load")
    return load_fetches(spark, source_table(spark, source_dir, "interval_readings"), bronze_over(spark, source_dir, root))
