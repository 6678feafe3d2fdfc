"""1-based positions for sorted outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intervallake.session import stage_dir
from intervallake.sinks.writers import materialize


def small_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Position by a total order, for outputs whose size is bounded (a few thousand rows).

    A window without partitioning runs in one task, which is fine for a chart's
    worth of rows and wrong for a table that grows; see :func:`global_position`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Position by a total order for a table of any size, without a single-task window.

    Rows are range-partitioned and sorted by ``order``; inside a partition the
    position follows from ``monotonically_increasing_id`` (whose low bits count
    rows in partition order), and each partition is offset by the row counts of
    the partitions before it.  Range bounds are sampled, and a second shuffle
    could cut them differently, so the partitioned rows are written once below
    the checkpoint root and both the counts and the rows are read from that
    one copy.  The offsets
    table has one row per partition, so it is broadcast with a size bound.
    ``order`` must be total (break ties explicitly) for the result to be
    repeatable.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    )
    ranged = materialize(ranged, stage_dir(df.sparkSession, "position"))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("bigint"))
        .drop("__pid", "__local", "__offset")
    )
