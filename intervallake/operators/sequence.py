"""Numbering of new rows after the ones a table already holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intervallake.session import stage_dir
from intervallake.sinks.writers import materialize


def number_after(
    df: DataFrame,
    base: DataFrame,
    series: str,
    buckets: Sequence[str],
    order: Sequence[str],
    base_col: str = "max_seq",
    out: str = "seq",
) -> DataFrame:
    """Give each row of ``df`` a number that follows its series' numbers in ``base``.

    ``base`` holds one row per series with the largest number already used.
    Rows are numbered 1, 2, ... per series in (``buckets``, ``order``) order.
    They are sorted over all tasks and written once below the checkpoint root, so
    a large series is spread over several tasks.  Inside a task the number follows
    from the row's place; only where each series starts in a task, one row for
    each series and task, is joined back.  What is returned reads the written rows.
    """
    by = [series, *buckets, *order]
    spark = df.sparkSession
    placed = (df.repartitionByRange(*by).sortWithinPartitions(*by)
              .withColumns({"__task": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}))
    placed = materialize(placed, stage_dir(spark, "placed"))
    parts = placed.groupBy(series, "__task").agg(F.min("__place").alias("__start"), F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(series).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(base_col, F.lit(-1)) + F.coalesce("__before", F.lit(0)) + 1 - F.col("__start")
    shifts = (parts.withColumn("__before", before).join(base.select(series, base_col), series, "left")
              .select(series, "__task", shift.alias("__shift")))
    # Written too, as the base may grow by the very rows that are numbered here.
    shifts = materialize(shifts, stage_dir(spark, "shifts"))
    return (placed.join(F.broadcast(shifts), [series, "__task"])
            .withColumn(out, (F.col("__place") + F.col("__shift")).cast("bigint"))
            .drop("__task", "__place", "__shift"))
