"""Summary statistics with exact, interpolated quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intervallake.functions.parsing import nan_to_null
from intervallake.operators.rollup import stable

QUARTILES = ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))

_ALL = "__all"


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[tuple[float, str]] = QUARTILES,
) -> DataFrame:
    """Exact quantiles per group, by linear interpolation at position p*(n-1) from 0.

    Values are first counted per (group, value), which is a partial
    aggregation.  Ranks then add up in two steps: over the whole numbers that
    the values start with, and over the values inside each of them.  So no
    task sees all values of a large group.
    Groups without values get no row.
    """
    whole = not groups
    groups = list(groups) or [_ALL]
    src = df.withColumn(_ALL, F.lit(0)) if whole else df
    v = nan_to_null(F.col(value))
    counts = (src.select(*groups, v.alias("__v")).where(F.col("__v").isNotNull())
              .groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c")))
    counts = counts.withColumn("__whole", F.floor("__v"))
    earlier = Window.partitionBy(*groups).orderBy("__whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = counts.groupBy(*groups, "__whole").agg(F.sum("__c").alias("__w")).select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], F.col("__whole").alias("__at"),
        F.coalesce(F.sum("__w").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__w").over(Window.partitionBy(*groups)).alias("__n"))
    inside = Window.partitionBy(*groups, "__whole").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
    ranked = (counts.withColumn("__inside", F.sum("__c").over(inside))
              .join(wholes, [*same, F.col("__whole") == F.col("__at")])
              .withColumn("__end", F.col("__before") + F.col("__inside"))
              .withColumn("__start", F.col("__end") - F.col("__c")))

    aggs = [F.max("__n").alias("__n")]
    for p, name in probs:
        h = F.lit(p) * (F.col("__n") - 1)
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("__start") <= pos) & (pos < F.col("__end"))
            aggs.append(F.max(F.when(hit, F.col("__v"))).alias(f"__{name}_{side}"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    cols = []
    for p, name in probs:
        h = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        cols.append(stable(lo + (hi - lo) * (h - F.floor(h))).alias(name))
    out = picked.select(*groups, *cols)
    return out.drop(_ALL) if whole else out


def summary_statistics(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample std, min, q25, q50, q75 and max of the non-NULL values per group.

    NaN counts as NULL.  A group whose values are all NULL keeps a row with a
    count of 0 and NULL statistics; with no groups there is always one row,
    even for an empty input (a global aggregate, joined to the at most one
    quartile row).
    """
    groups = list(groups)
    v = nan_to_null(F.col(value))
    stats = [
        F.count(v).alias("value_count"),
        stable(F.avg(v)).alias("mean"),
        stable(F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    quartiles = exact_quantiles(df, groups, value)
    if groups:
        out = df.groupBy(*groups).agg(*stats).join(quartiles, groups, "left")
    else:
        out = df.agg(*stats).join(quartiles, F.lit(True), "left")
    return out.select(*groups, "value_count", "mean", "std", "min", "q25", "q50", "q75", "max")
