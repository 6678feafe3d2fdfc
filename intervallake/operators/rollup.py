"""Mean, peak and count of a measure per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on the order in which partitions are combined, so
# means and deviations are rounded to this many decimals: results then do not
# change with the cluster layout.
STAT_DIGITS = 9


def stable(c: Column) -> Column:
    return F.round(c, STAT_DIGITS)


def measure_rollup(
    df: DataFrame,
    groups: Sequence[str],
    value: str = "intensity_value",
    mean: str = "intensity_mean",
    peak: str | None = "intensity_max",
    count: str = "interval_count",
) -> DataFrame:
    """One row per group: mean and max of the non-NULL values, and how many there are.

    The count is of values, not rows, so a group whose values are all NULL has
    NULL mean and max and a count of 0.  Partial aggregation runs before the
    shuffle, so hot groups are combined on the map side.
    """
    v = F.col(value)
    aggs = [stable(F.avg(v)).alias(mean)]
    if peak:
        aggs.append(F.max(v).alias(peak))
    aggs.append(F.count(v).alias(count))
    return df.groupBy(*groups).agg(*aggs)
