"""Keep the first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    nulls_last: Sequence[str] = (),
    count_as: str | None = None,
    last: bool = False,
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, NULL equal to NULL: the whole row that comes first by ``order``.

    ``dropDuplicates`` does not say which row survives, so the choice is made
    explicit.  Exact ties in ``order`` are broken by ``ties``, by default all
    other columns; naming a few lets a scan leave out columns nobody reads.
    ``last`` keeps the row that comes last instead.

    The row number's limit of one is applied before the shuffle too, so a hot
    key is reduced on the map side and never reaches one task whole.  With
    ``count_as``, which adds the number of rows that shared the key, the same
    is done by an aggregate over the whole row.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not count_as:
        direction = F.desc_nulls_last if last else F.asc_nulls_first
        by = []
        for c in [*order, *(rest if ties is None else ties)]:
            if c in nulls_last:
                by.append(F.col(c).isNull().desc() if last else F.col(c).isNull().asc())
            by.append(direction(c))
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*by))
        return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
    fields = []
    for c in order:
        if c in nulls_last:
            fields.append(F.col(c).isNull().alias(f"__null_{c}"))
        fields.append(F.col(c))
    fields += [F.col(c) for c in rest]
    pick = F.max if last else F.min
    out = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("__first"), F.count(F.lit(1)).alias(count_as))
    return out.select(*[F.col(c) if c in keys else F.col(f"__first.{c}").alias(c) for c in df.columns], count_as)
