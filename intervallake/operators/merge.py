"""Insert-if-absent merging and schema-widening unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervallake.operators.dedupe import keep_first


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                             right_prefix: str = "") -> list[Column]:
    """Equi-join condition on ``keys`` in which NULL equals NULL."""
    return [left[k].eqNullSafe(right[right_prefix + k]) for k in keys]


def new_keys_only(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key (NULL equal to NULL) is not in ``stored``.

    Stored rows always win: a later copy of a stored key is dropped, never
    merged.  A plain ``=`` anti-join would let NULL keys in again.
    """
    prefix = "__stored_"
    stored_keys = stored.select(*[stored[k].alias(prefix + k) for k in keys])
    return batch.join(stored_keys, null_safe_join_condition(batch, stored_keys, keys, prefix),
                      "left_anti")


def first_of_new_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row by ``order`` of each key (NULL equal to NULL) that is not in ``stored``.

    The same as :func:`keep_first` on the rows of :func:`new_keys_only`, in one shuffle:
    stored keys are put before the batch's rows, and keys that start with one are left out.
    Rows are dealt by ranges of the first two keys, so that neighbours stay together and
    the shuffled rows compress well.
    """
    both = batch.withColumn("__new", F.lit(True)).unionByName(
        stored.select(*keys, F.lit(False).alias("__new")), allowMissingColumns=True).repartitionByRange(*keys[:2])
    return keep_first(both, keys, ["__new", *(c for c in order if c not in keys)]).where("__new").drop("__new")


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows then new rows; a column missing on one side is NULL there."""
    return old.unionByName(new, allowMissingColumns=True)
