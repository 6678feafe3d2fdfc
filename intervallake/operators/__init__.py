"""DataFrame operators shared by the jobs and views."""

from intervallake.operators.dedupe import keep_first
from intervallake.operators.merge import first_of_new_keys, new_keys_only, null_safe_join_condition, union_by_name
from intervallake.operators.ordering import global_position, small_position
from intervallake.operators.reshape import cast_columns, columns_matching, flatten
from intervallake.operators.rollup import STAT_DIGITS, measure_rollup, stable
from intervallake.operators.sequence import number_after
from intervallake.operators.stats import exact_quantiles, summary_statistics

__all__ = [
    "keep_first", "first_of_new_keys", "new_keys_only", "null_safe_join_condition", "union_by_name",
    "global_position", "small_position", "cast_columns", "columns_matching", "flatten", "STAT_DIGITS", "measure_rollup", "stable",
    "number_after", "exact_quantiles", "summary_statistics",
]
