"""Writers for stored tables."""

from intervallake.sinks.writers import (
    append, materialize, overwrite, rebalanced, replace_partitions, write_counted,
)

__all__ = ["append", "materialize", "overwrite", "rebalanced", "replace_partitions",
           "write_counted"]
