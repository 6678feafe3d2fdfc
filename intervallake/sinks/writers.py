"""Partitioned append, overwrite and partition-replacing writes of Parquet tables.

Parquet has no transaction log, so a table has one writer at a time.  Loads
append (never overwrite their own input), and a refine can always be rebuilt
from bronze.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from intervallake.sources.tables import read_if_present

log = logging.getLogger("intervallake")

#: Readings take less room so than with Spark's default.
CODEC = "zstd"


def write_counted(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = (),
                  options: dict | None = None, what: str = "rows") -> int:
    """Write ``df`` and return how many rows were written, counted during the write."""
    obs = Observation(f"write-{what}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", CODEC)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("%s: wrote %d %s to %s", mode, rows, what, path)
    return rows


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows by the partition columns into output tasks of a reasonable size.

    The ``rebalance`` hint lets adaptive execution split large partitions and
    merge small ones, so a partitioned write produces few files per partition
    value instead of one per task and value, without sending a whole day to
    one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), what: str = "rows") -> int:
    """Append ``df``; an empty input writes nothing at all and returns 0."""
    if df.isEmpty():
        log.info("append: nothing to write to %s", path)
        return 0
    return write_counted(rebalanced(df, partition_by), path, "append", partition_by, what=what)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), what: str = "rows",
              skip_empty: bool = True, dealt: bool = False) -> int:
    """Replace the whole table.  With ``skip_empty`` an empty input leaves it untouched.

    The input is looked at before the write only if there is a table to protect.  ``dealt`` rows
    are in few tasks per partition already and are not shuffled again.
    """
    if skip_empty and read_if_present(df.sparkSession, path) is not None and df.isEmpty():
        log.info("overwrite: empty input, %s left as it is", path)
        return 0
    return write_counted(df if dealt else rebalanced(df, partition_by), path, "overwrite", partition_by, what=what)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       what: str = "rows", dealt: bool = False) -> int:
    """Replace only the partitions that ``df`` has rows for; other files stay untouched.

    For ``dealt`` rows see :func:`overwrite`.
    """
    return write_counted(df if dealt else rebalanced(df, partition_by), path, "overwrite", partition_by,
                         options={"partitionOverwriteMode": "dynamic"}, what=what)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back: a cut in the lineage.

    Later actions read the written files instead of recomputing the plan, so
    the result stays what it was even if its inputs change (a load reading the
    table it appends to), and a lost executor recomputes nothing upstream.
    The folder should lie under the shared checkpoint root.
    """
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
