"""Declared-schema scans of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from intervallake.schemas import BRONZE_READINGS, TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row and column of a Parquet table, typed by ``schema``.

    Columns missing from older files read as NULL; extra file columns are not read.
    """
    return spark.read.schema(schema).parquet(path)


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_table`, but a path that does not exist reads as an empty table.

    Only a missing path is forgiven: any other error (permissions, corrupt
    files) is raised, so a broken table is never mistaken for a first load.
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` with its own schema, or None if there are no files of it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables, read from ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name), TABLES[name])


@dataclass
class BronzeTable:
    """The bronze readings table: read-only history plus the folder loads append to.

    ``history`` holds earlier stored readings that a job may read but never
    rewrite (for example a snapshot shared by many jobs); ``appended`` is the
    folder, partitioned by ``date_part``, that loads add to.  Reading the table
    reads both, so history is never copied to extend it.
    """

    appended: str
    history: Sequence[str] = ()
    schema: T.StructType = field(default_factory=lambda: BRONZE_READINGS)

    @property
    def cursors(self) -> str:
        """Folder of the load cursors, beside the appended rows."""
        return f"{self.appended.rstrip('/')}_cursors"

    def read(self, spark: SparkSession, where: Column | None = None,
             appended_where: Column | None = None) -> DataFrame:
        """The whole table, optionally filtered.

        ``appended_where`` is added for the appended folder only, which this
        library writes with ``date_part`` equal to the UTC date of
        ``from_ts``; it can therefore prune partitions there, while history
        written elsewhere is filtered by ``where`` alone.
        """
        parts = [read_table(spark, p, self.schema) for p in self.history]
        if where is not None:
            parts = [p.where(where) for p in parts]
        appended = self.read_appended(spark)
        if where is not None:
            appended = appended.where(where)
        if appended_where is not None:
            appended = appended.where(appended_where)
        parts.append(appended)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*self.schema.fieldNames())

    def read_appended(self, spark: SparkSession) -> DataFrame:
        return scan_or_empty(spark, self.appended, self.schema).select(*self.schema.fieldNames())

    def widened(self, extra: T.StructType) -> "BronzeTable":
        """The same table read with extra nullable columns (NULL in files that lack them)."""
        fields = list(self.schema.fields) + [f for f in extra.fields
                                             if f.name not in self.schema.fieldNames()]
        return BronzeTable(self.appended, self.history, T.StructType(fields))

