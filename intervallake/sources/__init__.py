"""Table scans, landed responses, range requests and fetching."""

from intervallake.sources.tables import (
    BronzeTable, read_if_present, read_table, scan_or_empty, source_table, table_path,
)

__all__ = ["BronzeTable", "read_if_present", "read_table", "scan_or_empty", "source_table",
           "table_path"]
