"""Spark-native bronze/silver pipeline for half-hourly interval readings.

The package loads JSON range responses and flat landed records into a typed
bronze table without duplicating keys, refines bronze into silver detail and
daily tables, and serves the rollups, distributions, rankings and statistics
built on top of them.  Everything is expressed with the DataFrame and
Structured Streaming APIs so that Catalyst plans the work.

Layout:
  functions  column expressions: lenient parsing, bands, calendar parts, names
  operators  DataFrame operators: keep-first dedupe, insert-if-absent, rollups,
             exact quantiles, grid gaps, envelope unwrapping, wide-to-long
  sources    declared table scans, landed responses, range requests, fetching
  sinks      partitioned, snapshot and partition-replacing writers
  plans      the named jobs and views
  streaming  checkpointed ingest and the state it keeps current
  jobs       extract, refine and view entry points
"""

from intervallake.session import configure, work_dir

__all__ = ["configure", "work_dir"]
