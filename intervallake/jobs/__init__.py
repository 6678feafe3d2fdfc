"""The three pipeline stages as jobs over one lake folder: extract, refine, views.

Layout below the lake root:

  bronze/intensity   typed readings, partitioned by date_part (append only)
  bronze/factors     the latest wide factor snapshot (replaced on each load)
  silver/intensity   silver detail, partitioned by year and month
  silver/intensity_daily   per-series daily rollup, partitioned by year and month
  silver/factors     silver factors
  landing/...        raw answers of the service, with their fetch time
  bronze/intensity_compacted/...   the same readings after a compaction
  backfills          what became of each gap that was requested again
  requests           what became of each request of an extract
  quarantine/...     landed input that a load did not take, with the reason
"""

__all__ = [
           ]
