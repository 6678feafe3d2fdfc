"""Command line: python -m intervallake.jobs {extract,refine,views,backfill,compact} --lake PATH ...

The clock is read here and passed down.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from intervallake.jobs import (
    run_backfill, run_compact, run_extract, run_refine, run_service_extract, run_views,
)
from intervallake.sources.fetch import HttpTransport


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m intervallake.jobs")
    parser.add_argument("stage", choices=["extract", "refine", "views", "backfill", "compact"])
    parser.add_argument("--lake", required=True, help="lake root folder")
    parser.add_argument("--service", help="base address of the service to extract from, instead of landed files, or to backfill from")
    parser.add_argument("--series", action="append", type=int, default=[],
                        help="series to fetch although bronze has none of it yet (repeatable)")
    parser.add_argument("--responses", help="landed range responses (Parquet), for extract")
    parser.add_argument("--snapshots", help="landed factor snapshots (Parquet), for extract")
    parser.add_argument("--history", action="append", default=[],
                        help="earlier bronze readings to read with the lake's own (repeatable)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"intervallake-{args.stage}").getOrCreate()
    now = datetime.now(timezone.utc)
    if args.stage == "extract":
        if args.service:
            outcomes = run_service_extract(spark, args.lake, HttpTransport(args.service), now,
                                           args.history, args.series)
            outcomes.groupBy("succeeded").agg(F.count("*").alias("requests"), F.sum("calls").alias("calls"),
                                              F.sum("records").alias("records"), F.sum("appended").alias("appended")).show()
            outcomes.where("not succeeded").show(truncate=False)
        else:
            print(run_extract(spark, args.lake, args.responses, args.snapshots, now, args.history))
    elif args.stage == "refine":
        print(run_refine(spark, args.lake, now, args.history))
    elif args.stage == "backfill":
        if not args.service:
            parser.error("backfill needs --service")
        run_backfill(spark, args.lake, HttpTransport(args.service), now, args.history).show(50, truncate=False)
    elif args.stage == "compact":
        run_compact(spark, args.lake, now, args.history).show(truncate=False)
    else:
        for name, df in run_views(spark, args.lake, now).items():
            print(f"== {name}")
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
