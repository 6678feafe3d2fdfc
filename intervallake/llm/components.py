"""Connected components of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the undirected ``links`` (a, b).

    ``component`` is the smallest node that is reachable.  Each round ties the larger
    neighbours of every node, then its smaller ones, to the smallest neighbour, until the
    links form stars.  A node's smallest neighbour is a plain aggregate, so hot nodes are
    combined before the shuffle.  Every round is written to the checkpoint folder.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = _written(stars.where("a <> b").distinct())
    before = None
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = _written(small.select("a", F.col("m").alias("b"))
                         .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                         .where("a <> b").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _written(df: DataFrame) -> DataFrame:
    path = stage_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
