"""Intensity estimated from the generation mix that some responses report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervallake.functions import clean_fuel_name, parse_number
from intervallake.operators import keep_first, stable
from intervallake.plans.common import entry_point
from intervallake.plans.factors import factor_snapshot_long
from intervallake.schemas import INTENSITY, S, struct
from intervallake.sources import source_table
from intervallake.sources.responses import parse_envelope, succeeded

MIX_ELEMENT = struct(("fuel", S), ("perc", S))


def factor_periods(factors: DataFrame) -> DataFrame:
    """(fuel, factor, valid_from, valid_to) of the known values in a long table of snapshots."""
    known = factors.where(F.col("gco2_value").isNotNull())
    last = keep_first(known, ["fuel", "fetched_at"], ["snapshot_id", "position"], last=True)
    following = F.lead("fetched_at").over(Window.partitionBy("fuel").orderBy("fetched_at"))
    return last.select("fuel", F.col("gco2_value").alias("factor"), F.col("fetched_at").alias("valid_from"),
                       following.alias("valid_to"))


def estimated_intensity(responses: DataFrame, periods: DataFrame) -> DataFrame:
    """Per response with a mix: the share that has factors, its weighted mean, and what was reported.

    Bodies are read once and only their numbers are shuffled.
    """
    values = F.transform("env.data", lambda r: F.from_json(r["intensity"], INTENSITY))
    values = F.filter(F.transform(values, lambda i: F.coalesce(
        parse_number(i["actual"]), parse_number(i["forecast"]))), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    mix = F.get_json_object("body", "$.region.generationmix")
    reported = (parse_envelope(responses).where(succeeded() & mix.startswith("["))
                .select("response_id", "series_id", "region_id", "requested_at",
                        F.from_json(mix, T.ArrayType(S)).alias("mix"),
                        F.when(F.size(values) > 0, total / F.size(values)).alias("reported"))
                .dropDuplicates(["response_id"]))
    shares = reported.withColumn("element", F.explode_outer("mix")).withColumn(
        "element", F.from_json("element", MIX_ELEMENT)).select(
        "response_id", "series_id", "region_id", "requested_at", "reported",
        clean_fuel_name("element.fuel").alias("used"), parse_number("element.perc").alias("perc"))
    in_force = ((F.col("used") == F.col("fuel")) & (F.col("valid_from") <= F.col("requested_at"))
                & (F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to"))))
    covered = F.sum(F.when(F.col("factor").isNotNull(), F.col("perc")))
    return (shares.join(periods, in_force, "left").groupBy("response_id").agg(
        *[F.first(c).alias(c) for c in ("series_id", "region_id", "requested_at", "reported")],
        F.coalesce(stable(covered), F.lit(0.0)).alias("covered_perc"),
        F.sum(F.col("perc") * F.col("factor")).alias("weighted"))
        .select("response_id", "series_id", "region_id", "requested_at", "covered_perc",
                F.when(F.col("covered_perc") != 0, stable(F.col("weighted") / F.col("covered_perc")))
                .alias("estimated_intensity"), stable(F.col("reported")).alias("reported_intensity")))


@entry_point
def mix_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intensity by each reported mix and the factors then in force, next to the reported one."""
    return estimated_intensity(source_table(spark, source_dir, "api_responses"),
                               factor_periods(factor_snapshot_long(spark, source_dir)))
