"""Emissions of electricity use, from the carbon intensity of the half-hours in which it was used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervallake.operators.gaps import STEP_MINUTES

STEP_US = STEP_MINUTES * 60 * 1_000_000


def energy_by_half_hour(sessions: DataFrame, user: str = "user_id") -> DataFrame:
    """Energy used per user and half-hour, each session's spread evenly over the time it lasts.

    ``sessions`` has the user, ``started_at``, ``ended_at`` and ``energy_kwh``; repeated rows
    count each time, and a NULL user is one user.  A session that does not end after its start
    uses all its energy in the half-hour of its start; one without a bound is left out.  The
    parts are summed before they are sent on, so a busy user costs one row per half-hour.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    spans = sessions.where("started_at is not null and ended_at is not null").select(
        user, "energy_kwh", start.alias("start"), F.greatest(end, start + 1).alias("end"))
    slots = F.sequence(F.floor(F.col("start") / STEP_US), F.floor((F.col("end") - 1) / STEP_US))
    parts = spans.select("*", F.explode(slots).alias("slot"))
    inside = F.least("end", (F.col("slot") + 1) * STEP_US) - F.greatest("start", F.col("slot") * STEP_US)
    share = F.col("energy_kwh") * (inside / (F.col("end") - F.col("start")))
    return parts.groupBy(user, F.timestamp_micros(F.col("slot") * STEP_US).alias("from_ts")).agg(
        F.sum(share).alias("energy_kwh"))


def daily_footprint(sessions: DataFrame, detail: DataFrame, user: str = "user_id") -> DataFrame:
    """Per user and UTC day: energy used, the part with a known intensity, and its emissions.

    The intensity of a half-hour (gCO2 per kWh) is the mean value of all silver readings in
    ``detail`` that start with it.  Energy of half-hours without a value is counted in
    ``energy_kwh`` only; a day without any known intensity has NULL emissions.
    """
    intensity = detail.where("intensity_value is not null").groupBy("from_ts").agg(
        F.avg("intensity_value").alias("intensity"))
    used = energy_by_half_hour(sessions, user).join(intensity, "from_ts", "left")
    covered = F.when(F.col("intensity").isNotNull(), F.col("energy_kwh")).otherwise(0.0)
    return used.groupBy(user, F.to_date("from_ts").alias("date")).agg(
        F.sum("energy_kwh").alias("energy_kwh"), F.sum(covered).alias("covered_kwh"),
        (F.sum(F.col("energy_kwh") * F.col("intensity")) / 1000).alias("emissions_kg"))
