"""The load step: which rows are new, and in how many shuffles that is found out."""

from __future__ import annotations

from pyspark.sql import functions as F

from intervallake.operators import first_of_new_keys, keep_first, new_keys_only, number_after
from intervallake.plans.loads import refresh_months
from intervallake.plans.silver import detail_by_month, read_detail, refine_detail
from intervallake.schemas import BRONZE_READINGS
from intervallake.sources import BronzeTable

KEYS = ["series", "start"]


def test_first_of_new_keys_takes_one_shuffle(spark):
    batch = spark.createDataFrame(
        [(1, 10, 3, "c"), (1, 10, 2, "b"), (1, None, 5, "n"), (1, None, 4, "m"), (2, 10, 1, "a"), (2, None, 1, "z")],
        "series long, start long, at long, value string")
    stored = spark.createDataFrame([(2, 10), (2, None), (3, 10)], "series long, start long")
    new = first_of_new_keys(batch, stored, KEYS, ["at"])
    assert sorted(r.value for r in new.collect()) == ["b", "m"]
    assert new.exceptAll(keep_first(new_keys_only(batch, stored, KEYS), KEYS, ["at"])).isEmpty()
    assert new._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange ") == 1


def test_numbers_go_on_across_tasks(spark):
    """A series that is spread over several tasks is numbered without a gap, after its stored rows."""
    rows = spark.range(2000).selectExpr("id % 2 as series", "id div 500 as fetch", "-id as place")
    base = spark.createDataFrame([(1, 41)], "series long, max_seq long")
    got = number_after(rows, base, "series", ["fetch"], ["place"]).collect()
    for series, first in ((0, 0), (1, 42)):
        ordered = sorted((r for r in got if r.series == series), key=lambda r: (r.fetch, r.place))
        assert [r.seq for r in ordered] == list(range(first, first + 1000))


def test_silver_is_refreshed_in_one_shuffle(spark, tmp_path):
    """Copies of a key, ties and missing starts are refined as ever, and no row moves twice."""
    start = F.when(F.col("id") % 50 > 0, F.timestamp_seconds(1704067200 + F.col("id") % 300 * 86400))
    rows = spark.range(900).select(
        (F.col("id") % 3).alias("series_id"), F.lit(1).alias("region_id"), start.alias("from_ts"), start.alias("to_ts"),
        F.col("id").cast("double").alias("intensity_actual"), F.lit(None).alias("intensity_forecast"),
        (F.col("id") % 7).alias("seq"), F.timestamp_seconds(F.lit(0)).alias("ingestion_ts"), F.to_date(start).alias("date_part"))
    rows.select(*(F.col(f.name).cast(f.dataType) for f in BRONZE_READINGS)).write.parquet(f"{tmp_path}/stored")
    bronze = BronzeTable(f"{tmp_path}/bronze", [f"{tmp_path}/stored"])
    wanted = refine_detail(bronze.read(spark))
    plan = detail_by_month(bronze.read(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange ") == 1

    months = [(2024, m) for m in range(1, 7)] + [(None, None)]
    refresh_months(spark, bronze, f"{tmp_path}/silver", months)
    got = read_detail(spark, f"{tmp_path}/silver/intensity")
    wanted = wanted.where("month <= 6 or month is null")
    assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
