"""Properties of loads, refines, replays and streams over the shared test tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from intervallake.plans import loads, silver, views
from intervallake.plans.landed import accepted_landed
from intervallake.sources import source_table, table_path
from intervallake.sources.cursors import series_cursors

from .compare import normalized
from .conftest import data_dir

UTC = timezone.utc
VALUES = ["series_id", "region_id", "from_ts", "to_ts", "intensity_actual", "intensity_forecast"]


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def _rows(df, cols=None):
    return normalized([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


def test_bulk_load_replay_appends_nothing(spark, src, tmp_path):
    root = str(tmp_path)
    first = loads.bulk_load(spark, src, lake_root=root)
    n = first.count()
    assert n > 0
    bronze = loads.bronze_over(spark, src, root)
    again = loads.load_landed(spark, source_table(spark, src, "interval_readings"), bronze,
                              f"{root}/quarantine")
    assert again.count() == 0
    assert bronze.read(spark).count() == source_table(spark, src, "stored_readings").count() + n
    stored_max = source_table(spark, src, "stored_readings").groupBy("series_id").agg(
        F.max("seq").alias("m"))
    behind = first.join(stored_max, "series_id").where(F.col("seq") <= F.col("m")).count()
    assert behind == 0


def test_loaded_keys_are_unique_and_new(spark, src, tmp_path):
    appended = loads.bulk_load(spark, src, lake_root=str(tmp_path))
    keys = ["series_id", "from_ts", "to_ts"]
    assert appended.groupBy(*keys).count().where("count > 1").count() == 0
    stored = source_table(spark, src, "stored_readings")
    cond = [appended[k].eqNullSafe(stored[k]) for k in keys]
    assert appended.join(stored, cond, "left_semi").count() == 0


def test_refresh_equals_full_refine(spark, src, tmp_path):
    root = str(tmp_path)
    refreshed = loads.incremental_refresh(spark, src, lake_root=root)
    merged = loads.bronze_over(spark, src, root).read(spark)
    full = silver.series_daily(silver.refine_detail(merged))
    months = [tuple(r) for r in refreshed.select("year", "month").distinct().collect()]
    expected = full.where(loads.partition_filter(months))
    assert _rows(refreshed) == _rows(expected)
    untouched = full.where(~loads.partition_filter(months))
    written = silver.read_daily(spark, f"{root}/silver/intensity_daily").where(
        ~loads.partition_filter(months))
    assert _rows(written) == _rows(untouched)


def test_results_do_not_depend_on_partitioning(spark, src):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(views.series_daily_rollup(spark, src))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(views.series_daily_rollup(spark, src))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_counts_add_up(spark, src):
    detail = silver.detail_of(spark, src).count()
    levels = views.level_distribution(spark, src).agg(F.sum("count")).first()[0]
    assert levels == detail
    by_region = views.level_distribution_by_region(spark, src).agg(F.sum("count")).first()[0]
    assert by_region == detail
    counted = views.series_daily_rollup(spark, src).agg(F.sum("interval_count")).first()[0]
    assert counted == views.summary_stats(spark, src).first().value_count


def test_missing_table_has_no_marks(spark, tmp_path):
    assert views.high_water_marks(spark, str(tmp_path)).count() == 0


def test_accepted_rows_have_readable_bounds(spark, src):
    landed = source_table(spark, src, "interval_readings")
    accepted = accepted_landed(landed).count()
    rejected = views.source_table(spark, src, "interval_readings").count() - accepted
    from intervallake.plans.landed import invalid_readings
    assert rejected == invalid_readings(spark, src).count()


def test_table_path_layout():
    assert table_path("/data/x/", "regions") == "/data/x/regions.parquet"


def test_series_cursor_equals_a_direct_aggregate(spark, src, tmp_path):
    bronze = loads.bronze_over(spark, src, str(tmp_path))
    loads.load_landed(spark, source_table(spark, src, "interval_readings"), bronze,
                      str(tmp_path / "quarantine"))
    direct = bronze.read(spark).groupBy("series_id").agg(
        F.max("from_ts").alias("mark"), F.max("seq").alias("max_seq"))
    assert _rows(series_cursors(spark, bronze)) == _rows(direct)
    assert _rows(series_cursors(spark, bronze)) == _rows(direct)
