"""Strict loads, landing of all fields and monthly summaries against plain Python."""

from __future__ import annotations

from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from intervallake.plans import fields, loads, strict, summaries
from intervallake.plans.landed import typed_with_checks
from intervallake.plans.silver import detail_of
from intervallake.sources import source_table

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fetches_load_whole_or_not_at_all(spark, folder, tmp_path):
    src = data_dir(folder)
    got = {r.batch_id: tuple(r)[1:] for r in strict.strict_load(spark, src, lake_root=str(tmp_path)).collect()}
    stored = {(r.series_id, r.from_ts, r.to_ts) for r in source_table(spark, src, "stored_readings").collect()}
    fetches = defaultdict(list)
    for r in typed_with_checks(source_table(spark, src, "interval_readings")).collect():
        fetches[r.batch_id].append(r)
    for batch in sorted(fetches, key=lambda b: (min(r.ingestion_ts for r in fetches[b]), b)):
        rows = fetches[batch]
        bad = sum(r.bad_from or r.bad_to for r in rows)
        new = set() if bad else {(r.series_id, r.from_ts, r.to_ts) for r in rows} - stored
        assert got.pop(batch) == (len(rows), bad, not bad, len(new))
        stored |= new
    assert not got


def test_a_broken_fetch_alone_fails_with_its_value(spark, tmp_path):
    landed = source_table(spark, data_dir("sf0.001"), "interval_readings")
    bronze = loads.bronze_over(spark, data_dir("sf0.001"), str(tmp_path))
    broken = landed.where("interval_from = 'junk'").select("batch_id").limit(1)
    with pytest.raises(Exception, match="unreadable interval_(from|to): "):
        strict.load_fetch(spark, landed.join(broken, "batch_id", "left_semi"), bronze)
    assert bronze.read_appended(spark).count() == 0
    good = typed_with_checks(landed).groupBy("batch_id").agg(F.max(F.col("bad_from") | F.col("bad_to")).alias("bad")).where(
        "not bad").orderBy(F.desc("batch_id")).limit(1)
    assert strict.load_fetch(spark, landed.join(good, "batch_id", "left_semi"), bronze).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_quartiles_of_three_months(spark, folder, tmp_path):
    values = defaultdict(list)
    for r in detail_of(spark, data_dir(folder)).where("from_ts is not null and intensity_value is not null").collect():
        values[r.region_id, 12 * r.from_ts.year + r.from_ts.month - 1].append(r.intensity_value)
    got = summaries.trailing_quartiles(spark, data_dir(folder), silver_root=str(tmp_path)).collect()
    assert len(got) == len(values)
    for r in got:
        month = 12 * r.month.year + r.month.month - 1
        covered = sorted(v for back in range(3) for v in values.get((r.region_id, month - back), []))
        assert (r.value_count, r.min, r.max) == (len(covered), covered[0], covered[-1])
        for value, rank in zip((r.q25, r.q50, r.q75), (0.25, 0.5, 0.75)):
            least, most = covered.index(value) + 1, len(covered) - covered[::-1].index(value)
            wanted = ceil(rank * len(covered))
            assert max(least - wanted, wanted - most, 0) <= 0.01 * len(covered)


def test_small_months_have_exact_quartiles(spark):
    rows = [(n, f"2024-01-{1 + i:02}", float(i)) for n in range(1, 30) for i in range(n)]
    detail = spark.createDataFrame(rows, "region_id long, day string, intensity_value double").withColumn(
        "from_ts", F.col("day").cast("timestamp"))
    for r in summaries.merged(summaries.monthly_summaries(detail), "region_id").collect():
        assert [r.q25, r.q50, r.q75] == [ceil(p * r.region_id) - 1 for p in (0.25, 0.5, 0.75)]


def test_undeclared_fields_become_columns(spark, tmp_path):
    records = ['{"from": "2024-01-01T00:00Z", "intensity": {"actual": 1.50, "note": "high"}, "new one": {"deep": {"x": 0.10}}}',
               '{"from": "junk", "intensity": null, "list": [1, {"a": 2}], "new one": null}', "{}",
               '{"from": null, "intensity": {"actual": "7"}}']
    df = spark.createDataFrame([(r, i) for i, r in enumerate(records)], "record string, at int").withColumn(
        "requested_at", F.timestamp_seconds("at"))
    report = {r.column_name: (r.column_type, r.present, r.filled, r.first_seen.second)
              for r in fields.land_all_fields(df, str(tmp_path / "all")).collect()}
    assert report == {"from": ("timestamp", 3, 1, 0), "intensity_actual": ("number", 2, 2, 0),
                      "intensity_note": ("number", 1, 0, 0), "new one_deep_x": ("text", 1, 1, 0), "list": ("text", 1, 1, 1)}
    rows = spark.read.parquet(str(tmp_path / "all"))
    assert rows.count() == 4
    assert {r[0] for r in rows.select("`new one_deep_x`").collect()} == {"0.10", None}
    assert rows.where("list is not null").first()["list"].replace(" ", "") == '[1,{"a":2}]'


def test_records_are_parsed_twice_at_most(spark, tmp_path):
    """Once to find the fields, once to write them: the report needs no third time."""
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    df = spark.createDataFrame([('{"a": 1, "b`c": 2}',)] * 5, "record string").withColumn("requested_at", F.timestamp_seconds(F.lit(7)))
    report = fields.land_all_fields(df.mapInPandas(counted, df.schema), str(tmp_path / "all"))
    assert sorted((r.column_name, r.present, r.filled) for r in report.collect()) == [("a", 5, 5), ("b`c", 5, 5)]
    assert parsed.value == 10


def test_colliding_fields_fail(spark, tmp_path):
    df = spark.createDataFrame([('{"a": {"b": 1}, "a_b": 2}',)], "record string").withColumn("requested_at", F.lit(None).cast("timestamp"))
    with pytest.raises(ValueError, match="a_b"):
        fields.land_all_fields(df, str(tmp_path / "all"))
