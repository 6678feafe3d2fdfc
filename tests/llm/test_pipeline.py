"""All stages of the corpus pipeline over small tables made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["copies", "row_key", "hex", "toxicity", "leaks", "rest", "hash"]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def written(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def text(seed, words=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    passage = text("passage", 60)
    texts = {i: text(i) for i in range(300)}
    texts |= {i: f"{texts[i]} vileword awfulword" for i in range(200, 300)}  # invented words that mark toxic texts
    texts |= {300: texts[0], 301: f"{text(301)} {passage} {text(302)}", 302: f"{text(303)} password = hunter2hunter2 end",
              303: None, 304: ""}
    rows = [(i, t, len(t or ""), *(f"{c} {i}" for c in CLASHING)) for i, t in texts.items()]
    return written(spark, tmp_path, rows, [(i, 1, int(i >= 200)) for i in range(300)], [(1, passage)])


def test_every_stage_returns_its_own_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        kept[name] = {r.doc_id: r for r in out.collect()}
        for i, row in kept[name].items():
            assert [row[c] for c in CLASHING] == [f"{c} {i}" for c in CLASHING]
            assert row.n_chars == len(row.text or "")
    assert len([i for i in kept["toxicity"] if i >= 200 and i < 300]) < 10
    assert len([i for i in kept["toxicity"] if i < 200]) > 190
    assert 300 not in kept["near duplicates"] and 0 in kept["near duplicates"]
    assert set(range(305)) - set(kept["benchmark leaks"]) == {301}
    assert set(kept["secrets"]) == set(range(305))
    assert "hunter2" not in kept["secrets"][302].text and kept["secrets"][1].text == text(1)


def test_the_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1, 2, 302} <= ids and not ids & {300, 301}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [], [])).count() == 0
