"""Clean a corpus and pack it for training, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns of
``docs``; the last returns the packed sequences.  ``run`` applies them to the documents of
a folder and writes the result of every stage to the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervallake.llm import decontamination, near_duplicates, packing, secrets, toxicity
from intervallake.llm.queries import toxicity_model
from intervallake.session import stage_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that those of the operators clash with none."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*rest) if rest else F.lit(0)).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*(c if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(_packed(docs), toxicity_model(docs, labels))
    return _unpacked(scored.where("toxicity < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Ids may be missing, which counts as largest, or repeat.  Rows are told apart by all their
    columns; of rows that are equal in all of them, one stays.
    """
    packed = _packed(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*packed.columns).alias("hash"))
    marked = packed.withColumn("row_key", row)
    groups = near_duplicates.near_duplicates(marked, id_col="row_key")
    path = stage_dir(spark, "first-of-groups")
    groups.where("row_key = component_id").groupBy("row_key").agg(F.count("*").alias("copies")).write.parquet(path)
    first = marked.join(spark.read.parquet(path), "row_key")
    repeated = first.where("copies > 1").dropDuplicates(["row_key"])
    return _unpacked(first.where("copies = 1").union(repeated), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, also with a few edits."""
    found = decontamination.with_leaks(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    found = secrets.with_secrets(_packed(docs), secrets.train(secrets.labelled_strings(docs)))
    text = secrets.masked(F.col("text"), F.concat(*secrets.KINDS))
    masked = _unpacked(found.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each rereads what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = stage_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
