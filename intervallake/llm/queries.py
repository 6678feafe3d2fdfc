"""The operators over the whole tables of a folder, each as a function of (spark, folder).

Tokenizer files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination, exact_copies, language_model, near_duplicates, packing, periodic_runs,
    prefix_tree, repeated_text, secrets, token_counts, toxicity, vector_links,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.token_counts(_table(spark, folder, "documents"),
                                     _tokenizer("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  _tokenizer("byte_bpe_50k.json"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on labelled documents outside the fold that is held out."""
    return toxicity.fit_on(docs, labels.where(toxicity.fold("doc_id") != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring it."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"),
                                      toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (toxicity.fold("doc_id") == 0).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark passage that a document holds, exactly or with a few edits."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice."""
    cut = repeated_text.without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the places of all that is found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.concat(base, "random")).alias("spans"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are nearly parallel."""
    return vector_links.linked_vectors(_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of four fifths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = toxicity.fold("doc_id") == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.text_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each to keep."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def looped_stretches(docs: DataFrame) -> DataFrame:
    """Per document: its longest periodic run, and digests of all runs and of the text without repeats."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"))
    # Of the longest runs the first, then the one with the shortest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(
        r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.back")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.short")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def listed_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of all ids that end at each node, joined by commas; lists are read one after the other."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ended").to_pylist()):
                if at != node:
                    done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield found(done)
        yield found([(node, state.hexdigest())])

    def found(rows: list[tuple[bytes | None, str]]) -> pa.RecordBatch:
        rows = [r for r in rows if r[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())],
                                          names=["node", "digest"])

    return (ends.repartition("node").sortWithinPartitions("node", "first").select("node", "ended")
            .mapInArrow(digest, "node binary, digest string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every sequence of turns that conversations begin with, and what storing it once would save."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    return nodes.join(listed_digests(ends), "node", "left").select(
        F.col("least").alias("conv_id"), "depth", F.col("parent_least").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
