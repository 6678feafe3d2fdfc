"""Remove long strings that occur more than once in a corpus, down to the byte.

Every window of ``length`` bytes is filed under its anchor: the substring of ``ANCHOR`` bytes
with the smallest hash in it, the leftmost of equals.  Equal windows have equal anchors at the
same place, so they meet under one key, and neighbouring windows mostly share theirs.  Such a
run of windows travels as a few numbers.

* A run whose whole content occurs again is settled by its hash.
* Where runs share an anchor but differ around it, their bytes are fetched.  Each run becomes
  a short sequence (bytes before, one symbol for the anchor, bytes after), and a suffix array
  over the sequences of many anchors shows which windows have an equal neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stage_dir
from .hashing import batched, by_shard, mix, shard_count, unpacked
from .suffix_order import suffix_array

ANCHOR = 140
#: Sequences that one suffix array takes, and runs under one anchor beyond which their
#: windows are counted instead: an anchor can be as common as a line of the corpus.
RUNS_AT_ONCE = 8_000

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, from hashes of half the size."""
    h, step = _BYTE[points], 1
    while step < size:
        # Two halves may overlap, which is how sizes between powers of two come about.
        by = min(step, size - step)
        h = (h[:-by] * _RADIX ^ (h[:-by] >> np.uint64(31))) + h[by:]
        step += by
    return mix(h)


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the index of its smallest one, the leftmost of equals."""
    at, step = np.arange(len(values), dtype=np.int32), 1
    least = values
    while step < width:
        by = min(step, width - step)
        right = least[by:] < least[:-by]
        at = np.where(right, at[by:], at[:-by])
        least = np.where(right, least[by:], least[:-by])
        step += by
    return at


def anchored_runs(points: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window, number of windows and anchor place of each run."""
    anchors = gram_hashes(points, ANCHOR)
    at = leftmost_least(anchors, length - ANCHOR + 1)
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[start[1:], len(at)] - 1
    whole = gram_hashes(points, length)
    place, windows = at[start] - start, last - start + 1
    content = mix(whole[start] * _RADIX ^ whole[last]) + windows.astype(np.uint64)
    return anchors[at[start]], content, start, windows, place


def settle(table: pa.Table) -> pa.Table:
    """Runs that occur again as a whole (no anchor), and those left open, with their anchor."""
    key, content, text, start, shape = (
        unpacked(table, c, t) for c, t in (("anchor", np.uint64), ("content", np.uint64),
                                           ("text_key", np.int64), ("start", np.int32), ("shape", np.uint16)))
    order = np.lexsort((start, text, content, key))
    key, content, text, start, shape = (x[order] for x in (key, content, text, start, shape))
    new_key = np.r_[True, key[1:] != key[:-1]][:len(key)]
    new = new_key | np.r_[True, content[1:] != content[:-1]][:len(key)]
    run = np.cumsum(new) - 1
    again = np.bincount(run)[run] > 1 if len(run) else new
    anchor = np.cumsum(new_key) - 1
    # An anchor is open if its runs differ; one run stands for all with the same content.
    open_ = new & (np.bincount(anchor, weights=new)[anchor] > 1) if len(run) else new
    rows = np.r_[np.flatnonzero(again), np.flatnonzero(open_)]
    is_open = np.arange(len(rows)) >= again.sum()
    return pa.table({
        "text_key": text[rows], "start": start[rows], "windows": (shape[rows] & 0xFF).astype(np.int32),
        "place": (shape[rows] >> 8).astype(np.int32),
        "anchor": pa.array(key[rows].view(np.int64), mask=~is_open)})


def repeated_windows(before: list[bytes], after: list[bytes], anchor: np.ndarray,
                     size: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, window) of all windows that another window equals.

    A run is its bytes before and after the anchor; windows take ``size`` symbols of the
    sequence, of which the anchor is one.
    """
    _, kinds = np.unique(anchor, return_inverse=True)
    symbols = np.concatenate([x for b, a, k in zip(before, after, kinds) for x in (
        np.frombuffer(b, np.uint8) + np.int64(1), [257 + k], np.frombuffer(a, np.uint8) + np.int64(1), [0])])
    lengths = np.array([len(b) + len(a) + 2 for b, a in zip(before, after)])
    run = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(symbols)) - (np.cumsum(lengths) - lengths)[run]
    order = suffix_array(symbols)
    # Only starts of whole windows count; other suffixes between two equal windows cannot occur.
    order = order[(place + size < lengths[run])[order]]
    one, other = order[:-1], order[1:]
    same = np.arange(len(one))
    for step in range(size):
        same = same[symbols[one[same] + step] == symbols[other[same] + step]]
    found = np.unique(np.r_[one[same], other[same]])
    return run[found], place[found]


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are judged as UTF-8 bytes and as they came in; strings never cross texts, and
    overlapping ones count.  Returns per row of ``docs`` the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (the remaining bytes, binary) and its
    ``kept_sha256``.  Null texts are empty.  Repeated rows repeat each other's text.
    """
    if not ANCHOR < length <= ANCHOR + 200:
        raise ValueError(f"length must be over {ANCHOR} and at most {ANCHOR + 200}")
    spark, size = docs.sparkSession, length - ANCHOR + 1
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("id", "text"))
    shards = shard_count(docs, text_col)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in batched(x.as_py() for x in batch.column(1)):
                found = [(np.full(len(r[0]), key), r) for key, text in zip(keys[done:], part)
                         if len(text) >= length
                         for r in [anchored_runs(np.frombuffer(text, np.uint8), length)]]
                done += len(part)
                if not found:
                    continue
                anchor, content, start, windows, place = (np.concatenate(x) for x in zip(*(r for _, r in found)))
                rows = list(by_shard(anchor, shards, content, np.concatenate([k for k, _ in found]),
                                     start.astype(np.int32), (place << 8 | windows).astype(np.uint16)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in rows], pa.int32()),
                     *(pa.array([cells[i] for _, cells in rows], pa.binary()) for i in range(5))],
                    names=["shard", "anchor", "content", "text_key", "start", "shape"])

    filed = texts.select("text_key", "text").mapInArrow(
        file, "shard int, anchor binary, content binary, text_key binary, start binary, shape binary")
    runs = _written(filed.groupBy("shard").applyInArrow(
        settle, "text_key bigint, start int, windows int, place int, anchor bigint"))
    settled = runs.where("anchor is null").select(
        "text_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    spans = settled.unionByName(_resolved(texts, runs.where("anchor is not null"), length, size))
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _cut(texts.join(spans, "text_key", "left").select("id", "text", "spans"), docs.schema[id_col].dataType,
                id_col)


def _resolved(texts: DataFrame, runs: DataFrame, length: int, size: int) -> DataFrame:
    """Repeated spans (text_key, start, end) among runs whose anchors have differing runs."""
    wanted = runs.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "windows", "place", "anchor")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = text.encode()
                for r in found:
                    start, middle = r["start"], r["start"] + r["place"]
                    rows.append((key, start, r["anchor"], text[start:middle],
                                 text[middle + ANCHOR:start + r["windows"] + length - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(),
                                                             pa.binary(), pa.binary()))],
                names=["text_key", "start", "anchor", "before", "after"])

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("text_key", "start", "anchor")}
        run, window = repeated_windows(table.column("before").to_pylist(), table.column("after").to_pylist(),
                                       columns["anchor"], size)
        # Neighbouring windows of a run make one span.
        first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (window[1:] != window[:-1] + 1)][:len(run)])
        last = np.r_[first[1:], len(run)][:len(first)] - 1
        start = columns["start"][run[first]]
        return pa.table({"text_key": columns["text_key"][run[first]],
                         "start": (start + window[first]).astype(np.int32),
                         "end": (start + window[last] + length).astype(np.int32)})

    distinct_texts = texts.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["text_key"])
    pieces = _written(distinct_texts.mapInArrow(
        fetch, "text_key bigint, start int, anchor bigint, before binary, after binary"))
    common = pieces.groupBy("anchor").count().where(F.col("count") > RUNS_AT_ONCE).select("anchor")
    tasks = 1 + pieces.count() // RUNS_AT_ONCE
    sorted_out = (pieces.join(common, "anchor", "left_anti")
                  .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
                  .applyInArrow(compare, "text_key bigint, start int, end int"))
    # Windows under very common anchors: the bytes around the anchor tell them apart.
    before = F.length("before")
    windows = pieces.join(common, "anchor").select(
        "text_key", "start", "anchor", "before", "after",
        F.explode(F.sequence(F.lit(0), before + F.length("after") + 1 - size)).alias("window"))
    named = windows.select(
        "text_key", (F.col("start") + F.col("window")).alias("start"), "anchor",
        F.expr("substring(before, window + 1)").alias("left"),
        F.expr(f"substring(after, 1, {size - 1} - length(before) + window)").alias("right"))
    again = named.groupBy("anchor", "left", "right").agg(F.count("*").alias("n")).where("n > 1")
    counted = named.join(again, ["anchor", "left", "right"], "left_semi").select(
        "text_key", "start", (F.col("start") + length).alias("end"))
    return sorted_out.unionByName(counted)


def _cut(texts: DataFrame, id_type: T.DataType, id_col: str) -> DataFrame:
    """Cut the spans out of the texts (id, text, spans)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py().encode()
                kept, at, runs = [], 0, 0
                if spans.is_valid:
                    found = spans.values.flatten()
                    starts, ends = (x.to_numpy() for x in found)
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    apart = np.r_[True, starts[1:] > ends[:-1]]
                    last = np.r_[np.flatnonzero(apart)[1:], len(starts)] - 1
                    for start, end in zip(starts[apart].tolist(), ends[last].tolist()):
                        kept.append(text[at:start])
                        at, runs = end, runs + 1
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), runs, left, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    longs = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return texts.mapInArrow(cut, T.StructType([
        T.StructField(id_col, id_type), *longs, T.StructField("kept", T.BinaryType()),
        T.StructField("kept_sha256", T.StringType())]))


def _written(df: DataFrame) -> DataFrame:
    path = stage_dir(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
