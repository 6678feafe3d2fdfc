"""Find texts that are equal but for white space, and the one of each group to keep.

Most texts of a corpus occur once, and those need no shuffle.  The hashes of all texts are
filed in a Bloom filter; a second filter takes the bits that were set more than once.  A text
whose bits are all in the second filter may be repeated: only those texts' digests are grouped,
which also sorts out the filter's false alarms.  All others pass straight through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_dir

WHITE_SPACE = b" \t\n\v\f\r"
#: Bits of the filter for each text, and bits that a text sets: 1 in 200 single texts then
#: looks repeated.
BITS_PER_TEXT, BITS_SET = 16, 3
#: Largest filter that is sent to the executors.  A larger corpus is looked up in slices.
FILTER_BYTES = 64 * 2**20
#: Bits of the filter that one task counts.
SEGMENT = 2**22
#: A group with more than this share of all rows is joined by broadcast; there are at most
#: 1,000 of them.
HOT_SHARE = 0.001


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, points, digest): SHA-256 of each text without white space, and its code points."""
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("points"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t.as_py().translate(None, WHITE_SPACE)).digest() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())],
                                             names=["row", "id", "points", "digest"])

    return source.mapInArrow(digest, f"row long, id {id_type}, points long, digest binary")


def filter_places(digests: list[bytes], bits: int, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each digest, and the bits that it sets there (one row for each digest)."""
    words = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)
    return (words[:, 3] % np.uint64(slices)).astype(np.int64), (words[:, :BITS_SET] % np.uint64(bits)).astype(np.int64)


def bits_set_again(digests: DataFrame, bits: int, slices: int) -> DataFrame:
    """(segment, bitmap): the bits of the filters that more than one text has set.

    Each task sends a bit at most twice, however many of its texts are equal.
    """
    segment = min(SEGMENT, bits)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            part, places = filter_places(batch.column("digest").to_pylist(), bits, slices)
            values, times = np.unique(places + (part * bits)[:, None], return_counts=True)
            values = np.repeat(values, np.minimum(times, 2))
            starts = np.flatnonzero(np.diff(values // segment, prepend=-1))
            pieces = np.split((values % segment).astype(np.uint32), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[starts] // segment), pa.array([p.tobytes() for p in pieces], pa.binary())],
                names=["segment", "places"])

    def count(table: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.uint32)
        again = np.packbits(np.bincount(places, minlength=segment) > 1, bitorder="little")
        return pa.table({"segment": table.column("segment")[:1], "bitmap": pa.array([again.tobytes()], pa.binary())})

    filed = digests.select("digest").mapInArrow(file, "segment long, places binary")
    return filed.groupBy("segment").applyInArrow(count, "segment long, bitmap binary")


def mark_repeats(digests: DataFrame, rows: int, filter_bytes: int) -> DataFrame:
    """``digests`` with ``possible``: false for texts that certainly occur once.

    The filter grows with the corpus.  Where it exceeds ``filter_bytes``, it is cut into slices
    by digest, and one slice after the other is sent to the executors.
    """
    spark = digests.sparkSession
    most = 8 * filter_bytes
    bits = min(most, 2 ** max(10, (BITS_PER_TEXT * rows - 1).bit_length()))
    slices = -(-BITS_PER_TEXT * rows // bits) or 1
    filters, marked = stage_dir(spark, "bits-set-again"), stage_dir(spark, "marked-texts")
    bits_set_again(digests, bits, slices).write.parquet(filters)
    segment = min(SEGMENT, bits)
    for part in range(slices):
        bitmap = np.zeros(bits // 8, np.uint8)
        first = part * bits // segment
        found = spark.read.parquet(filters).where(F.col("segment").between(first, first + bits // segment - 1))
        for row in found.toLocalIterator():
            at = (row.segment - first) * segment // 8
            bitmap[at:at + segment // 8] = np.frombuffer(row.bitmap, np.uint8)
        shared = spark.sparkContext.broadcast(bitmap)

        def look_up(batches: Iterator[pa.RecordBatch], part=part, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                inside, places = filter_places(batch.column("digest").to_pylist(), bits, slices)
                hit = (shared.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1
                out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit.all(axis=1))],
                                                 names=[*batch.schema.names, "possible"])
                yield out.filter(pa.array(inside == part))

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in digests.schema.fields)
        digests.mapInArrow(look_up, f"{schema}, possible boolean").write.mode("append").parquet(marked)
        shared.destroy()
    return spark.read.parquet(marked)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """For every row of ``docs``: its group of texts that are equal but for ASCII white space.

    Returns the id, ``keep_id`` (the id of the row of the group to keep), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the text without white space.  The row to keep
    is the one with the most code points, then with the smallest id; missing ids come last.
    Of rows that tie in both, one is kept.  A null text is an empty one, and all texts without
    other characters than white space are one group.  Other columns are not looked at.
    ``filter_bytes`` is a power of two.
    """
    spark = docs.sparkSession
    path = stage_dir(spark, "text-digests")
    text_digests(docs, id_col, text_col).write.parquet(path)
    digests = spark.read.parquet(path)
    rows = digests.count()
    marked = mark_repeats(digests, rows, filter_bytes)

    possible = marked.where("possible")
    order = F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("unnamed"), "id", "row")
    path = stage_dir(spark, "text-groups")
    possible.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("size")).write.parquet(path)
    groups = spark.read.parquet(path)
    hot = F.broadcast(groups.where(F.col("size") > HOT_SHARE * rows))
    rest = groups.where(F.col("size") <= HOT_SHARE * rows)
    grouped = possible.join(hot, "digest").unionByName(
        possible.join(hot, "digest", "left_anti").join(rest, "digest"))
    alone = marked.where("not possible")
    shown = F.lower(F.hex("digest")).alias("text_sha256")
    return alone.select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), shown).union(grouped.select(
            "id", "first.id", "size", F.col("row") == F.col("first.row"), shown))
