"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A rotation is three rounds of random signs and a Hadamard transform; the hash of a vector is
the axis that the rotated vector lies closest to.  Several hashes make a bucket and several
tables of buckets an index.  Vectors also probe the buckets in which one hash takes its second
choice.

Vectors that meet in a bucket are tied if their cosine reaches the bound.  Those in a crowded
bucket are compared in blocks, which return only as many ties as connect them.

The members of each connected group are then compared exactly, in blocks that return only a
number of links per vector, so no group is ever written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_dir
from .components import components

TABLES = 12
#: A bucket with this many vectors is crowded, and compared in blocks instead of by a join.
CROWDED = 32
#: Signs kept of each vector, by which most unlike pairs are told apart without the vectors.
SIGNS = 64
#: Vector components of one block; two blocks are compared in one task.
NUMBERS_AT_ONCE = 1 << 21
#: Vectors of a block that are compared with the other block at once.
ROWS_AT_ONCE = 256


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once for each row of ``signs``."""
    n = vectors.shape[1]
    for row in signs:
        vectors = vectors * row
        step = 1
        while step < n:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                               axis=2).reshape(len(vectors), n)
            step *= 2
    return vectors


def padded(vectors: np.ndarray) -> np.ndarray:
    """The vectors with zeros up to the next power of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def buckets(vectors: np.ndarray, hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Own bucket (rows x tables) and probed buckets (rows x tables x hashes) of unit vectors."""
    random = np.random.default_rng(vectors.shape[1])
    vectors = padded(vectors)
    width = vectors.shape[1]
    own, probes = [], []
    rows = np.arange(len(vectors))
    for table in range(TABLES):
        first, second = [], []
        for _ in range(hashes):
            turned = rotated(vectors, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            for choice in (first, second):
                axis = size.argmax(axis=1)
                choice.append(2 * axis + (turned[rows, axis] < 0))
                size[rows, axis] = -1
        radix = (2 * width) ** np.arange(hashes, dtype=object)
        weight = np.array([int(r) % (1 << 61) for r in radix], np.int64)
        base = sum(f * w for f, w in zip(first, weight))
        own.append(base * TABLES + table)
        probes.append(np.stack([(base + (s - f) * w) * TABLES + table
                                for f, s, w in zip(first, second, weight)], axis=1))
    return np.stack(own, axis=1), np.stack(probes, axis=1)


def sign_bits(vectors: np.ndarray) -> np.ndarray:
    """``SIGNS`` signs of each rotated vector as the bits of one number."""
    random = np.random.default_rng(vectors.shape[1] + 1)
    vectors = padded(vectors)
    width = vectors.shape[1]
    signs = [rotated(vectors, random.choice([-1.0, 1.0], (3, width))) > 0 for _ in range(-(-SIGNS // width))]
    return np.packbits(np.concatenate(signs, axis=1)[:, :SIGNS], axis=1).view(np.int64).ravel()


def most_differing(least: float) -> int:
    """Signs in which two vectors with a cosine of ``least`` differ, and six deviations more."""
    share = math.acos(max(-1.0, min(1.0, least))) / math.pi
    return math.ceil(SIGNS * share + 6 * math.sqrt(SIGNS * share * (1 - share)))


def linked_copies(one: np.ndarray, other: np.ndarray, copies: np.ndarray, least: float,
                  same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Number of links from each unit vector of ``one``, and the vectors of ``one`` near each ``other``.

    Links count the ``copies`` of each partner, which come for ``one`` first and then ``other``.
    With ``same`` both are the same vectors, and none links with itself.
    """
    mine, theirs = copies[:len(one)], copies[-len(other):]
    out, back = np.zeros(len(one)), np.zeros(len(other))
    for start in range(0, len(one), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        near = one[part] @ other.T >= least
        if same:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        near = near.astype(float)
        out[part] = near @ theirs
        back += mine[part] @ near
    return out, back


def connecting_ties(unit: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]],
                    least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ties that connect all of ``unit`` which links connect, fewer than there are vectors.

    ``pairs`` holds the positions to compare: all of the first with all of the second.
    """
    group = np.arange(len(unit))
    a, b = [], []
    for one, other in pairs:
        for start in range(0, len(one), ROWS_AT_ONCE):
            rows = one[start:start + ROWS_AT_ONCE]
            near = unit[rows] @ unit[other].T >= least
            apart = (near & (group[rows][:, None] != group[other])).any(axis=1)
            for row, close in zip(rows[apart], near[apart]):
                met = other[close]
                groups, first = np.unique(group[met], return_index=True)
                new = groups != group[row]
                a += [row] * int(new.sum())
                b += met[first[new]].tolist()
                group[np.isin(group, groups)] = group[row]
    return np.array(a, np.int64), np.array(b, np.int64)


def linked_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``least`` or more.  ``component_id`` is the smallest id that
    links reach and ``kept`` tells whether it is the row's own.  Equal vectors are compared as
    one.  Vectors that are null, zero or hold null or non-finite numbers link with nothing, nor
    do vectors of different length.  The search is approximate: pairs just at the bound may be
    missed, those found are exact.
    """
    spark, vector = vectors.sparkSession, F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = rows.withColumn("key", F.when(F.coalesce(valid, F.lit(False)), F.xxhash64("vector")))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    distinct = _written(
        rows.where("key is not null").groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("norm", norm).where("norm > 0 and norm < double('infinity')"), "vectors")

    groups = components(_ties(distinct, least)).withColumnRenamed("node", "id")
    members = _written(distinct.join(groups, "id").select("id", "component", "copies", "vector"), "members")
    others = _links_inside(members, least).groupBy("id").agg(F.sum("links").cast("long").alias("others"))
    joined = (distinct.select("key", "id", "copies").join(others, "id", "left")
              .join(members.select("id", "component"), "id", "left")
              .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    out = rows.select("id", "key").join(joined, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _ties(distinct: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) at ``least`` or more that connect what the buckets bring together."""
    total = distinct.count()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = np.diff(lists.offsets.to_numpy())
            flat, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                block = flat[starts[rows][:, None] + np.arange(dims)]
                block = block / np.linalg.norm(block, axis=1, keepdims=True)
                # As many hashes as spread all vectors over the buckets.
                hashes = max(2, math.ceil(math.log(total + 1) / math.log(2 * dims + 1)))
                own, probes = buckets(block, hashes)
                all_ = np.concatenate([own[:, :, None], probes], axis=2)
                each = all_[0].size
                probe = np.broadcast_to(np.arange(1 + hashes) > 0, all_.shape)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.repeat(rows, each))),
                     pa.array(np.full(len(rows) * each, dims, np.int32)), pa.array(all_.ravel()),
                     pa.array(probe.ravel()), pa.array(np.repeat(sign_bits(block), each))],
                    names=["id", "dims", "bucket", "probe", "signs"])

    kind = distinct.schema["id"].dataType.simpleString()
    filed = _written(distinct.select("id", "vector").mapInArrow(
        file, f"id {kind}, dims int, bucket bigint, probe boolean, signs bigint"), "buckets")
    own = filed.where("not probe")
    crowded = _written(own.groupBy("dims", "bucket").count().where(F.col("count") >= CROWDED)
                       .select("dims", "bucket"), "crowded")
    alike = F.bit_count(F.col("signs").bitwiseXOR(F.col("met_signs"))) <= most_differing(least)
    met = (filed.join(crowded, ["dims", "bucket"], "left_anti")
           .join(own.select("dims", "bucket", F.col("id").alias("met"), F.col("signs").alias("met_signs")),
                 ["dims", "bucket"]).where((F.col("id") != F.col("met")) & alike))
    pairs = met.select(F.least("id", "met").alias("a"), F.greatest("id", "met").alias("b")).distinct()
    sides = [distinct.select(F.col("id").alias(s), F.col("vector").alias(f"v{s}"), F.col("norm").alias(f"n{s}"))
             for s in "ab"]
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    ties = (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(dot / (F.col("na") * F.col("nb")) >= least).select("a", "b"))
    members = filed.join(crowded, ["dims", "bucket"]).select(
        "id", F.xxhash64("dims", "bucket").alias("component"), "probe")
    return ties.union(_ties_inside(_written(members.join(distinct.select("id", "vector"), "id"), "crowds"), least))


def _ties_inside(members: DataFrame, least: float) -> DataFrame:
    """Ties (a, b) that connect the ``members`` (id, component, probe, vector) of each crowded bucket.

    Those that only probe a bucket meet its own members, not each other.
    """

    def tie(table: pa.Table) -> pa.Table:
        ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        table, groups = _grouped(table)
        probe = table.column("probe").to_numpy()
        for start, unit, one, other in groups:
            mine, theirs = (side[~probe[start + side]] for side in (one, other))
            pairs = [(mine, other), (one[probe[start + one]], theirs)]
            for end, found in zip(ends, connecting_ties(unit, pairs, least)):
                end.append(start + found)
        a, b = (table.column("id").take(pa.array(np.concatenate(end))) for end in ends)
        return pa.table({"a": a, "b": b})

    kind = members.schema["id"].dataType.simpleString()
    return _dealt(members, "probe").groupBy("task", "i", "j").applyInArrow(tie, f"a {kind}, b {kind}")


def _dealt(members: DataFrame, column: str) -> DataFrame:
    """``members`` (id, component, vector and ``column``) by the tasks (task, i, j) that compare them.

    Small groups share a task.  Large ones are cut into blocks, and each two blocks meet once.
    """
    numbers = F.sum(F.size("vector"))
    tasks = 1 + (members.agg(numbers).first()[0] or 0) // NUMBERS_AT_ONCE
    sizes = members.groupBy("component").agg(F.ceil(numbers / NUMBERS_AT_ONCE).cast("int").alias("blocks"))
    group = F.xxhash64("component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    whole = F.array(F.struct(F.pmod(group, F.lit(tasks)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    cut = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        group.alias("task"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return members.join(sizes, "component").select(
        "id", group.alias("group"), column, "vector", own.alias("block"),
        F.inline(F.when(F.col("blocks") == 1, whole).otherwise(cut)))


def _grouped(table: pa.Table) -> tuple[pa.Table, Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """A task's rows by group, and of each group its first row, unit vectors and the two sides to compare.

    Sides are positions in the group; both are all of it unless two different blocks meet.
    """
    table = table.sort_by("group").combine_chunks()
    groups, block = (table.column(c).to_numpy() for c in ("group", "block"))
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    lists = table.column("vector").combine_chunks()
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])

    def each() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            unit = flat[offsets[start]:offsets[end]].reshape(end - start, -1)
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            sides = [np.arange(end - start) if i == j else np.flatnonzero(block[start:end] == side)
                     for side in (i, j)]
            yield start, unit, *sides

    return table, each()


def _links_inside(members: DataFrame, least: float) -> DataFrame:
    """(id, links) parts of the number of links of ``members`` (id, component, copies, vector)."""

    def count(table: pa.Table) -> pa.Table:
        table, groups = _grouped(table)
        copies, links = table.column("copies").to_numpy(), np.zeros(len(table))
        same = table.column("i")[0] == table.column("j")[0]
        for start, unit, one, other in groups:
            if same:
                links[start + one], _ = linked_copies(unit, unit, copies[start + one], least, True)
            else:
                both = np.concatenate([one, other])
                found = linked_copies(unit[one], unit[other], copies[start + both], least, False)
                links[start + both] = np.concatenate(found)
        return pa.table({"id": table.column("id"), "links": links})

    kind = members.schema["id"].dataType.simpleString()
    return _dealt(members, "copies").groupBy("task", "i", "j").applyInArrow(count, f"id {kind}, links double")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = stage_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
