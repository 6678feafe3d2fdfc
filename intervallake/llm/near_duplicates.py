"""Exact Jaccard join of documents on word shingles, with skipping in sets and lists.

Two sets of similarity s or more share one of their first (1-s)n+1 shingles in any common
order, so only those are indexed.  The order is by hash, with the most frequent shingles
last, which keeps common passages out of the index.

* Lists are ordered by set size and carry the shingle's position.  From each entry the
  join skips to those whose size and position still allow the similarity.
* Of most pairs, parity maps tell the dissimilar ones apart: a bit per shingle, set if an odd
  number of shingles fall on it.  Two sets differ in at least as many shingles as their maps do
  in bits.  So sets that merely quote one another tie no groups together.
* What the lists tie together is compared exactly.  There, a set's overlaps with all others
  come from those of the set before it, by the few shingles in which the two differ.

Equal sets are one entry throughout, so copies cost nothing, and only enough links to keep
each group connected leave a task.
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
from .hashing import batched, by_shard, mix, shard_count, shard_of, unpacked, word_hashes

WORDS = 5
#: A shingle in more documents than this is ordered last, as far as the most frequent
#: ``MOST_FREQUENT`` go (their hashes are broadcast; the order changes no result).
FREQUENT, MOST_FREQUENT = 8, 1 << 20
#: Lists of more sets than this are chained instead of paired.  It exceeds ``FREQUENT``, as a large
#: corpus has more frequent shingles than ``MOST_FREQUENT``, and chains tie together what differs.
LONG_LIST = 64
#: Shingles of all sets that are compared in one task.  Larger groups are cut into classes of
#: similar set size, and those into blocks, and each block meets only blocks of sizes near its own.
SHINGLES_AT_ONCE = 1_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, ascending within each text, and their number per text.

    A text with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    words, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    padded = np.r_[words, np.zeros(WORDS, np.uint64)]
    runs = sum(padded[j:len(words) + j] * _ODD[j] for j in range(WORDS))
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(starts, counts)
    full = place + WORDS <= np.repeat(counts, counts)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    single = [(words[starts[i]:starts[i] + counts[i]] * _ODD[:counts[i]]).sum() + np.uint64(counts[i])
              for i in short]
    hashes = mix(np.r_[runs[full], np.array(single, np.uint64)])
    text = np.r_[text[full], short]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)]
    return hashes[new], np.bincount(text[new], minlength=len(texts))


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys, and an empty set has 0."""
    ends = np.cumsum(sizes)
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ _ODD[0]))]
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0)


def parity_maps(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """One bit map per set, of the next power of two bits from its size on, 64 at least."""
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(bits.sum())).astype(np.uint8) & 1
    packed = np.packbits(odd, bitorder="little").tobytes()
    return [packed[end - n:end] for end, n in zip((ends // 8).tolist(), (bits // 8).tolist())]


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two parity maps differ, the longer one folded to the length of the other."""
    if len(a) < len(b):
        a, b = b, a
    folded = int.from_bytes(b, "little")
    for start in range(0, len(a), len(b)):
        folded ^= int.from_bytes(a[start:start + len(b)], "little")
    return folded.bit_count()


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, number of shingles, set key and parity map of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(sizes, set_keys(hashes, sizes), parity_maps(hashes, sizes)) for hashes, sizes in map(
                shingle_sets, batched(x.as_py() for x in batch.column(1)))]
            sizes, keys, maps = (np.concatenate([np.asarray(p[i], dtype) for p in parts] or [[]])
                                 for i, dtype in enumerate((np.int64, np.uint64, object)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.asarray(keys, np.uint64).view(np.int64)), pa.array(maps, pa.binary())],
                names=["id", "n_shingles", "set_key", "parity"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {kind}, n_shingles bigint, set_key bigint, parity binary")


def short_form(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard and lower half of a hash: what the frequency count tells shingles apart by."""
    return (shard_of(hashes, shards) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def frequent_shingles(docs: DataFrame, text_col: str, shards: int) -> np.ndarray:
    """Short forms of the most frequent shingles, ascending; at most ``MOST_FREQUENT``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batched(x.as_py() for x in batch.column(0)):
                hashes, _ = shingle_sets(part)
                rows = list(by_shard(hashes, shards, hashes.astype(np.uint32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in rows], pa.int32()),
                     pa.array([cells[1] for _, cells in rows], pa.binary())], names=["shard", "low"])

    def count(table: pa.Table) -> pa.Table:
        low, times = np.unique(unpacked(table, "low", np.uint32), return_counts=True)
        often = times > FREQUENT
        shard = table.column("shard")[0].as_py() if len(table) else 0
        return pa.table({"short": low[often].astype(np.int64) | (shard << 32), "times": times[often]})

    found = (docs.select(text_col).mapInArrow(emit, "shard int, low binary").groupBy("shard")
             .applyInArrow(count, "short bigint, times bigint")
             .orderBy(F.desc("times"), "short").limit(MOST_FREQUENT).toArrow())
    return np.sort(found.column("short").to_numpy().astype(np.uint64))


def index_prefixes(texts: list[bytes], percent: int, frequent: np.ndarray,
                   shards: int) -> tuple[np.ndarray, ...]:
    """Shingle, set key, set size and position of every indexed shingle of some texts."""
    hashes, sizes = shingle_sets(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    late = np.zeros(len(hashes), bool)
    if len(frequent):
        short = short_form(hashes, shards)
        late = frequent[np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)] == short
    order = np.lexsort((hashes, late, text))
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    indexed = place < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)
    at = text[indexed]
    return (hashes[order][indexed], set_keys(hashes, sizes)[at], sizes[at].astype(np.uint32),
            place[indexed].astype(np.uint32))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the links (a, b) connect."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def list_candidates(shingle: np.ndarray, key: np.ndarray, size: np.ndarray, place: np.ndarray,
                    percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between sets that share an indexed shingle and may be similar enough.

    The third array tells which ones are pairs to look at on their own.  The others, from long
    lists, stand for all pairs that they connect.
    """
    order = np.lexsort((key, size, shingle))
    shingle, key, size, place = (x[order].astype(np.int64) if x.dtype == np.uint32 else x[order]
                                 for x in (shingle, key, size, place))
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])][:len(key)]
    shingle, key, size, place = (x[new] for x in (shingle, key, size, place))
    _, first, length = np.unique(shingle, return_index=True, return_counts=True)
    last = np.repeat(first + length, length)
    long = np.repeat(length > LONG_LIST, length)
    one, other, chain = [], [], []
    at = np.arange(len(key))
    for step in range(1, LONG_LIST):
        # Sizes ascend, so an entry whose next partner is too large skips the rest of its list.
        at = at[at + step < last[at]]
        at = at[size[at] * 100 >= percent * size[at + step]]
        if not len(at):
            break
        to = at + step
        most = 1 + np.minimum(size[at] - place[at], size[to] - place[to]) - 1
        # In a long list neighbours suffice: whatever lies between two similar sets is tied to both.
        near = long[at] | (most * (100 + percent) >= percent * (size[at] + size[to]))
        one.append(key[at[near]])
        other.append(key[to[near]])
        chain.append(long[at[near]])
        at = at[~long[at]]
    empty = np.empty(0, np.uint64)
    a, b = np.concatenate([empty, *one]), np.concatenate([empty, *other])
    chained = np.concatenate([np.empty(0, bool), *chain])
    pairs = np.unique(np.stack([np.minimum(a, b)[~chained], np.maximum(a, b)[~chained]]), axis=1)
    a, b = forest(a[chained], b[chained])
    return np.r_[pairs[0], a], np.r_[pairs[1], b], np.arange(len(pairs[0]) + len(a)) < len(pairs[0])


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of ``percent`` similarity connect it with.

    Overlaps with all sets are kept in one array.  Going from one set to the next, only the
    lists of the shingles in which the two differ are added or taken away.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token, minlength=len(tokens)))
    own = np.split(token, np.cumsum(sizes)[:-1])

    def overlaps(some: np.ndarray) -> np.ndarray:
        starts = np.r_[0, ends][some]
        lengths = ends[some] - starts
        nth = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.bincount(owner[np.repeat(starts, lengths) + nth], minlength=len(sets))

    group = np.arange(len(sets))
    shared, before = np.zeros(len(sets), np.int64), np.empty(0, np.int64)
    for mine in own:
        more = np.setdiff1d(mine, before, assume_unique=True)
        less = np.setdiff1d(before, mine, assume_unique=True)
        if len(more) + len(less) < len(mine):
            shared = shared + overlaps(more) - overlaps(less)
        else:
            shared = overlaps(mine)
        linked = np.unique(group[shared * (100 + percent) >= percent * (sizes + len(mine))])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
        before = mine
    return group


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links reach.  The join is
    exact.  Null texts and texts without words link with nothing.  Repeated rows are kept
    and other columns ignored.
    """
    spark = docs.sparkSession
    signed = _written(signatures(docs, id_col, text_col), "signatures")
    shards = shard_count(docs, text_col)
    order = spark.sparkContext.broadcast(frequent_shingles(docs, text_col, shards))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batched(x.as_py() for x in batch.column(0)):
                hashes, *columns = index_prefixes(part, percent, order.value, shards)
                rows = list(by_shard(hashes, shards, *columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in rows], pa.int32()),
                     *(pa.array([cells[i] for _, cells in rows], pa.binary()) for i in range(4))],
                    names=["shard", "shingle", "set_key", "size", "place"])

    def join(table: pa.Table) -> pa.Table:
        a, b, pair = list_candidates(unpacked(table, "shingle", np.uint64), unpacked(table, "set_key", np.uint64),
                                     unpacked(table, "size", np.uint32), unpacked(table, "place", np.uint32),
                                     percent)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64), "pair": pair})

    candidates = (docs.select(text_col)
                  .mapInArrow(index, "shard int, shingle binary, set_key binary, size binary, place binary")
                  .groupBy("shard").applyInArrow(join, "a bigint, b bigint, pair boolean"))
    groups = components(_plausible(_written(candidates, "candidates"), signed, percent))
    distinct = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    links = _compared(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                      groups.withColumnRenamed("node", "set_key").join(distinct, "set_key"), percent)
    linked = components(links).withColumnRenamed("node", "set_key")
    owned = distinct.join(linked, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = owned.groupBy("component").agg(F.min("id").alias("component_id"))
    named = owned.join(smallest, "component").select("set_key", "component_id")
    return signed.join(named, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _plausible(candidates: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The candidate links (a, b) without those pairs whose parity maps differ too much."""
    maps = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.first(F.struct("n_shingles", "parity")).alias("m"))
    pairs = candidates.where("pair").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(maps.select(F.col("set_key").alias(end), F.col("m.n_shingles").alias(f"n_{end}"),
                                       F.col("m.parity").alias(f"parity_{end}")), end)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            differ = np.array([differing_bits(a, b) for a, b in zip(
                batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist())], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(differ * (100 + percent) <= total * (100 - percent)))

    return candidates.where("not pair").select("a", "b").union(pairs.mapInArrow(keep, "a bigint, b bigint"))


def _compared(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Exact links inside the groups of ``members`` (set_key, id, n_shingles, component), few per set."""
    members = _written(members, "members")
    total = F.sum("n_shingles")
    tasks = 1 + (members.agg(total).first()[0] or 0) // SHINGLES_AT_ONCE
    # Sizes of similar sets differ by 100 / percent at most, so by one class at most.
    sized = members.withColumn("class", F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9).cast("int")
                               if percent < 100 else F.col("n_shingles").cast("int"))
    blocks = F.struct("class", F.ceil(total / SHINGLES_AT_ONCE).cast("int").alias("blocks"), total.alias("total"))
    # Few groups need cutting, one for every SHINGLES_AT_ONCE at most, so the others' members stay put.
    large = _written(sized.groupBy("component", "class").agg(blocks.alias("c")).groupBy("component")
                     .agg(F.collect_list("c").alias("classes"), F.sum("c.total").alias("total"))
                     .where(F.col("total") > SHINGLES_AT_ONCE).drop("total"), "large-groups")
    near = F.filter("classes", lambda c: F.abs(c["class"] - F.col("class")) <= 1)
    own = F.struct(F.col("class"), F.pmod(F.xxhash64("set_key"), F.filter(
        "classes", lambda c: c["class"] == F.col("class"))[0]["blocks"]).cast("int").alias("block"))
    others = F.flatten(F.transform(near, lambda c: F.transform(
        F.sequence(F.lit(0), c["blocks"] - 1), lambda b: F.struct(c["class"].alias("class"), b.alias("block")))))
    one = F.struct(F.lit(-1).alias("class"), F.lit(0).alias("block"))
    pairs = F.when(F.col("classes").isNull(), F.array(F.struct(
        F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task"), one.alias("i"), one.alias("j")))
    ).otherwise(F.transform(others, lambda other: F.struct(
        F.col("component").alias("task"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))))
    dealt = (sized.join(large, "component", "left").select("set_key", "id", "component", pairs.alias("pairs"))
             .join(docs, "id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for part in batched(x.as_py() for x in batch.column("text")):
                hashes, counts = shingle_sets(part)
                cells += [s.tobytes() for s in np.split(hashes, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), batch.column("component"), batch.column("pairs"),
                 pa.array(cells, pa.binary())], names=["set_key", "component", "pairs", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("set_key", "ascending")])
        keys = table.column("set_key").to_numpy()
        component = table.column("component").to_numpy()
        cells = table.column("shingles")
        starts = np.flatnonzero(np.r_[True, component[1:] != component[:-1]])
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
            group = similar_sets([np.frombuffer(cells[int(i)].as_py(), np.uint64)
                                  for i in range(start, end)], percent)
            tied = np.flatnonzero(group != np.arange(len(group)))
            a.append(keys[start + tied])
            b.append(keys[start + group[tied]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    unit = "struct<class:int,block:int>"
    pair = f"array<struct<task:bigint,i:{unit},j:{unit}>>"
    return (dealt.select("set_key", "component", F.col("pairs").cast(pair).alias("pairs"), "text")
            .mapInArrow(sets, f"set_key bigint, component bigint, pairs {pair}, shingles binary")
            .select("set_key", "component", F.inline("pairs"), "shingles")
            .groupBy("task", "i", "j").applyInArrow(compare, "a bigint, b bigint"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = stage_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
