"""A tree of the turns that conversations begin with, to see what they share.

Each conversation becomes a path of hashes, one for every number of first turns.  Ranges of
paths in sorted order are grown into compacted trees side by side.  A tree files each edge under
its two-fattest depth (the one divisible by the largest power of two), so the place where a
conversation leaves the tree is found in a few look-ups, however long it is.  Only the paths at
the border of two ranges lie in more than one tree; their counts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_dir

#: Bytes of the hash of a path, turns and conversations that one tree takes, paths that are
#: looked up together, and sampled conversations for each tree that set the borders.
KEY, PER_TREE, AT_ONCE, SAMPLED = 16, 100_000, 1_000, 20
#: Ids in one list of conversations that end at a node.
ENDED_AT_ONCE = 1_000

GROWN = ("node binary, depth long, shared boolean, least long, n_convs long, n_children long, n_leaves long, "
         "saved long, parent binary, parent_least long, ended array<long>")


def two_fattest(above: int, depth: int) -> int:
    """The number in (``above``, ``depth``] that the largest power of two divides."""
    low = (above ^ depth).bit_length() - 1
    return depth >> low << low


class Node:
    """A node of a compacted tree, with the edge to it: the depths from ``above`` to ``depth``."""

    __slots__ = ("path", "sizes", "parent", "depth", "children", "ended", "shared", "owned", "least", "count",
                 "leaves", "saved")

    def __init__(self, path: bytes, sizes: np.ndarray, parent: Node | None, depth: int):
        self.path, self.sizes, self.parent, self.depth = path, sizes, parent, depth
        self.children: dict[bytes, Node] = {}
        self.ended: list[int] = []
        self.shared, self.owned = False, True
        self.least, self.count, self.leaves, self.saved = None, 0, 0, 0

    @property
    def above(self) -> int:
        return self.parent.depth if self.parent else -1


def key(path: bytes, depth: int) -> bytes:
    """The hash of the first ``depth`` turns of a path."""
    return path[KEY * (depth - 1):KEY * depth] if depth else b""


class PrefixTree:
    """A z-fast trie: a compacted tree whose edges are found by hashes of their two-fattest depth."""

    def __init__(self):
        self.root = Node(b"", np.empty(0, np.int64), None, 0)
        self.handles: dict[bytes, Node] = {}

    def file(self, node: Node) -> None:
        self.handles[key(node.path, two_fattest(node.above, node.depth))] = node

    def deepest(self, path: bytes, node: Node | None = None) -> Node:
        """The deepest node on ``path``, by fat binary search below ``node``, which lies on it."""
        node = node or self.root
        low, high = node.depth, len(path) // KEY
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(key(path, at))
            if found is None:
                high = at - 1
            elif KEY * found.depth <= len(path) and key(path, found.depth) == key(found.path, found.depth):
                node, low = found, found.depth
            else:  # the path leaves the tree on the edge to this node
                return found.parent
        return node

    def insert(self, path: bytes, sizes: np.ndarray, node: Node) -> Node:
        """The node at the end of ``path``, made if there is none; ``node`` lies on the path."""
        node, length = self.deepest(path, node), len(path) // KEY
        if node.depth == length:
            return node
        child = node.children.get(key(path, node.depth + 1))
        if child:
            low, high = node.depth + 1, min(length, child.depth)
            while low < high:  # the last depth at which both agree
                middle = (low + high + 1) // 2
                same = key(path, middle) == key(child.path, middle)
                low, high = (middle, high) if same else (low, middle - 1)
            fork = Node(child.path, child.sizes, node, low)
            node.children[key(path, node.depth + 1)] = fork
            del self.handles[key(child.path, two_fattest(child.above, child.depth))]
            child.parent = fork
            fork.children[key(child.path, low + 1)] = child
            self.file(child)
            self.file(fork)
            if low == length:
                return fork
            node = fork
        leaf = Node(path, sizes, node, length)
        node.children[key(path, node.depth + 1)] = leaf
        self.file(leaf)
        return leaf

    def insert_all(self, paths: dict[bytes, tuple[np.ndarray, list[int]]]) -> None:
        """Insert conversations in batches: a batch is looked up first, then put in below what was found."""
        waiting = list(paths.items())
        for at in range(0, len(waiting), AT_ONCE):
            batch = waiting[at:at + AT_ONCE]
            for node, (path, (sizes, ids)) in zip([self.deepest(path) for path, _ in batch], batch):
                self.insert(path, sizes, node).ended += ids

    def trail(self, path: bytes) -> Iterator[Node]:
        """All nodes on a path that was inserted."""
        node = self.root
        yield node
        while KEY * node.depth < len(path):
            node = node.children[key(path, node.depth + 1)]
            yield node

    def count(self) -> list[Node]:
        """Add up members, leaves and repeated bytes from the ends of the tree to its root."""
        nodes = [self.root]
        for node in nodes:
            nodes += node.children.values()
        for node in reversed(nodes):
            children = [c for c in node.children.values() if c.count]
            node.count = len(node.ended) + sum(c.count for c in children)
            node.least = min([*node.ended, *(c.least for c in children)], default=None)
            node.leaves = sum(c.leaves for c in children) if children else int(node.owned)
            # The bytes of the edge to a child belong to its subtree.
            node.saved = sum(c.saved + (c.count - c.owned) * int(c.sizes[node.depth:c.depth].sum()) for c in children)
        return [node for node in nodes if node.count]

    def rows(self) -> Iterator[tuple]:
        """One row for each number of first turns, so also for those inside an edge."""
        for node in self.count():
            saved, n_children = node.saved, sum(c.owned for c in node.children.values() if c.count)
            for depth in range(node.depth, node.above, -1):
                saved += (node.count - node.owned) * int(node.sizes[depth - 1]) if depth else 0
                top = node.parent if depth == node.above + 1 else node
                yield (key(node.path, depth), depth, node.shared, node.least, node.count, n_children, node.leaves, saved,
                       key(node.path, depth - 1) if top and top.shared else None,
                       None if top is None or top.shared else top.least,
                       sorted(node.ended) if depth == node.depth else [])
                n_children = int(node.owned)


def paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, order_col: str) -> DataFrame:
    """(id, path, sizes): of each conversation the hashes of its first turns, and the bytes of its texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col(order_col).alias("at"), F.unhex(F.md5(F.concat(
        F.octet_length(role).cast("string"), F.lit(" "), role, text))).alias("hash"),
        F.octet_length(text).cast("long").alias("size"))
    told = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
        told = ids.join(told, "id", "full")
    told = told.select("id", F.coalesce("turns.hash", F.array()).alias("hashes"),
                       F.coalesce("turns.size", F.array()).alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes in batch.column("hashes").to_pylist():
                path = [b""]
                for turn in hashes:
                    path.append(hashlib.md5(path[-1] + turn).digest())
                found.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary()), batch.column("sizes")],
                                             names=["id", "path", "sizes"])

    return told.mapInArrow(chain, "id long, path binary, sizes array<long>")


def borders(told: DataFrame, per_tree: int) -> list[tuple[bytes, int]]:
    """The first (path, id) of every range but the first, taken from a sample that grows with the number of ranges."""
    turns, rows = told.agg(F.sum(F.size("sizes")), F.count("*")).first()
    trees = -(-((turns or 0) + rows) // per_tree)
    if trees < 2:
        return []
    every = max(1, rows // (SAMPLED * trees))
    sample = sorted((bytes(r.path), r.id) for r in told.where(
        F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("path", "id").toLocalIterator())
    return sorted({sample[len(sample) * i // trees] for i in range(1, trees)} if sample else ())


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn", per_tree: int = PER_TREE) -> tuple[DataFrame, DataFrame]:
    """The tree of all sequences of first turns that occur in conversations.

    ``turns`` has an id (a whole number), an order, ``role`` and ``text``; a missing order comes
    first, a missing role or text is empty, and repeated rows are turns of their own.  Turns of
    equal order follow each other in a fixed order.  Turns without an id belong to no
    conversation.  ``conversations`` may list ids, also of conversations without turns, which end
    at the root.  Other columns are not looked at.  Without conversations there are no nodes.

    The first result has a row for each node: ``node`` (a hash of its turns, empty for the root),
    ``depth`` (their number), ``least`` and ``parent_least`` (the smallest ids of its conversations
    and of its parent's), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or it, without
    children) and ``saved`` (bytes of text that its subtree need not repeat).  The second says
    which conversations end where: ``ended`` lists ids of ``node`` in ascending order, and where
    there are several lists, they follow each other by ``first``, the smallest id.
    """
    spark = turns.sparkSession
    path = stage_dir(spark, "conversation-paths")
    paths(turns, conversations, id_col, order_col).write.parquet(path)
    told = spark.read.parquet(path)
    limits = borders(told, per_tree)
    shared = spark.sparkContext.broadcast(limits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [bisect_right(shared.value, row) for row in zip(
                batch.column("path").to_pylist(), batch.column("id").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.int64())],
                                             names=[*batch.schema.names, "tree"])

    def grow(group: tuple, table: pa.Table) -> pa.Table:
        at = group[0].as_py()
        same: dict[bytes, tuple[np.ndarray, list[int]]] = {}
        for i, path, sizes in zip(*(table.column(c).to_pylist() for c in ("id", "path", "sizes"))):
            same.setdefault(path, (np.array(sizes, np.int64), []))[1].append(i)
        tree = PrefixTree()
        tree.insert_all(same)
        if at:  # what the first conversation begins with may also lie in earlier trees
            for node in tree.trail(shared.value[at - 1][0]):
                node.shared = True
        if at < len(shared.value):  # what the next tree begins with is counted as a node there
            after = shared.value[at][0]
            tree.insert(after, np.zeros(len(after) // KEY, np.int64), tree.root)
            for node in tree.trail(after):
                node.shared, node.owned = True, False
        columns = list(zip(*tree.rows()))
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    whole = pa.int64()
    schema = pa.schema([(name, {"binary": pa.binary(), "boolean": pa.bool_(), "long": whole}.get(kind, pa.list_(whole)))
                        for name, kind in (c.split() for c in GROWN.split(", "))])
    path = stage_dir(spark, "grown-trees")
    told.mapInArrow(deal, "id long, path binary, sizes array<long>, tree long").groupBy("tree").applyInArrow(
        grow, GROWN).write.parquet(path)
    grown = spark.read.parquet(path)

    # A node can be the end of any number of conversations, so its list is cut.
    starts = F.sequence(F.lit(0), F.size("ended") - 1, F.lit(ENDED_AT_ONCE))
    ends = grown.where(F.size("ended") > 0).select("node", "ended", F.explode(starts).alias("at")).select(
        "node", F.slice("ended", F.col("at") + 1, F.lit(ENDED_AT_ONCE)).alias("ended")).select(
        "node", F.col("ended")[0].alias("first"), "ended")
    nodes = grown.where("not shared").drop("shared", "ended")
    if limits:
        path = stage_dir(spark, "border-nodes")
        totals = ("n_convs", "n_children", "n_leaves", "saved")
        grown.where("shared").groupBy("node", "depth").agg(
            F.min("least").alias("least"), *(F.sum(c).alias(c) for c in totals),
            F.min("parent").alias("parent")).write.parquet(path)
        border = spark.read.parquet(path)
        nodes = nodes.unionByName(border.withColumn("parent_least", F.lit(None).cast("long")))
        # The root has the most children; its smallest id is one number, so they need no join.
        least = border.where("depth = 0").first().least
        above = border.where("depth > 0").select(F.col("node").alias("parent"), F.col("least").alias("above"))
        inner = nodes.where("depth > 1 and parent is not null").join(above, "parent", "left")
        outer = nodes.where("depth <= 1 or parent is null").withColumn(
            "above", F.when((F.col("depth") == 1) & F.col("parent").isNotNull(), F.lit(least)))
        nodes = inner.unionByName(outer).withColumn("parent_least", F.coalesce("parent_least", "above"))
    return nodes.select("node", "depth", "least", "parent_least", "n_convs", "n_children", "n_leaves", "saved"), ends
