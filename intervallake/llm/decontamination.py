"""Find benchmark passages in a corpus, also edited ones, by the q-gram lemma.

If a passage of m characters occurs in a text with at most k edits, the two share at
least m + 1 - q - k*q of the passage's q-grams, all on diagonals (position in the text
minus position in the passage) at most k apart.  The q-grams of a text are looked up in
an index of the benchmark, hits are counted in overlapping bands of diagonals, and only
bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Q = 8
#: Edits allowed per character of a passage.
EDIT_RATE = 0.1
#: Characters of texts looked up at once, and of passages that one index holds; a
#: larger benchmark takes several passes.
CHARS_AT_ONCE = 1_000_000
CHARS_PER_INDEX = 4_000_000
ALIGNED_AT_ONCE = 500

_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def q_grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of eight code points, by doubling."""
    h = points.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4):
        h = (h[:-step] * _MIX) ^ (h[:-step] >> np.uint64(29)) ^ h[step:]
        h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


def fewest_edits(passages: list[np.ndarray], texts: list[np.ndarray], first: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its text, and where that part ends.

    All pairs are aligned side by side, on the ``width`` diagonals from their ``first`` on.
    Places outside a text match nothing.
    """
    lengths = np.array([len(p) for p in passages])
    rows, size = len(passages), int(lengths.max())
    pattern = np.zeros((size, rows), np.uint32)
    region = np.full((size + width, rows), 0xFFFFFFFF, np.uint32)
    for r, (passage, text, start) in enumerate(zip(passages, texts, first.tolist())):
        pattern[:len(passage), r] = passage
        low, high = max(start, 0), min(start + size + width, len(text))
        if low < high:
            region[low - start:high - start, r] = text[low:high]
    steps = np.arange(width, dtype=np.int32)[:, None]
    cost = np.zeros((width, rows), np.int32)
    for i in range(size):
        best = cost + (region[i:i + width] != pattern[i])
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        best = np.minimum.accumulate(best - steps, axis=0) + steps
        cost = np.where(lengths > i, best, cost)
    end = cost.argmin(axis=0)
    return cost.min(axis=0), np.minimum(first + end + lengths, [len(t) for t in texts])


@dataclass
class PassageIndex:
    """The q-grams of some benchmark passages, with the edits that each passage allows."""

    passages: list[str]
    edit_rate: float = EDIT_RATE
    points: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.points = [code_points(p) for p in self.passages]
        lengths = np.array([len(p) for p in self.points], np.int64)
        # Never so many edits that the bound on shared q-grams would be 0.
        self.edits = np.maximum(np.minimum((lengths * self.edit_rate).astype(np.int64),
                                           (lengths - Q) // Q), 0)
        self.bound = np.maximum(lengths + 1 - Q - self.edits * Q, 1)
        grams = [q_grams(p) if len(p) >= Q else np.empty(0, np.uint64) for p in self.points]
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = hashes.argsort(kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams),
                                     np.empty(0, np.int64)])[order].astype(np.int64)
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.last = np.append(self.first[1:], len(hashes))
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.slot(self.hashes)] = True

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def bands(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, passage, band) wherever a band of diagonals reaches the passage's bound.

        Bands are 2(k+1) diagonals wide and start every k+1, so some band holds any k+1
        neighbouring diagonals.
        """
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        gap = np.array([0x110000], np.uint32)
        grams = q_grams(np.concatenate([x for t in texts for x in (t, gap)] + [gap] * Q))
        at = np.flatnonzero(self.present[self.slot(grams)])
        entry = np.searchsorted(self.hashes, grams[at])
        same = entry < len(self.hashes)
        same[same] = self.hashes[entry[same]] == grams[at[same]]
        at, entry = at[same], entry[same]
        # One row for each place of the q-gram in the passages.
        times = self.last[entry] - self.first[entry]
        nth = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        posting, at = np.repeat(self.first[entry], times) + nth, np.repeat(at, times)
        item = self.item[posting]
        row = np.searchsorted(starts, at, side="right") - 1
        band = (at - starts[row] - self.place[posting]) // (self.edits[item] + 1)
        pairs, pair = np.unique(row * len(self.points) + item, return_inverse=True)
        lowest = band.min(initial=0) - 1
        keys, counts = np.unique(
            (np.concatenate([pair, pair]) << 34) + np.concatenate([band, band - 1]) - lowest,
            return_counts=True)
        pair, band = keys >> 34, (keys & ((1 << 34) - 1)) + lowest
        row, item = np.divmod(pairs[pair], len(self.points))
        enough = counts >= self.bound[item]
        return row[enough], item[enough], band[enough]

    def leaks(self, texts: list[np.ndarray]) -> list[dict[int, tuple[int, int]]]:
        """Per text, each passage that it holds: fewest edits, and where that match ends."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        if not len(self.hashes):
            return found
        rows, items, bands = self.bands(texts)
        for i in range(0, len(rows), ALIGNED_AT_ONCE):
            row, item, band = (x[i:i + ALIGNED_AT_ONCE] for x in (rows, items, bands))
            stride = self.edits[item] + 1
            edits, ends = fewest_edits([self.points[j] for j in item], [texts[j] for j in row],
                                       band * stride, 2 * int(stride.max()))
            for r, j, match in zip(row.tolist(), item.tolist(), zip(edits.tolist(), ends.tolist())):
                if match[0] <= self.edits[j]:
                    found[r][j] = min(match, found[r].get(j, match))
        return found


def in_parts(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    """Code points of the normalized texts in groups of about ``CHARS_AT_ONCE``; no text is cut."""
    part, chars = [], 0
    for text in texts:
        part.append(code_points(normalized(text or "")))
        chars += len(part[-1])
        if chars >= CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """The benchmark's (id, normalized text) in blocks of ``CHARS_PER_INDEX`` at most."""
    block, chars = [], 0
    for item_id, text in benchmark.select(id_col, text_col).toLocalIterator():
        text = normalized(text or "")
        if block and chars + len(text) > CHARS_PER_INDEX:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield block


def with_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the passages that a text holds with few enough edits.

    An element has the passage's ``item_id``, its fewest ``edits`` and the ``end`` of that
    match in the normalized text (lower case, single blanks).  A passage allows
    ``edit_rate`` edits per character; those with fewer than eight characters never match.
    Null and empty texts, and an empty benchmark, give empty lists.  Equal passages are all
    listed.  All rows and columns of ``docs`` are kept; an own ``leaks`` is replaced.
    """
    item_type = benchmark.schema[item_col].dataType
    leak = T.StructType([T.StructField("item_id", item_type), T.StructField("edits", T.IntegerType()),
                         T.StructField("end", T.LongType())])
    out = docs.withColumn("leaks", F.array().cast(T.ArrayType(leak)))
    for block in passage_blocks(benchmark, item_col, item_text_col):
        out = _add_leaks(out, block, edit_rate, text_col)
    return out


def _add_leaks(docs: DataFrame, block: list, edit_rate: float, text_col: str) -> DataFrame:
    ids = [item_id for item_id, _ in block]
    shared = docs.sparkSession.sparkContext.broadcast(
        PassageIndex([text for _, text in block], edit_rate))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (leaks for part in in_parts(x.as_py() for x in batch.column(text_col))
                     for leaks in shared.value.leaks(part))
            before = batch.column("leaks")
            rows = [old + [{"item_id": ids[i], "edits": edits, "end": end}
                           for i, (edits, end) in sorted(new.items())]
                    for old, new in zip(before.to_pylist(), found)]
            at = batch.schema.get_field_index("leaks")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(rows, before.type), *batch.columns[at + 1:]],
                names=batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)
