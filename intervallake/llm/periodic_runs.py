"""Find stretches of a text that repeat with a fixed period, such as looped phrases.

A run is a stretch of words with smallest period q that no neighbouring word extends.  At every
dyadic scale the text is cut into blocks, short enough for one of them to lie in each run's part
that recurs one period later.  The squared differences between a block and every place of the
window behind it come from one exact integer convolution; where their sum is zero the block
occurs again, and the distance is a candidate period.  Comparing the words around both
occurrences extends it to the whole run.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .hashing import batched

#: Shortest run in words; a run also holds its period at least twice.
LEAST_WORDS = 12
#: Words of the smallest block.  A run of 12 words or more holds one of them together with its
#: next occurrence, whatever its period, and so do longer runs at their scale.
SMALLEST_BLOCK = 3
#: A prime whose multiplicative group has 2**30 among its orders, and a generator of the group.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
#: Numbers that are transformed at once.
NUMBERS_AT_ONCE = 2**19

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])

_P = np.uint64(PRIME)


@functools.lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.r_[powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P]
    return powers


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below twice the prime, modulo the prime; what is too small wraps around to a large number."""
    return np.minimum(values, values - _P)


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        out = np.empty_like(pairs)
        out[:, :, 0] = _reduced(low + high)
        out[:, :, 1] = _reduced(low + _P - high) * _roots(2 * half, False) % _P
        rows, half = out, half // 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` is given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % _P
        out = np.empty_like(pairs)
        out[:, :, 0] = _reduced(low + high)
        out[:, :, 1] = _reduced(low + _P - high)
        rows, half = out, 2 * half
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks and distances in [``low``, ``high``) at which they occur again.

    Words are numbers, compared by a remainder that is small enough for the sum of squared
    differences to stay below the prime; so different words may agree, but none is missed.
    """
    places = high - low
    width = places + block - 1
    size = 1 << (width - 1).bit_length()
    small = np.r_[words % int((PRIME / block) ** 0.5), np.zeros(high + block, words.dtype)]
    found = []
    for at in range(0, len(starts), max(1, NUMBERS_AT_ONCE // size)):
        first = starts[at:at + max(1, NUMBERS_AT_ONCE // size)]
        blocks = small[first[:, None] + np.arange(block)]
        windows = small[first[:, None] + low + np.arange(width)]
        turned = np.zeros((len(first), size), np.uint64)
        turned[:, -np.arange(block)] = blocks
        padded = np.zeros((len(first), size), np.uint64)
        padded[:, :width] = windows
        product = inverse_transform(transform(turned) * transform(padded) % _P)[:, :places].astype(np.int64)
        sums = np.cumsum(np.pad(windows ** 2, ((0, 0), (1, 0))), axis=1)
        difference = (blocks ** 2).sum(axis=1)[:, None] + sums[:, block:] - sums[:, :-block] - 2 * product
        row, place = np.nonzero(difference == 0)
        found.append((first[row], place + low))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, distances = (np.concatenate(c) for c in zip(*found))
    inside = starts + distances + block <= len(words)
    return starts[inside], distances[inside]


def agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many first elements of two arrays are equal, looking at ever larger pieces."""
    done, step, most = 0, 32, min(len(one), len(other))
    while done < most:
        differ = one[done:done + step][:most - done] != other[done:done + step][:most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


class Cover:
    """For every word, the end and the period of a known run around it."""

    def __init__(self, size: int):
        self.end, self.period = np.zeros(size, np.int64), np.ones(size, np.int64)

    def put(self, start: int, end: int, period: int, wider: bool) -> None:
        part = slice(start, end)
        new = self.end[part] < end if wider else self.end[part] == 0
        self.end[part][new], self.period[part][new] = end, period

    def explains(self, starts: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Whether a distance is a multiple of the period of a run that holds both ends of it."""
        return (self.end[starts] >= starts + distances) & (distances % self.period[starts] == 0)


def runs_of(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a sequence of numbers, by start, then period.

    ``longest`` bounds the length of a run: many texts can follow each other, if they have no
    number in common.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]

    runs: dict[tuple[int, int], int] = {}
    nearest, widest = Cover(len(words)), Cover(len(words))
    block, low = SMALLEST_BLOCK, 1
    while 2 * low <= longest:
        high = 4 * block - 1
        # A block can only occur again within the window if each of its words does.
        farthest = again[:len(words) // block * block].reshape(-1, block).max(axis=1)
        starts = np.flatnonzero(farthest < high) * block
        # Inside a run of a shorter period, only multiples of that period occur.
        known = (widest.end[starts] >= starts + high + block) & (widest.period[starts] <= block)
        starts, distances = occurrences(words, starts[~known], block, low, high)
        new = ~(nearest.explains(starts, distances) | widest.explains(starts, distances))
        seen: dict[int, int] = {}
        for at, distance in zip(starts[new].tolist(), distances[new].tolist()):
            if at < seen.get(distance, 0):
                continue
            end = at + agreeing(words[at:], words[at + distance:])
            before = words[:at + distance][::-1]
            start = at - agreeing(before[distance:], before)
            seen[distance] = max(end, at + 1)
            length = end - start + distance
            if length >= max(LEAST_WORDS, 2 * distance):
                key = (start, length)
                runs[key] = min(distance, runs.get(key, distance))
                nearest.put(start, start + length, distance, wider=False)
                widest.put(start, start + length, distance, wider=True)
        block, low = 2 * block, high
    return sorted((start, length, period) for (start, length), period in runs.items())


def text_runs(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and its words but for those that repeat a run's first period."""
    split = [text.split() for text in texts]
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(w, len(number)) for words in split for w in words], np.int64)
    lengths = np.array([len(words) for words in split])
    firsts = np.cumsum(lengths) - lengths
    found = runs_of(numbers + np.repeat(np.arange(len(split)), lengths) * (len(number) + 1), int(lengths.max()))
    owners = np.searchsorted(firsts + lengths, [start for start, _, _ in found], side="right").tolist()
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for owner, (start, length, period) in zip(owners, found):
        runs.setdefault(owner, []).append((start - int(firsts[owner]), length, period))
    for i, words in enumerate(split):
        kept, end = [], 0
        for first, last in sorted((start + period, start + length) for start, length, period in runs.get(i, [])):
            kept += words[end:first]
            end = max(end, last)
        yield runs.get(i, []), b" ".join(kept + words[end:])


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each text, and ``collapsed``, the text without repeats.

    A run has ``length`` words from word ``start`` on, counted from 0, and the smallest period
    ``period``; it has 12 words and two periods at least.  Runs come by start, then period.
    ``collapsed`` has the words of the text that no run repeats, joined by single spaces.  A
    null text has no words.  All rows and columns are kept, but for own columns of these two
    names, which are replaced.
    """
    source = docs.select(*(c for c in docs.columns if c not in ("runs", "collapsed")))
    names = [*source.columns, "runs", "collapsed"]
    run = pa.struct([(n, pa.int64()) for n in RUN.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for texts in batched(batch.column(text_col).to_pylist()) for row in text_runs(texts)]
            runs = [[dict(zip(RUN.names, r)) for r in runs] for runs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, pa.list_(run)), pa.array([t.decode() for _, t in found], pa.string())],
                names=names)

    return source.mapInArrow(search, T.StructType([
        *source.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))
