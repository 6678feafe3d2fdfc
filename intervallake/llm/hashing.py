"""Hashes of words and word runs for whole batches of texts, and packed rows to shuffle them.

A corpus has a hundred times more words than Spark rows should carry one by one, so hashes
travel as binary arrays: one row for each batch and shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text hashed at once; a longer text is hashed alone.
BYTES_AT_ONCE = 2_000_000
#: Characters of text for each shard, so that a shard fits a worker at any corpus size.
CHARS_PER_SHARD = 8_000_000

_random = np.random.default_rng(20_240_101)
_BYTE = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RADIX = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, r, r^2, ... modulo 2^64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n - 1, 0), _RADIX, np.uint64)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts in order, and the number of words of each text.

    A word is a run of bytes other than blanks and ASCII white space; the letters A-Z
    count as lower case.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(np.diff(np.r_[True, space].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = ends - starts
    inside = np.flatnonzero(~space)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(firsts, lengths)
    values = _BYTE[joined[inside]] * powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def batched(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about ``BYTES_AT_ONCE``; null is empty and no text is cut."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= BYTES_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def shard_count(docs: DataFrame, text_col: str) -> int:
    """Shards for the hashes of a corpus; they grow with its text."""
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    return int(max(12, chars // CHARS_PER_SHARD))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash.  Hashes are mixed anew, as those chosen for being small crowd together."""
    return ((mix(hashes ^ np.uint64(_RADIX)) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def by_shard(hashes: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Split parallel arrays by the shard of their hash: (shard, the arrays' bytes)."""
    shard = shard_of(hashes, shards)
    order = np.argsort(shard.astype(np.uint16 if shards < 65_536 else np.int64), kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    ordered = [c[order] for c in (hashes, *columns)]
    for s in np.flatnonzero(np.diff(bounds)):
        yield int(s), [c[bounds[s]:bounds[s + 1]].tobytes() for c in ordered]


def unpacked(table, column: str, dtype) -> np.ndarray:
    """One array from the binary cells of an Arrow column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)
