"""Interpolated modified Kneser-Ney bigram model, counted in Spark and mapped into workers.

Every word and the end of a text is predicted from the word before it.  Equal bigrams are counted
before they are sent, and gathered by the hash of both words, so a frequent word is spread over all
shards; what each shard knows of a word is added up in a second step.  Tables are sorted arrays of
64-bit hashes with their numbers, one file per shard in the checkpoint folder; workers map the files
into memory, so they hold only the pages they use.

All bigrams are kept, also those seen once.  What the discounts take from the bigrams after a word
goes to the lower order, so the probabilities after each word sum to 1.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_dir
from .hashing import batched, by_shard, mix, shard_count, shard_of, unpacked, word_hashes

#: Hashes that stand for the end of a text and for what comes before its first word.
END, START = np.uint64(1), np.uint64(2)
#: Distinct bigrams of single lists of texts that are held, and merged, before they are sent.
BIGRAMS_AT_ONCE = 2_000_000
#: What is known of a word: its occurrences, the different words before it, and the different
#: words after it that follow it once, twice and more often.
FACTS = ("times", "follows", "once", "twice", "often")


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, the token before each, and the number of tokens per text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    current = np.insert(words, ends, END)
    before = np.r_[START, current[:-1]]
    before[before == END] = START
    return current, before, counts + 1


def bigram_key(before: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(0x5851F42D4C957F2D)) ^ current)


def counted(before: np.ndarray, word: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different bigram once: its words and how often it occurs in all."""
    _, first, back = np.unique(bigram_key(before, word), return_index=True, return_inverse=True)
    return before[first], word[first], np.bincount(back, weights=times).astype(np.uint32)


def summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each different key once, with the sums of its numbers."""
    distinct, back = np.unique(keys, return_inverse=True)
    return distinct, [np.bincount(back, weights=c, minlength=len(distinct)).astype(np.int64) for c in columns]


def discounts(times: list[int]) -> list[float]:
    """What to take off counts of 1, 2 and more, from how many items occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(t, 1) for t in times)
    y = n1 / (n1 + 2 * n2)
    rough = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.1), most) for d, most in zip(rough, (0.95, 1.9, 2.85))]


def discounted(counts: np.ndarray, off: list[float]) -> np.ndarray:
    return counts - np.array([0, *off])[np.minimum(counts, 3).astype(np.int64)]


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def store(folder: str, keys: np.ndarray, *columns: np.ndarray) -> str:
    """Write a table sorted by key; a repeated task writes another file, so none is torn."""
    system, path = _filesystem(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.table"
    order = np.argsort(keys)
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(keys[order].tobytes())
        for column in columns:
            out.write(column[order].astype(np.float32).tobytes())
    return name


@dataclass
class HashTable:
    """Sorted hash arrays in files by shard: (name, rows) each, with some columns of numbers."""

    folder: str
    files: dict[int, tuple[str, int]]
    shards: int
    columns: int
    opened: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def shard(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.opened:
            name, rows = self.files[number]
            system, path = _filesystem(self.folder)
            if isinstance(system, fs.LocalFileSystem):
                data = np.memmap(f"{path}/{name}", np.uint8, "r")
            else:
                # The copy has no name, so it goes when the worker does.
                with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
                    while block := source.read(1 << 24):
                        copy.write(block)
                    copy.flush()
                    data = np.memmap(copy, np.uint8, "r")
            self.opened[number] = (data[:8 * rows].view(np.uint64),
                                   data[8 * rows:].view(np.float32).reshape(self.columns, rows))
        return self.opened[number]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The columns for each key; 0 where a key is absent."""
        distinct, back = np.unique(keys, return_inverse=True)
        found = np.zeros((self.columns, len(distinct)), np.float32)
        shard = shard_of(distinct, self.shards).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for number in self.files:
            mine = order[bounds[number]:bounds[number + 1]]
            if len(mine):
                stored, values = self.shard(number)
                at = np.minimum(np.searchsorted(stored, distinct[mine]), len(stored) - 1)
                hit = stored[at] == distinct[mine]
                found[:, mine[hit]] = values[:, at[hit]]
        return found[:, back]


@dataclass
class BigramModel:
    """Tables of words (``FACTS``) and bigrams (count)."""

    words: HashTable
    bigrams: HashTable
    texts: int
    tokens: int
    vocabulary: int
    bigram_kinds: int
    word_discounts: list[float]
    bigram_discounts: list[float]
    spared: float  # what the discounts leave to unknown words

    def chances(self, before: np.ndarray, current: np.ndarray) -> np.ndarray:
        """The probability of each current word after the one before it."""
        follows = self.words.get(current)[1].astype(np.float64)
        even = self.spared / (self.vocabulary + 1)
        lower = np.maximum(discounted(follows, self.word_discounts), 0) / max(self.bigram_kinds, 1) + even
        context = self.words.get(before).astype(np.float64)
        seen = np.where(before == START, self.texts, context[0])
        known = np.maximum(seen, 1)
        bigram = discounted(self.bigrams.get(bigram_key(before, current))[0], self.bigram_discounts)
        rest = np.where(seen > 0, np.array(self.bigram_discounts) @ context[2:] / known, 1)
        return bigram / known + rest * lower

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-half unigram score and model score (log10)."""
        current, before, counts = tokens(texts)
        count = self.words.get(current)[0].astype(np.float64)
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
        score = np.log10(np.maximum(self.chances(before, current), 1e-30))
        firsts = np.cumsum(counts) - counts
        return (counts, np.add.reduceat((count > 0).astype(np.int64), firsts),
                np.add.reduceat(base, firsts), np.add.reduceat(score, firsts))


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Count all texts of ``docs``; null texts are empty and consist of their end alone."""
    spark, shards = docs.sparkSession, shard_count(docs, text_col)
    folder = stage_dir(spark, "language-model")

    def sent(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before, word, times = counted(*map(np.concatenate, zip(*waiting)))
        rows = [(s, *cells[1:]) for s, cells in by_shard(bigram_key(before, word), shards, before, word, times)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
            names=["shard", "before", "word", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            for part in batched(x.as_py() for x in batch.column(0)):
                word, before, _ = tokens(part)
                waiting.append(counted(before, word, np.ones(len(word))))
                if sum(len(w[0]) for w in waiting) >= BIGRAMS_AT_ONCE:
                    yield sent(waiting)
                    waiting = []
        if waiting:
            yield sent(waiting)

    def gather(table: pa.Table) -> pa.Table:
        """Store a shard's bigrams; pass on how many occur 1 to 4 times, and its share of each word's facts."""
        before, word, times = counted(unpacked(table, "before", np.uint64), unpacked(table, "word", np.uint64),
                                      unpacked(table, "times", np.uint32))
        name = store(f"{folder}/bigrams", bigram_key(before, word), times)
        none = np.zeros(len(times))
        keys, facts = summed(np.r_[word, before], [
            np.r_[times, none], np.r_[none + 1, none], *(np.r_[none, x] for x in (times == 1, times == 2, times > 2))])
        rows = [{"shard": s} | dict(zip(("key", *FACTS), cells))
                for s, cells in by_shard(keys, shards, *(f.astype(np.uint32) for f in facts))]
        rows.append({"shard": table.column("shard")[0].as_py(), "name": name, "rows": len(times),
                     "few": [int((times == n).sum()) for n in range(1, 5)]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("shard", pa.int64()), *((c, pa.binary()) for c in ("key", *FACTS)), ("name", pa.string()),
            ("rows", pa.int64()), ("few", pa.list_(pa.int64()))]))

    def add(table: pa.Table) -> pa.Table:
        """Store all facts of a shard's words, and count the words that follow 1 to 4 others."""
        keys, facts = summed(unpacked(table, "key", np.uint64), [unpacked(table, c, np.uint32) for c in FACTS])
        times, follows = facts[:2]
        return pa.table({
            "shard": [table.column("shard")[0].as_py()], "name": [store(f"{folder}/words", keys, *facts)],
            "rows": [len(keys)], "tokens": [int(times.sum())], "words": [int((times > 0).sum())],
            "few": [[int((follows == n).sum()) for n in range(1, 5)]], "more": [int((follows > 2).sum())]})

    stored, cells = f"{folder}/gathered", ", ".join(f"{c} binary" for c in ("key", *FACTS))
    (docs.select(text_col).mapInArrow(count, "shard int, before binary, word binary, times binary")
     .groupBy("shard").applyInArrow(gather, f"shard bigint, {cells}, name string, rows bigint, few array<bigint>")
     .write.parquet(stored))
    gathered = spark.read.parquet(stored)
    bigrams = gathered.where("name is not null").select("shard", "name", "rows", "few").collect()
    words = (gathered.where("name is null").select("shard", "key", *FACTS).groupBy("shard").applyInArrow(
        add, "shard bigint, name string, rows bigint, tokens bigint, words bigint, few array<bigint>, more bigint")
        .collect())
    bigram_few, word_few = ([sum(r["few"][i] for r in rows) for i in range(4)] for rows in (bigrams, words))
    word_off = discounts(word_few)
    kinds = sum(r["rows"] for r in bigrams)
    taken = word_few[0] * word_off[0] + word_few[1] * word_off[1] + sum(r["more"] for r in words) * word_off[2]

    def table(name: str, rows: list, columns: int) -> HashTable:
        return HashTable(f"{folder}/{name}", {r["shard"]: (r["name"], r["rows"]) for r in rows if r["rows"]},
                         shards, columns)

    return BigramModel(
        table("words", words, len(FACTS)), table("bigrams", bigrams, 1), docs.count(),
        sum(r["tokens"] for r in words), sum(r["words"] for r in words), kinds, word_off,
        discounts(bigram_few), taken / kinds if kinds else 1.0)


def text_scores(docs: DataFrame, model: BigramModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    Scores are log10 probabilities of the whole text with its end; perplexity is
    10 ** (-score / n_tokens).  ``base_score`` is an add-half unigram model over the same counts.
    Null texts are empty.  Repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(part) for part in batched(x.as_py() for x in batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                    names=[id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
