"""Pack tokenized documents into training sequences with bounded-space best-fit.

Documents longer than a sequence are cut; every other piece stays whole.  Pieces
that fill a sequence need no search.  The others arrive in hashed order at one
packer per Spark partition, which keeps a fixed number of sequences open.  A
bitset with one bit per amount of free space finds the tightest open sequence in
a few integer operations; when too many are open, the fullest closes first.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import stage_dir

#: Distinct strings whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000
#: Pieces that one packer takes; the number of packers follows the input.
PIECES_PER_PACKER = 100_000

# A blank with white space on both sides belongs to a longer run, which byte-level BPE
# splits as a whole; everywhere else a blank starts a piece that is merged on its own.
_IN_RUN = re.compile(r"\s (?:\s|\Z)")
_STARTS = re.compile(r"(?<=\S) (?=\S)")

_encoders: dict[str, ChunkIds] = {}


class ChunkIds(dict):
    """Little-endian ids by string after a blank; unknown strings are encoded on access."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)

    def encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little")
                        for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if chunk.isascii() and chunk.isalpha():
            found = b"".join(t.id.to_bytes(4, "little")
                             for t in self.tokenizer.model.tokenize("Ġ" + chunk))
        else:
            found = self.encode(" " + chunk)
        self[chunk] = found
        return found

    def of_text(self, text: str) -> bytes:
        first, *rest = _STARTS.split(text) if _IN_RUN.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what exceeds ``size`` tokens.

    Only the first piece of a cut document may be shorter than ``size``.  Returns the id,
    piece (from 0), start (the document's tokens before it), length and the CRC-32 of its
    ids as little-endian unsigned 32-bit numbers.  Null texts count as empty: one piece
    that holds only the end token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    key = hashlib.sha256(spec.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = ChunkIds(shared.value)
        encoder = _encoders[key]
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = (encoder.of_text(text) if text else b"") + end
                total = len(ids) // 4
                stop = (total - 1) % size + 1
                start = piece = 0
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + size, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class OpenSequences:
    """At most ``most`` open sequences of ``size`` tokens, found by their free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free = 0  # bit f is set while a sequence with f free places is open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece: the tightest open sequence, else a new one."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, space = self.made, self.size
            self.made += 1
        if space > length:
            self.by_free[space - length].append(sequence)
            self.free |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return sequence


def pack(pieces: DataFrame, size: int = 2048, open_sequences: int = 4096,
         id_col: str = "doc_id") -> DataFrame:
    """Give each piece of at most ``size`` tokens a ``sequence_id`` and a gapless ``offset``.

    ``pieces`` holds at least the id, ``piece`` and ``length``; all its columns are kept.
    The order of arrival is a hash of id and piece, so packers see the same mix of lengths
    and a repeated task packs alike.  Equal rows are separate pieces.
    """
    packers = 1 + pieces.count() // PIECES_PER_PACKER
    arrival = F.xxhash64(id_col, "piece")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        bins = OpenSequences(size, open_sequences)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return (pieces.repartition(packers, arrival)
            .sortWithinPartitions(arrival, *pieces.columns).mapInArrow(fill, schema))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                   open_sequences: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack ``docs``: the columns of ``token_pieces`` and ``pack``.

    The small table of pieces is written once, so texts are tokenized once.  An empty
    input gives an empty result.
    """
    spark = docs.sparkSession
    stored = stage_dir(spark, "pieces")
    token_pieces(docs, tokenizer_file, size, end_id, id_col, text_col).write.parquet(stored)
    return pack(spark.read.parquet(stored), size, open_sequences, id_col)
