"""Token counts under a BPE vocabulary with word ends, without merging most words.

A vocabulary of this kind drops white space, lower-cases, and cuts a text into
letter runs, single digits and symbol runs that are merged independently.  Many
of those pieces are vocabulary strings themselves.  ``whole_tokens`` proves once,
with the tokenizer, which of them come out as a single token; the workers count
these directly and run merges only for other pieces, once per distinct piece.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

WORD_END = "</w>"
#: Distinct strings whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000

_counters: dict[str, PieceCounts] = {}


def whole_tokens(spec: str) -> frozenset[str]:
    """The word-final vocabulary strings that the merges turn into exactly one token.

    Being in the vocabulary does not suffice: the merges may reach another split first.
    """
    model = Tokenizer.from_str(spec).model
    words = (entry.removesuffix(WORD_END) for entry in json.loads(spec)["model"]["vocab"]
             if entry.endswith(WORD_END))
    return frozenset(word for word in words if word and len(model.tokenize(word)) == 1)


class PieceCounts(dict):
    """Number of tokens by string without blanks; unknown strings are worked out on access."""

    def __init__(self, spec: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t["content"] for t in json.loads(spec).get("added_tokens", [])]
        self.whole = whole

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[chunk] = self.count(chunk)
        return count

    def count(self, chunk: str) -> int:
        if chunk.isascii() and chunk.isalpha():
            return self.merged(chunk.lower())
        if chunk[-1:] in (".", ",") and chunk[:-1].isascii() and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        if any(s in chunk for s in self.special):
            return len(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        text = self.tokenizer.normalizer.normalize_str(chunk)
        return sum(self.merged(piece) for piece, _ in
                   self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def merged(self, piece: str) -> int:
        return 1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece))

    def of_text(self, text: str) -> int:
        """Blanks and line breaks always separate pieces, so what lies between is independent."""
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a BPE model with word ends; only
    Spark's driver reads it.  Begin and end tokens are not added; special strings inside
    a text count as the tokenizer's default has it.  Null and empty texts count 0; null
    ids and repeated rows are kept; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    key = hashlib.sha256(spec.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters[key] = PieceCounts(*shared.value)
        counts = _counters[key]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [counts.of_text(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)
