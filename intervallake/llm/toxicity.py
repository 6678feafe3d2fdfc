"""Toxicity by compression distance: which of two zstandard dictionaries fits a text better.

The ordinary dictionary is trained on ordinary text.  The toxic dictionary is the same
one, extended by one trained on the words that are far more common in toxic texts, so
the two agree on all other text and differ in length only where toxic wording occurs.
Every text is compressed in short windows with both; a logistic threshold on the savings,
calibrated on texts that the dictionaries have not seen, gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_WORDS = 8
LEVEL = 3
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 4_096
#: Windows of ordinary text that train the ordinary dictionary.
ORDINARY_WINDOWS = 60_000
#: A word marks toxic text if it is in this share of the toxic texts, and this many times
#: as common there as in ordinary ones.
LEAST_SHARE, LEAST_RATIO, LEAST_TEXTS = 0.02, 30, 4


def windows(text: str) -> Iterator[bytes]:
    """Lower-cased runs of words, each between blanks; an empty text has none."""
    words = text.lower().split()
    for i in range(0, len(words), WINDOW_WORDS):
        yield f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode()


def marking_words(toxic: list[str], ordinary: list[str]) -> dict[str, int]:
    """Words that mark toxic texts, with the number of toxic texts that hold them."""
    inside, outside = Counter(), Counter()
    for counts, texts in ((inside, toxic), (outside, ordinary)):
        for text in texts:
            counts.update(set(text.lower().split()))
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    ratio = LEAST_RATIO * len(toxic) / max(1, len(ordinary))
    return {w: n for w, n in inside.items() if n >= least and n > ratio * (outside[w] + 1)}


def trained(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Two dictionaries of one size and the weights of the savings between them."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_checksum=False,
            write_content_size=False, write_dict_id=False)

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Per text: 1, and the largest, mean and summed savings in bytes, and their share."""
        plain, marked = self.compressor(self.ordinary), self.compressor(self.toxic)
        rows = []
        for text in texts:
            saved = np.array([len(plain.compress(w)) - len(marked.compress(w))
                              for w in windows(text)] or [0])
            gain = np.maximum(saved - 1, 0)
            rows.append((1.0, min(saved.max(), 20) / 4, saved.mean(), np.log1p(gain.sum()),
                         gain.sum() / len(saved) ** 0.5 / 4, (saved > 2).mean() * 4))
        return np.array(rows).reshape(len(rows), 6)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the constant is not penalized."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the others.

    With no texts, or one label only, the score is about the same for every text.
    """
    learn = [(t, y) for i, (t, y) in enumerate(zip(texts, toxic)) if i % 3]
    bad, good = [t for t, y in learn if y], [t for t, y in learn if not y]
    marks = marking_words(bad, good)
    # Every so many windows, without holding all of them.
    every = 1 + sum(-(-len(text.split()) // WINDOW_WORDS) for text in good) // ORDINARY_WINDOWS
    base = trained(ORDINARY_BYTES, list(islice((w for text in good for w in windows(text)), 0, None, every)))
    extra = trained(TOXIC_BYTES, [f" {w} ".encode() for text in bad
                                  for w in text.lower().split() if w in marks])
    model = ToxicityModel(bytes(len(extra)) + base, extra + base, np.zeros(6))
    rest = slice(0, None, 3)
    model.weights = logistic(model.features(texts[rest]), np.array(toxic[rest], dtype=float))
    return model


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic", most: int = 12_000, most_chars: int = 100_000_000) -> ToxicityModel:
    """Fit on at most ``most`` labelled texts of at most ``most_chars`` characters in all.

    Texts are taken whole, in the order of a hash of their ids.  They are chosen by ids and
    lengths, and only those chosen are fetched.  Rows without id, text or label are left out.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.length(text_col).alias("size")).where("size is not null")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("y is not null")
    first = sizes.join(known, "id").orderBy(F.xxhash64("id"), "id", "size", "y").limit(most).collect()
    chosen = {r.id: r.y for r, chars in zip(first, accumulate(r["size"] for r in first)) if chars <= most_chars}
    ids = docs.sparkSession.createDataFrame(list(chosen.items()), known.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).where("t is not null")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        model = fit([t for _, _, t in rows], [y for _, y, _ in rows])
        yield pa.RecordBatch.from_pylist([{
            "ordinary": model.ordinary, "toxic": model.toxic, "weights": model.weights.tolist()}])

    # The bounded sample goes to one task, and the driver sees the model only.
    rows = texts.join(F.broadcast(ids), "id").select("id", "y", "t").limit(most).repartition(1)
    found = rows.mapInArrow(train, "ordinary binary, toxic binary, weights array<double>").first()
    return ToxicityModel(bytes(found.ordinary), bytes(found.toxic), np.array(found.weights)) if found else fit([], [])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` between 0 and 1 for every row, over its whole text.

    Null texts score as empty ones.  All columns and repeated rows are kept; an own column
    ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(t or "" for t in batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "toxicity"])

    source = docs.select(*kept)
    return source.mapInArrow(
        score, T.StructType([*source.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def fold(id_col: str, folds: int = 5) -> Column:
    """A fixed fold per id: the CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
