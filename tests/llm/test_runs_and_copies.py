"""Equal texts and periodic runs against plain Python, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from intervallake.llm import exact_copies, periodic_runs

WHITE = " \t\n\v\f\r"


def spaced_rows():
    """Equal texts with other white space, a large group, empty texts, rows without an id and a repeated row."""
    rows = [(i, f"word {i % 7}" + " " * (i % 3)) for i in range(60)]
    rows += [(100 + i, "the same line") for i in range(200)]
    rows += [(500, None), (501, ""), (502, WHITE), (503, " "), (504, "  "), (None, "alone"), (505, "a\tlone"),
             (506, "once"), (507, "twice"), (507, "twice")]
    return rows


@pytest.mark.parametrize("filter_bytes", [2**20, 128])
def test_equal_texts(spark, filter_bytes):
    rows = spaced_rows()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, row long, digest string")
    groups = {}
    for i, text in rows:
        stripped = "".join(c for c in text or "" if c not in WHITE)
        groups.setdefault(hashlib.sha256(stripped.encode()).hexdigest(), []).append((-len(text or ""), i is None, i))
    expected = []
    for digest, members in groups.items():
        first = min(members)
        members.remove(first)
        expected.append((first[2], first[2], len(members) + 1, True, digest))
        expected += [(i, first[2], len(members) + 1, False, digest) for _, _, i in members]
    got = [tuple(r) for r in exact_copies.exact_copies(docs, filter_bytes=filter_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_single_texts_are_not_grouped(spark):
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat('text ', if(id < 10, 0, id)) as text").cache()
    digests = exact_copies.text_digests(docs, "doc_id", "text").cache()
    marked = exact_copies.mark_repeats(digests, 5_000, 2**20)
    assert marked.count() == 5_000
    assert marked.where("possible and id < 10").count() == 10
    assert marked.where("possible").count() < 100


def test_no_texts_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.exact_copies(empty).count() == 0
    assert periodic_runs.with_runs(empty).count() == 0


def plain_runs(words):
    """Every run by comparing all pairs of words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(12, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    words = [f"w{draw.randrange(draw.choice([1, 2, 3, 30]))}" for _ in range(draw.randrange(110))]
    if words and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = draw.randint(1, 1 + (len(words) - start) // 2)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        words[draw.randrange(len(words))] = "other"
    return words


def test_runs_and_collapsed_texts(spark):
    draw = random.Random(5)
    texts = [made_up_words(draw) for _ in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(w), "own") for i, w in enumerate(texts)] + [(400, None, None)],
                                 "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert len(got) == 401 and got[400].runs == [] and got[400].collapsed == ""
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        kept = [w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs)]
        assert got[i].collapsed == " ".join(kept)


@pytest.mark.parametrize("words, runs", [
    ([7] * 100_000, [(0, 100_000, 1)]),
    (list(range(999)) * 50, [(0, 999 * 50, 999)]),
    ([*range(5_000), *range(5_000), 1], [(0, 10_000, 5_000)]),
])
def test_long_runs(words, runs):
    assert periodic_runs.runs_of(np.array(words), len(words)) == runs


def test_transform_multiplies_exactly():
    numbers = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 2, 16), np.uint64)
    one, other = numbers[:, 0], numbers[:, 1]
    got = periodic_runs.inverse_transform(
        periodic_runs.transform(one) * periodic_runs.transform(other) % np.uint64(periodic_runs.PRIME))
    for a, b, c in zip(one.tolist(), other.tolist(), got.tolist()):
        assert c == [sum(a[i] * b[(k - i) % 16] for i in range(16)) % periodic_runs.PRIME for k in range(16)]
