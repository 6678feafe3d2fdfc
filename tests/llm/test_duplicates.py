"""Joins and repeats against plain Python, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from intervallake.llm import near_duplicates, repeated_text, vector_links
from intervallake.llm.suffix_order import suffix_array

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()


def made_up_texts():
    """Copies with more and more words changed, a repetitive text, and odd rows."""
    random = np.random.default_rng(3)
    base = [WORDS[i] for i in random.integers(0, len(WORDS), 120)]
    rows = [(0, " ".join(base)), (1, " ".join(base).upper()), (2, None), (3, ""), (4, "one two"),
            (5, "One  Two"), (6, "ab" * 400), (7, "\x0b é " + " ".join(base[:70]))]
    for i in range(8, 40):
        copy = list(base)
        for at in random.integers(0, len(copy), i // 6):
            copy[at] = f"w{i}"
        rows.append((i, " ".join(copy)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up_texts()
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("at_once", [1_000_000, 300])
def test_near_duplicates_are_exact(docs, monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", at_once)
    sets = {i: shingles(t) for i, t in made_up_texts()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def compared_sets(spark, monkeypatch, texts):
    """How many sets of shingles are compared exactly."""
    seen, compared = [], near_duplicates._compared

    def counted(docs, members, percent):
        seen.append(members.count())
        return compared(docs, members, percent)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicates(docs).select("component_id").distinct().count()
    assert groups == len(texts)
    return seen[0]


def test_quoting_ties_no_groups_together(spark, monkeypatch):
    texts = [" ".join([f"q{i // 2}.{k}" for k in range(20)] + [f"w{i}.{k}" for k in range(20)]) for i in range(200)]
    assert compared_sets(spark, monkeypatch, texts) == 0


def test_one_passage_in_many_texts_ties_none_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_FREQUENT", 0)
    texts = [" ".join([f"q{k}" for k in range(20)] + [f"w{i}.{k}" for k in range(20)]) for i in range(40)]
    assert compared_sets(spark, monkeypatch, texts) == 0


def test_parity_maps_never_exceed_the_difference():
    random = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(random.integers(0, 400, n).astype(np.uint64)) for n in random.integers(1, 300, 2))
        one, other = near_duplicates.parity_maps(np.r_[a, b], np.array([len(a), len(b)]))
        assert near_duplicates.differing_bits(one, other) <= len(np.setxor1d(a, b))


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (7, b), (7, b), (7, b), (3, c), (2, c + " more"), (None, c), (7, d), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (7, b), (2, c + " more"), (7, d), (None, None), (8, "")])


@pytest.mark.parametrize("at_once", [8_000, 3])
def test_repeated_strings_are_cut_to_the_byte(docs, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "RUNS_AT_ONCE", at_once)
    texts = {i: (t or "").encode() for i, t in made_up_texts()}
    seen = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for row in repeated_text.without_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, x in zip(text, gone) if not x)
        assert (row.n_removed, bytes(row.kept)) == (sum(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_suffix_array_sorts_suffixes():
    random = np.random.default_rng(1)
    for _ in range(500):
        symbols = random.integers(0, random.integers(1, 5), random.integers(0, 40)).tolist()
        assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
            range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("crowded, at_once", [(32, 1 << 21), (4, 100)])
def test_vector_links_match_all_pairs(spark, monkeypatch, crowded, at_once):
    monkeypatch.setattr(vector_links, "CROWDED", crowded)
    monkeypatch.setattr(vector_links, "NUMBERS_AT_ONCE", at_once)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 20))
    vectors = [(centres[i % 12] + random.normal(size=20) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0], [0.0] * 20, [float("nan")] * 20, None, [None] * 20, [1.0, 2.0]]
    rows = vector_links.linked_vectors(spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors[:151])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r.n_links for r in rows}
    assert len(rows) == len(vectors) and all(got[i] == 0 for i in range(151, len(vectors)))
    assert sum(got.values()) >= 0.9 * linked.sum() > 0
    assert all(got[i] <= n for i, n in enumerate(linked.sum(axis=1)))


@pytest.mark.parametrize("at_once", [1 << 21, 4_000])
def test_close_pairs_inside_one_broad_cluster(spark, monkeypatch, at_once):
    monkeypatch.setattr(vector_links, "NUMBERS_AT_ONCE", at_once)
    random = np.random.default_rng(8)
    one = random.normal(size=16) * 2 + random.normal(size=(400, 16)) * 0.9
    vectors = np.concatenate([one, one + random.normal(size=one.shape) * 0.2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    rows = vector_links.linked_vectors(spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), 0.98).collect()
    assert sum(r.n_links for r in rows) >= 0.95 * linked.sum() > 500


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links.linked_vectors(none).count() == 0


@pytest.mark.parametrize("run", [near_duplicates.near_duplicates, repeated_text.without_repeats])
def test_empty_table(docs, run):
    assert run(docs.where("false")).count() == 0
