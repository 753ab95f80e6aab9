"""Line, document and vector deduplication against brute force on small tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adtrail.llm import simhash
from adtrail.llm.lines import LineParams, drop_repeated_lines
from adtrail.llm.vectors import near_vectors

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike".split()
ODD = [None, "", " ", "\n\n", "one", "Ünïcödé 日本", "word " * 30_000]


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


def _components(ids, linked):
    roots = {i: i for i in ids}

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        roots[b] = a
    return {i: root(i) for i in ids}


def test_repeated_lines_stay_only_in_the_largest_document(spark, documents):
    rnd = random.Random(5)
    shared = [" ".join(rnd.choices(WORDS, k=6)) for _ in range(6)]
    rows = [(i, "\n".join(rnd.choice([*shared, f" {shared[0].upper()}\t", "short", "", f"only here {i} " * 2])
                          for _ in range(rnd.randrange(9)))) for i in range(60)]
    rows += [(100 + i, text) for i, text in enumerate(ODD)]

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    table = documents(rows).withColumns({"docs": F.lit(1), "keeper": F.lit(2)})  # names used inside
    for batches in (1, 5):
        got = drop_repeated_lines(table, "doc_id", "text", LineParams(batches=batches))
        assert {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in got.collect()} == expected
        assert set(table.columns) < set(got.columns)
    assert drop_repeated_lines(table.limit(0), "doc_id", "text").count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in [*ODD[:-1], "The cat sat on the mat", "a b c d a b c d a b c d"]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % 2**64 == expected


@pytest.mark.parametrize("portion", [simhash.PORTION, 40])
def test_fingerprints_within_the_distance_are_grouped(spark, monkeypatch, portion):
    monkeypatch.setattr(simhash, "PORTION", portion)
    rnd = random.Random(2)
    prints = [rnd.getrandbits(64) for _ in range(150)] + [0, 0]
    for _ in range(350):  # near copies of earlier ones, many of them of the first
        near = rnd.choice([prints[0], rnd.choice(prints)])
        for bit in rnd.sample(range(64), rnd.randrange(7)):
            near ^= 1 << bit
        prints.append(near)
    linked = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    rows = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "doc_id long, print long")
    got = {r.doc_id: r.component_id for r in simhash.near_copies(rows, "doc_id", "print", 4).collect()}
    assert got == _components(range(len(prints)), linked)
    assert simhash.near_copies(rows.limit(0), "doc_id", "print", 4).count() == 0


def test_vectors_are_linked_by_cosine(spark, monkeypatch):
    monkeypatch.setattr("adtrail.llm.vectors.PIECE", 8)
    monkeypatch.setattr("adtrail.llm.vectors.INTERVAL_BYTES", 1024)
    monkeypatch.setattr("adtrail.llm.vectors.LEAF", 4)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 6))
    vectors = [(centres[i % 8] + rng.normal(size=6) * 0.3).tolist() for i in range(280)]
    vectors += [vectors[0]] * 20 + [(2 * np.array(vectors[1])).tolist()]
    unusable = [None, [], [0.0] * 6, [float("nan")] + [1.0] * 5, [None] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    groups = _components(range(len(vectors)), np.argwhere(near).tolist())
    expected = {i: (int(near[i].sum()), groups[i], groups[i] == i) for i in groups}
    expected |= {1000 + i: (0, 1000 + i, True) for i in range(len(unusable))}
    rows = [*enumerate(vectors), *enumerate(unusable, 1000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table, "vec_id", "embedding", 0.9).collect()}
    assert got == expected
    assert near_vectors(table.limit(0), "vec_id", "embedding", 0.9).count() == 0


def test_vectors_of_several_lengths_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr("adtrail.llm.vectors.PIECE", 4)
    monkeypatch.setattr("adtrail.llm.vectors.INTERVAL_BYTES", 0)
    monkeypatch.setattr("adtrail.llm.vectors.FAN", 2)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=size).tolist() for size in (2, 3, 5, 8) for _ in range(20)]
    vectors += [(np.array(v) + 1e-3).tolist() for v in vectors]
    linked = []
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b):
                linked.append((i, j))
    groups = _components(range(len(vectors)), linked)
    counts = Counter(i for pair in linked for i in pair)
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, "vec_id", "embedding", 0.9).collect()}
    assert got == {i: (counts[i], groups[i]) for i in groups}


def test_vectors_without_a_key_are_kept_and_never_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (None, [0.0, 1.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in near_vectors(table, "vec_id", "embedding", 0.9).collect()]
    assert sorted(got, key=str) == [(1, 1, 1, True), (2, 1, 1, False), *[(None, 0, None, True)] * 3]
