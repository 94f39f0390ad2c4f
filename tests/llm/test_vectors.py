"""Hard negatives and vector codes against brute force on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexivec.llm import hard_negatives, vector_codes
from lexivec.llm.hard_negatives import mine_negatives, multiply
from lexivec.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, code string"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with ties, a frequent label, nulls, and components that are missing or not finite."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(int(i), int(min(rng.integers(0, 9), 4)), (centres[i % 6] + rng.normal(size=16) * 0.4).round(2).tolist(), "x", None)
            for i in range(400)]
    rows += [(400 + i, 4, rows[50][2], None, "y") for i in range(30)]
    odd = [[None] + [0.5] * 15, [math.nan] + [0.5] * 15, [math.inf] + [0.5] * 15, [], [1.0] * 11, [0.0] * 16, None]
    return rows + [(500 + i, 3, vector, None, None) for i, vector in enumerate(odd)] + [(550, None, [1.0] * 16, None, None)]


def usable(vectors, scale):
    """The vectors that count, as whole numbers."""
    good = [row for row in vectors if row[2] is not None and all(x is not None and math.isfinite(x) for x in row[2])]
    whole = lambda v: [math.floor(scale * float(np.float32(x))) for x in v] + [0] * (16 - len(v))
    return [(row[0], row[1], whole(row[2])) for row in good]


def test_recursive_product_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (9, 7, 13), (40, 33, 17), (64, 64, 64), (0, 5, 3)]:
        a = rng.integers(-(2**20), 2**20, shape[:2])
        b = rng.integers(-(2**30), 2**30, shape[1:])
        assert (multiply(a, b, leaf=4) == a @ b).all()


def mined(vectors):
    rows = [row for row in usable(vectors, 256) if row[1] is not None]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    result = []
    for anchor in (row for row in rows if row[0] % 50 == 0):
        ranked = sorted(((-score(anchor, row), row[0], row[1]) for row in rows if row[0] != anchor[0]))
        for own, positive, _ in [row for row in ranked if row[2] == anchor[1]][:5]:
            fits = [row for row in ranked if row[2] != anchor[1] and 50 * -own <= 100 * -row[0] <= 95 * -own]
            result += [(anchor[0], positive, rank, row[1], -own, -row[0]) for rank, row in enumerate(fits[:3], 1)]
    return sorted(result)


@pytest.mark.parametrize("blocks", [(16_384, 32_768), (4, 90)])
def test_negatives_equal_brute_force(spark, vectors, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", blocks[1])
    table = spark.createDataFrame(vectors + vectors[:60], SCHEMA)  # the first rows stand there twice
    found = mine_negatives(table, F.col("vec_id") % 50 == 0)
    expected = mined(vectors)
    assert len(expected) > 40 and sorted(map(tuple, found.collect())) == expected


def test_negatives_of_small_tables(spark, vectors):
    for rows in ([], vectors[:1], vectors[50:52]):
        assert mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0


def compressed(vectors, n_parts=8, n_entries=16, rounds=6):
    rows = sorted(usable(vectors, 4096))
    size = 16 // n_parts
    cut = lambda row, p: row[2][p * size : (p + 1) * size]
    books = [[cut(row, p) for row in rows[:n_entries]] for p in range(n_parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for row in rows:
                own[nearest(cut(row, p), book)[1]].append(cut(row, p))
            books[p] = [[sum(x) // len(parts) for x in zip(*parts)] if parts else entry for parts, entry in zip(own, book)]
    coded = {row[0]: [nearest(cut(row, p), books[p]) for p in range(n_parts)] for row in rows}
    return {i: ([k for _, k in parts], sum(d for d, _ in parts)) for i, parts in coded.items()}, books


def test_codes_equal_brute_force(spark, vectors):
    for rows in (vectors, vectors[:7], vectors[-3:-2]):
        coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
        expected, expected_books = compressed(rows)
        assert {row.vec_id: (row.code, row.error) for row in coded.collect()} == expected
        assert books.tolist() == expected_books
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_pivots_save_distances():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4000, 4000, (16, 8))
    parts = entries[rng.integers(0, 16, 500)] + rng.integers(-300, 300, (500, 8))
    pivots = entries[::4]
    to_pivots = np.sqrt(((parts[:, None] - pivots) ** 2).sum(axis=2))
    place, least, computed = nearest_entries(parts, to_pivots, pivots, entries)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (place == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()
    assert computed < every.size / 4
    assert vector_codes.PIVOTS == 4
