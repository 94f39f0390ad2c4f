"""Approximate operators against exact answers computed by brute force in Python."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from lexivec.operators.neighbor_lists import neighbor_lists, pairs_to_compare
from lexivec.operators.relations import token_neighbors_approx
from lexivec.operators.vocabulary import top_tokens_approx, vocab_size_approx
from lexivec.sources.chunk_records import CHUNK_SCHEMA

DIM = 16


def test_neighbor_lists_find_most_neighbours_from_few_pairs(spark):
    rng = np.random.default_rng(11)
    n, k = 8000, 10
    # One group of vectors is far larger than the others.
    group = np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 60, n))
    vectors = (rng.normal(size=(60, DIM))[group] + 0.35 * rng.normal(size=(n, DIM))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lists, scored = neighbor_lists(spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vec array<double>"), k)
    got = lists.toPandas()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    worst = np.partition(exact, -k, axis=1)[:, -k]
    assert not got.duplicated(["id", "other"]).any() and (got["id"] != got["other"]).all()
    assert got.groupby("id").size().eq(k).all() and got["id"].nunique() == n
    assert np.allclose(got["score"], exact[got["id"], got["other"]], atol=1e-6)
    assert (got["score"] >= worst[got["id"]] - 1e-6).mean() >= 0.9
    assert scored < 0.3 * n * (n - 1) / 2


def test_pairs_to_compare_are_neighbours_of_neighbours():
    # 1 lists 2 and 3; 2 lists 4; only the link from 2 to 4 is new.  Links are given at their middle vector.
    links = pd.DataFrame(
        [(1, 2, True, False), (1, 3, True, False), (2, 4, True, True), (2, 1, False, False)], columns=["at", "node", "ahead", "fresh"]
    ).assign(part=0)
    ids = np.array([1, 2, 3, 4])
    a, b = pairs_to_compare(links, ids, 2)
    assert list(zip(ids[a], ids[b])) == [(1, 4)]
    a, b = pairs_to_compare(links.assign(fresh=True), ids, 2)
    assert list(zip(ids[a], ids[b])) == [(1, 4), (2, 3)]


def test_tokens_with_equal_and_zero_vectors_get_neighbours(spark):
    rows = [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [1.0, 0.0]), ("d", [0.6, 0.8]), ("z", [0.0, 0.0])]
    tokens = spark.createDataFrame(rows, "token string, vec array<double>")
    got = {(r.token, r.rank): (r.neighbor, round(r.similarity, 6)) for r in token_neighbors_approx(tokens, k=2).collect()}
    assert got == {
        ("a", 1): ("b", 1.0), ("a", 2): ("c", 1.0), ("b", 1): ("a", 1.0), ("b", 2): ("c", 1.0), ("c", 1): ("a", 1.0), ("c", 2): ("b", 1.0),
        ("d", 1): ("a", 0.6), ("d", 2): ("b", 0.6), ("z", 1): ("a", 0.0), ("z", 2): ("b", 0.0),
    }
    assert token_neighbors_approx(tokens.limit(0)).count() == 0


def zipf_chunks(spark, rng):
    # Made-up texts: a Zipf-like word mix with upper case, digits, punctuation and runs too long to count.
    words = [f"w{i}x" for i in range(4000)]
    weights = 1.0 / np.arange(1, len(words) + 1) ** 1.1
    weights /= weights.sum()
    rows = []
    for c in range(300):
        picked = rng.choice(len(words), size=120, p=weights)
        text = " ".join(words[i].upper() if i % 7 == 0 else words[i] for i in picked)
        text += " a " + "z" * 30 + " 42, é-ok"
        rows.append((c % 3, f"d{c % 17}.pdf", c, text, [1.0, 0.0]))
    return spark.createDataFrame(rows, CHUNK_SCHEMA), rows


def python_tokens(text):
    return [t for t in re.findall(r"[a-z0-9]+", text.lower()) if 2 <= len(t) <= 25]


def test_vocab_size_within_two_percent(spark):
    chunks, rows = zipf_chunks(spark, np.random.default_rng(1))
    per_shard = {}
    for shard, _, _, text, _ in rows:
        per_shard.setdefault(shard, []).extend(python_tokens(text))
    per_shard[None] = [t for s in (0, 1, 2) for t in per_shard[s]]
    got = {r.shard: (r.n_tokens, r.n_distinct) for r in vocab_size_approx(chunks).collect()}
    assert set(got) == set(per_shard)
    for shard, toks in per_shard.items():
        n_tokens, n_distinct = got[shard]
        assert n_tokens == len(toks)
        assert abs(n_distinct - len(set(toks))) <= 0.02 * len(set(toks))


def test_top_tokens_within_error_bound(spark):
    chunks, rows = zipf_chunks(spark, np.random.default_rng(2))
    counts = Counter(t for _, _, _, text, _ in rows for t in python_tokens(text))
    n = sum(counts.values())
    got = {r.word: r.freq for r in top_tokens_approx(chunks, k=100).collect()}
    assert len(got) <= 100
    for word, freq in got.items():
        assert abs(freq - counts[word]) <= 0.001 * n
    hundredth = sorted(counts.values(), reverse=True)[99]
    for word, true in counts.items():
        if true > hundredth + 0.002 * n:
            assert word in got
