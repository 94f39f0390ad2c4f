"""Results worked out by hand for chunking, shard numbers, tokenisers and token vectors."""

import pytest
from lexivec.functions.text import search_terms, stat_tokens
from lexivec.functions.vectors import l2_normalize
from lexivec.operators.relations import word_analogy
from lexivec.operators.token_vectors import token_vectors

CHUNKS = "shard int, doc_id string, chunk_id int, text string, vec array<float>"


def test_tokenisers(spark):
    df = spark.createDataFrame([("Fix-inducing don't 3.14 foo_bar U.S.A. Größe a AST?",)], "text string")
    row = df.select(stat_tokens("text").alias("stat"), search_terms("text").alias("search")).first()
    assert row.stat == "fix inducing don 14 foo bar gr ast".split()
    assert row.search == "fix inducing don't 3.14 foo_bar u.s.a größe a ast".split()


def test_token_vectors_weigh_occurrences(spark):
    chunks = spark.createDataFrame([(0, "a", 0, "bug bug fix", [1.0, 0.0]), (0, "a", 1, "fix code", [0.0, 1.0]),
                                    (0, "b", 0, "bug test code code", [0.6, 0.8])], CHUNKS)
    vectors = token_vectors(chunks, 2)
    got = {r.token: r.vec for r in vectors.collect()}
    assert got["bug"] == pytest.approx([0.866667, 0.266667], abs=1e-6)
    assert got["code"] == pytest.approx([0.4, 0.866667], abs=1e-6)
    triplets = spark.createDataFrame([(1, "bug", "fix", "code")], "triplet_id bigint, a string, b string, c string")
    best = word_analogy(vectors, triplets, 2).first()
    assert (best.predicted, best.score) == ("test", pytest.approx(0.972082, abs=1e-6))


def test_unit_length_keeps_zero_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    assert [r[0] for r in df.select(l2_normalize("v")).collect()] == [[0.6, 0.8], [0.0, 0.0]]
