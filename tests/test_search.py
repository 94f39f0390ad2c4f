import re

import pytest
from pyspark.sql import functions as F

from lexivec.functions.text import query_terms, search_terms
from lexivec.operators import search as S
from lexivec.operators.search import build_postings, quantized_length


def small_corpus(spark):
    rows = [
        (0, "a", 0, "bug bug fix", [1.0, 0.0]),
        (0, "a", 1, "fix code", [0.0, 1.0]),
        (0, "b", 0, "bug test code code", [0.6, 0.8]),
    ]
    return spark.createDataFrame(rows, "shard int, doc_id string, chunk_id int, text string, vec array<float>")


def test_bm25_small_corpus(spark):
    chunks = small_corpus(spark)
    index = S.build_index(chunks)
    q = spark.createDataFrame([(1, "bug fix"), (2, "bug bug"), (3, "nothing here")], "query_id bigint, query string")
    hits = {(r.query_id, r.doc_id, r.chunk_id): r.score for r in S.bm25_search(index, q).collect()}
    assert hits[(1, "a", 0)] == pytest.approx(0.507390, abs=1e-6)
    assert hits[(1, "a", 1)] == pytest.approx(0.247370, abs=1e-6)
    assert hits[(1, "b", 0)] == pytest.approx(0.188001, abs=1e-6)
    assert hits[(2, "a", 0)] == pytest.approx(0.587505, abs=1e-6)
    assert hits[(2, "b", 0)] == pytest.approx(0.376003, abs=1e-6)
    assert not any(k[0] == 3 for k in hits)


def test_length_quantisation(spark):
    df = spark.createDataFrame([(n,) for n in [23, 24, 40, 41, 64, 1800]], "dl bigint")
    got = [r.q for r in df.select(quantized_length(F.col("dl")).alias("q")).collect()]
    assert got == [23, 24, 40, 40, 64, 1688]


def test_boolean_constraints(spark):
    chunks = small_corpus(spark)
    index = S.build_index(chunks)
    q = spark.createDataFrame(
        [(1, "bug NOT test"), (2, "bug AND code"), (3, "NOT bug"), (4, "bug fix"),
         (5, "bug AND zebra"), (6, "NOT bug AND fix"), (7, "fix OR zebra")],
        "query_id bigint, query string",
    )
    got = {}
    for r in S.bm25_boolean(index, q).collect():
        got.setdefault(r.query_id, set()).add((r.doc_id, r.chunk_id))
    assert got[1] == {("a", 0)}
    assert got[2] == {("b", 0)}
    assert got[7] == {("a", 0), ("a", 1)}
    assert not {3, 5, 6} & set(got)  # all excluded; a required word that no chunk holds; required and excluded
    plain = {(r.doc_id, r.chunk_id) for r in S.bm25_search(index, q.where("query_id = 4")).collect()}
    assert got[4] == plain


def test_postings_counts(spark):
    p = S.build_postings(small_corpus(spark))
    rows = {(r.doc_id, r.chunk_id, r.term): (r.tf, r.dl) for r in p.collect()}
    assert rows[("a", 0, "bug")] == (2, 3)
    assert rows[("b", 0, "code")] == (2, 4)
    assert len(rows) == 2 + 2 + 3


def test_long_runs_of_letters_and_digits_are_one_term(spark):
    long = "a1" * 200_000
    df = spark.createDataFrame([(f"x {long} it's 3.14",)], "text string")
    row = df.select(search_terms("text").alias("chunk"), query_terms("text").alias("question")).first()
    assert row.chunk == row.question == ["x", long, "it's", "3.14"]


def test_terms_are_counted_within_their_chunk(spark):
    chunks = spark.createDataFrame([(0, "a", 0, "b a b c b"), (0, "a", 1, "")], "shard int, doc_id string, chunk_id int, text string")
    postings = build_postings(chunks)
    assert {(r.term, r.tf, r.dl) for r in postings.collect()} == {("a", 1, 5), ("b", 3, 5), ("c", 1, 5)}
    keys = re.findall(r"keys=\[(.*?)\]", postings._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("term#" in key for key in keys)


def test_each_task_gets_one_pair_of_blocks(spark):
    rows = spark.range(700).select((F.col("id") % 7).cast("int").alias("_c"), (F.col("id") % 5).cast("int").alias("_q"))
    placed = S.one_pair_a_task(rows, 7, 5).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_pair").alias("pairs"), F.count("*").alias("n"))
    assert sorted(tuple(r) for r in placed.collect()) == [(task, 1, 20) for task in range(35)]
