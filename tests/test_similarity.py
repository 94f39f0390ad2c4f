"""Exact nearest-neighbour search: both physical paths against a brute-force ranking."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexivec.operators import similarity
from lexivec.operators.ranking import top_k
from lexivec.operators.similarity import local_top, nearest

DIM = 4


def brute_force(probes, cands, k, exclude_same):
    """Rank every candidate of the probe's scope in plain Python, with the library's tie order."""
    out = set()
    for scope, pkey, pvec in probes:
        scored = []
        for cscope, ckey, cvec in cands:
            if cscope != scope or (exclude_same and ckey == pkey):
                continue
            pn, cn = np.linalg.norm(pvec), np.linalg.norm(cvec)
            sim = 0.0 if pn == 0 or cn == 0 else float(np.dot(pvec, cvec) / (pn * cn))
            scored.append((-round(sim, 6), ckey, sim))
        scored.sort()
        for rank, (_, ckey, sim) in enumerate(scored[:k], start=1):
            out.add((scope, pkey, rank, ckey, round(sim, 6)))
    return out


def tables(spark, rng):
    vocab = [f"w{i:03d}" for i in range(120)]
    cands = []
    for i, w in enumerate(vocab):
        # Scope 0 holds most rows (a hot scope); some vectors repeat (ties) and two are zero.
        scope = 0 if i < 90 else 1 + i % 2
        if i in (5, 97):
            vec = [0.0] * DIM
        elif i % 10 == 3:
            vec = [1.0, 1.0, 0.0, 0.0]
        else:
            vec = rng.normal(size=DIM).round(3).tolist()
        cands.append((scope, w, vec))
    probes = [(s, w, v) for s, w, v in cands[::3]]
    probes.append((1, "w005", [0.0] * DIM))
    probes.append((3, "w900", [1.0, 0.0, 0.0, 0.0]))  # a scope with no candidates
    schema_p = "shard int, token string, pvec array<double>"
    schema_c = "shard int, neighbor string, cvec array<double>"
    p = spark.createDataFrame(probes, schema_p)
    c = spark.createDataFrame(cands, schema_c)
    p = p.selectExpr("*", "sqrt(aggregate(pvec, 0D, (a, x) -> a + x * x)) AS pnorm")
    c = c.selectExpr("*", "sqrt(aggregate(cvec, 0D, (a, x) -> a + x * x)) AS cnorm")
    return probes, cands, p, c


@pytest.mark.parametrize("path", ["broadcast", "blocked"])
def test_nearest_matches_brute_force(spark, path):
    rng = np.random.default_rng(3)
    probes, cands, p, c = tables(spark, rng)
    k = 5
    options = {"few_probes": True} if path == "broadcast" else {"block": 7}
    got = nearest(p, c, ["token"], ["neighbor"], k, DIM, scope=["shard"],
                  exclude=[("token", "neighbor")], **options)
    rows = {(r.shard, r.token, r.rank, r.neighbor, round(r.similarity, 6))
            for r in got.withColumnRenamed("score", "similarity").collect()}
    assert rows == brute_force(probes, cands, k, exclude_same=True)


def test_blocked_path_builds_no_pair_table(spark):
    rng = np.random.default_rng(4)
    _, _, p, c = tables(spark, rng)
    got = nearest(p, c, ["token"], ["neighbor"], 3, DIM, scope=["shard"], block=7)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_global_scope(spark):
    rng = np.random.default_rng(5)
    probes, cands, p, c = tables(spark, rng)
    got = nearest(p.drop("shard"), c.drop("shard"), ["token"], ["neighbor"], 4, DIM, block=11)
    rows = {(0, r.token, r.rank, r.neighbor, round(r.score, 6)) for r in got.collect()}
    flat_p = [(0, w, v) for _, w, v in probes]
    flat_c = [(0, w, v) for _, w, v in cands]
    assert rows == brute_force(flat_p, flat_c, 4, exclude_same=False)


def test_zero_probe_forwards_k_candidates_of_each_block():
    sims = np.zeros((1, 4096))
    rows, columns = local_top(sims, 4, lambda: np.arange(4096)[::-1])
    assert rows.tolist() == [0] * 4
    assert sorted(columns.tolist()) == [4092, 4093, 4094, 4095]  # the smallest keys


def test_vectors_are_sent_to_few_blocks(spark):
    probes, candidates = 400_000, 1_800_000
    counts = similarity.block_counts(F.lit(probes), F.lit(candidates), similarity.BLOCK_ROWS, 96)
    probe_blocks, candidate_blocks = spark.range(1).select(*counts).first()
    assert probes * candidate_blocks + candidates * probe_blocks < 50_000_000
    assert spark.range(1).select(*similarity.block_counts(F.lit(10), F.lit(20_000), similarity.BLOCK_ROWS, 8)).first() == (1, 8)


def test_large_tables_are_cut_into_large_blocks(spark):
    probes, candidates = 400_000, 1_800_000
    counts = similarity.block_counts(F.lit(probes), F.lit(candidates), similarity.BLOCK_ROWS, 96)
    probe_blocks, candidate_blocks = spark.range(1).select(*counts).first()
    assert probes * candidate_blocks + candidates * probe_blocks < 25_000_000


def test_sorting_does_not_round_scores(spark):
    scored = spark.createDataFrame([(1, 7, 0.30000004), (1, 5, 0.3), (1, 6, 0.9)], "probe int, found int, score double")
    best = top_k(scored, ["probe"], "score", ["found"], 2)
    assert [(r.found, r.rank) for r in best.orderBy("rank").collect()] == [(6, 1), (5, 2)]
    sorts = [line for line in best._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line or "GroupLimit" in line]
    assert sorts and not any("round(" in line for line in sorts)
