"""Approximate searches on the sf0.01 tables: recall of the exact top 10 and true scores."""

import pytest
from pyspark.sql import functions as F

from lexivec.operators import relations as R
from lexivec.plans import corpus
from lexivec.session import read_table


def recall(approx, exact, group, key, score, k):
    """Share of exact top-k pairs found; pairs tied with the exact k-th score count as found."""
    kth = {}
    truth = {}
    for r in exact:
        truth.setdefault(r[group], set()).add(r[key])
        if r["rank"] == k:
            kth[r[group]] = round(r[score], 6)
    found = 0
    for r in approx:
        g = r[group]
        if r[key] in truth.get(g, ()) or (g in kth and round(r[score], 6) >= kth[g]):
            found += 1
    total = sum(len(v) for v in truth.values())
    return found / total


def test_token_neighbors_approx_recall(spark, sf001):
    approx = corpus.token_neighbors_approx(spark, sf001).collect()
    tv = corpus.stored_token_vectors(spark, sf001, "global")
    probes = tv.select("shard", F.col("token").alias("word"))
    exact = R.token_neighbors(tv, probes, k=10).collect()
    assert recall(approx, exact, "token", "neighbor", "similarity", 10) >= 0.9
    assert all(r.token != r.neighbor for r in approx)
