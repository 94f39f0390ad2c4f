"""Topics of chunks: every chunk lies nearest to its own topic's centre."""

import numpy as np
import pytest

from lexivec.operators.topics import _fill_topics, chunk_topics
from lexivec.plans import corpus, inputs

SCHEMA = "doc_id string, chunk_id int, vec array<float>"


def check_topics(got, vectors, k):
    """The share of chunks for which no other centre is nearer; similarities are checked as well."""
    got = got.toPandas()
    assert len(got) == len(vectors)
    raw = np.array([vectors[key] for key in zip(got["doc_id"], got["chunk_id"])], dtype=np.float64)
    lengths = np.linalg.norm(raw, axis=1)
    assert (got["topic"].isna() == (lengths == 0)).all() and (got["similarity"].isna() == (lengths == 0)).all()
    used = lengths > 0
    unit, topic = raw[used] / lengths[used, None], got["topic"][used].to_numpy(int)
    assert set(topic) == set(range(k))
    centres = np.array([unit[topic == t].mean(axis=0) for t in range(k)])
    scores = unit @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = scores[np.arange(len(topic)), topic]
    assert np.allclose(own, got["similarity"][used], atol=1e-6)
    return (own >= scores.max(axis=1) - 1e-6).mean()


def test_chunks_lie_nearest_to_their_own_topic(spark, sf001):
    chunks = inputs.chunks(spark, sf001)
    vectors = {(r.doc_id, r.chunk_id): r.vec for r in chunks.collect()}
    assert check_topics(corpus.chunk_topics(spark, sf001), vectors, 64) >= 0.99


@pytest.mark.parametrize("k", [2, 3, 8])
def test_few_vectors_and_zero_vectors(spark, k):
    rows = [("a", 0, [1.0, 0.0]), ("a", 1, [1.0, 0.0]), ("b", 0, [0.0, 1.0]), ("c", 0, [-1.0, 0.1]), ("z", 0, [0.0, 0.0])]
    got = chunk_topics(spark.createDataFrame(rows, SCHEMA), 2, k)
    assert check_topics(got, {(d, c): v for d, c, v in rows}, min(k, 3)) == 1
    assert chunk_topics(spark.createDataFrame([], SCHEMA), 2, k).count() == 0


def test_empty_topics_take_the_farthest_vectors(spark):
    from pyspark.ml.functions import array_to_vector

    rows = [(1, 0, [1.0, 0.0]), (2, 0, [0.8, 0.6]), (3, 0, [0.6, 0.8]), (3, 0, [0.6, 0.8]), (4, 2, [-1.0, 0.0])]
    placed = spark.createDataFrame(rows, "vector_id long, topic int, unit array<double>").withColumn("unit", array_to_vector("unit"))
    got = {(r.vector_id, r.topic) for r in _fill_topics(placed, 3, 2).collect()}
    assert got == {(1, 1), (2, 0), (3, 0), (4, 2)}
