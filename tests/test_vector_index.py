"""The stored vector index: recall against exact search, and how little of the table it looks at."""

import numpy as np
import pytest

from lexivec.operators import neighbor_graph as graph
from lexivec.session import read_table


@pytest.fixture(scope="module")
def topics():
    """Made-up vectors around 64 centres, as embeddings of texts on 64 topics lie."""
    rng = np.random.default_rng(4)
    centres = graph.unit_rows(rng.normal(size=(64, 128)))

    def draw(n):
        return graph.unit_rows(centres[rng.integers(0, 64, n)] + rng.normal(size=(n, 128)) * 0.075)

    return draw(20_000), draw(200)


def test_large_table_is_hardly_read(topics):
    vectors, queries = topics
    exact = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    found, scored = [], 0
    for part in np.array_split(np.random.default_rng(1).permutation(len(vectors)), 4):
        hubs = graph.choose_hubs(vectors[part], max(graph.MIN_HUBS, int(len(part) * graph.HUB_SHARE)))
        rows, n = graph.walk(vectors[part], graph.link(vectors[part]), hubs, queries)
        found.append(part[rows])
        scored += n
    shares = [len(set(best) & set(rows)) / 10 for best, rows in zip(exact, np.concatenate(found, axis=1))]
    assert np.mean(shares) > 0.95
    assert scored.mean() < 0.05 * len(vectors)
