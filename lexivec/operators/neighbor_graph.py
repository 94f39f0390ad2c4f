"""Approximate nearest neighbours by walking a stored graph of similar vectors.

Each shard's vectors are cut into parts of bounded size, and each part gets a
graph of its own: every vector links to similar ones that lie in different
directions, and a few hubs, chosen far from each other, cover the part.  A
search scores the hubs, then follows the links of the best vectors found so
far until none of them leads to a better one.  Most vectors are never looked
at.  Searches of many queries advance together, one step of all walks at a
time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .ranking import top_k

PART_ROWS = 32_768
QUERY_ROWS = 32_768  # queries that meet one part in one task
LINKS, NEAR = 16, 48  # links kept per vector, out of its nearest ones
MIN_HUBS, HUB_SHARE = 80, 1 / 96
BEAM = 24  # best vectors that a walk keeps in view
STEP = 3  # vectors whose links are followed at once
TOGETHER = 256  # walks that advance together

GRAPH_SCHEMA = "part int, node int, doc_id string, chunk_id int, vec array<float>, links array<int>, hub boolean"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1; zero rows stay."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(lengths == 0, 1, lengths)).astype(np.float32)


def choose_hubs(unit: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows, each as far as possible from those chosen before it."""
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < min(n, len(unit)):
        chosen.append(int(closest.argmin()))
        np.maximum(closest, unit @ unit[chosen[-1]], out=closest)
        closest[chosen] = np.inf
    return np.array(chosen)


def link(unit: np.ndarray, links: int = LINKS, near: int = NEAR) -> np.ndarray:
    """For each row, up to ``2 * links`` rows to go on to, filled up with -1.

    Of its ``near`` nearest rows, a row links to those that are nearer to it
    than to any row linked before, and then to the nearest others.  Links
    lead both ways as far as there is room.
    """
    n = len(unit)
    near = min(near, n - 1)
    table = np.full((n, 2 * links), -1, dtype=np.int32)
    if near < 1:
        return table
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        scores = unit[rows] @ unit.T
        scores[np.arange(len(rows)), rows] = -np.inf
        best = np.argpartition(scores, -near, axis=1)[:, -near:]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(scores, best, 1)
        between = np.einsum("rid,rjd->rij", unit[best], unit[best])
        kept = np.zeros((len(rows), near), dtype=bool)
        for i in range(near):
            kept[:, i] = ~(kept & (between[:, i] > own[:, i, None])).any(axis=1)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :links]
        table[rows, : order.shape[1]] = np.take_along_axis(best, order, 1)
    source, target = np.repeat(np.arange(n), links), table[:, :links].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < links
    table[target[room], links + place[room]] = source[room]
    return table


def walk(unit: np.ndarray, links: np.ndarray, hubs: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best rows that each query finds (-1: none), and how many rows it has scored."""
    n, q = len(unit), len(queries)
    every = np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), dtype=bool)  # the last column stands for missing links
    seen[:, hubs] = True
    seen[:, n] = True
    scored = np.full(q, len(hubs))
    pool = np.full((q, max(beam, len(hubs))), n)
    pool[:, : len(hubs)] = hubs
    scores = np.full(pool.shape, -np.inf, dtype=np.float32)
    scores[:, : len(hubs)] = queries @ unit[hubs].T
    followed = np.zeros(pool.shape, dtype=bool)

    def best_first(size: int) -> None:
        nonlocal pool, scores, followed
        order = np.argsort(-scores, axis=1, kind="stable")[:, :size]
        pool, scores, followed = (np.take_along_axis(x, order, 1) for x in (pool, scores, followed))

    best_first(beam)
    while True:
        waiting = ~followed & (pool < n)
        active = np.flatnonzero(waiting.any(axis=1))
        if not len(active):
            return np.where(pool < n, pool, -1), scored
        turn = np.argsort(~waiting, axis=1, kind="stable")[:, :STEP]
        steps = np.where(np.take_along_axis(waiting, turn, 1), np.take_along_axis(pool, turn, 1), n)
        np.put_along_axis(followed, turn, True, 1)
        ahead = np.where(steps[..., None] < n, links[np.minimum(steps, n - 1)], -1).reshape(q, -1)
        ahead = np.sort(np.where(ahead < 0, n, ahead), axis=1)
        fresh = ~seen[every, ahead]
        fresh[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
        row, column = np.nonzero(fresh)
        found = ahead[row, column]
        seen[row, found] = True
        scored += fresh.sum(axis=1)
        new = np.full(ahead.shape, -np.inf, dtype=np.float32)
        new[row, column] = np.einsum("ij,ij->i", queries[row], unit[found])
        pool = np.concatenate([pool, np.where(fresh, ahead, n)], axis=1)
        scores = np.concatenate([scores, new], axis=1)
        followed = np.concatenate([followed, np.zeros(ahead.shape, dtype=bool)], axis=1)
        best_first(beam)


def _matrix(column: pd.Series, dim: int) -> np.ndarray:
    return np.stack(column.to_numpy()).reshape(len(column), dim).astype(np.float64)


def build_graphs(chunks: DataFrame) -> DataFrame:
    """``shard`` and ``GRAPH_SCHEMA``: the graph of every part of every shard, one row per chunk.

    ``chunks`` needs shard, doc_id, chunk_id and vec, with vectors of one width.
    """
    ship_package(chunks.sparkSession)
    sizes = chunks.groupBy("shard").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    total = sizes.agg(F.sum("parts")).first()[0] or 1
    # One row per shard, so the sizes are broadcast.
    placed = chunks.join(F.broadcast(sizes), "shard").select(
        "shard", F.pmod(F.xxhash64("doc_id", "chunk_id"), "parts").cast("int").alias("part"), "doc_id", "chunk_id", "vec"
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "chunk_id"], ignore_index=True)
        unit = unit_rows(_matrix(rows["vec"], len(rows["vec"][0])))
        hubs = choose_hubs(unit, max(MIN_HUBS, int(len(unit) * HUB_SHARE)))
        return rows.assign(doc_id=rows["doc_id"].to_numpy(object), node=np.arange(len(rows)), links=[row[row >= 0] for row in link(unit)],
                           hub=np.isin(np.arange(len(rows)), hubs))

    return placed.repartition(int(total), "shard", "part").groupBy("shard", "part").applyInPandas(build, f"shard int, {GRAPH_SCHEMA}")


def search_graphs(graphs: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, doc_id, chunk_id, score, n_scored``: the ``k`` best chunks that each query finds.

    ``queries`` has query_id and vec, as wide as the stored vectors.
    ``score`` is the exact cosine (0 for zero vectors).  ``n_scored`` counts
    the chunks whose cosine with the query was computed, in all shards.
    """
    ship_package(graphs.sparkSession)
    beam = max(beam, k)
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    # One row per shard reaches the driver.
    parts = graphs.where("node = 0").groupBy("shard").agg(F.count("*").cast("int")).collect()
    keys = ["shard", "part", "block"]
    tasks = max(1, sum(n for _, n in parts) * blocks)
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every = F.array(*[F.struct(F.lit(shard).alias("shard"), F.lit(n).alias("parts")) for shard, n in parts])
    asked = queries.select(
        "query_id", F.col("vec").alias("query"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
        F.inline(every.cast("array<struct<shard: int, parts: int>>")),
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def search(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {name: [] for name in ("query_id", "doc_id", "chunk_id", "score", "own_scored")}
        if len(questions) and len(rows):
            rows = rows.sort_values("node", ignore_index=True)
            vectors = _matrix(rows["vec"], len(rows["vec"][0]))
            unit, lengths = unit_rows(vectors), np.linalg.norm(vectors, axis=1)
            links = np.full((len(rows), 2 * LINKS), -1, dtype=np.int32)
            for node, ahead in enumerate(rows["links"]):
                links[node, : len(ahead)] = ahead
            hubs = np.flatnonzero(rows["hub"])
            wanted = _matrix(questions["query"], vectors.shape[1])
            for start in range(0, len(wanted), TOGETHER):
                batch = wanted[start : start + TOGETHER]
                found, scored = walk(unit, links, hubs, unit_rows(batch), beam)
                row, place = np.nonzero(found[:, : max(k, beam // 2)] >= 0)
                node = found[row, place]
                length = np.linalg.norm(batch, axis=1)[row] * lengths[node]
                products = np.einsum("ij,ij->i", batch[row], vectors[node])
                columns["query_id"].append(questions["query_id"].to_numpy()[start + row])
                columns["doc_id"].append(rows["doc_id"].to_numpy()[node])
                columns["chunk_id"].append(rows["chunk_id"].to_numpy()[node])
                columns["score"].append(np.where(length > 0, products / np.where(length > 0, length, 1), 0.0))
                columns["own_scored"].append(np.where(place == 0, scored[row], 0))
        return pd.DataFrame({name: np.concatenate(values) if values else np.zeros(0, dtype=object) for name, values in columns.items()})

    schema = f"query_id {dict(queries.dtypes)['query_id']}, doc_id string, chunk_id int, score double, own_scored long"
    groups = [side.repartition(tasks, *keys).groupBy(*keys) for side in (asked, copies)]
    hits = groups[0].cogroup(groups[1]).applyInPandas(search, schema)
    counted = hits.withColumn("n_scored", F.sum("own_scored").over(Window.partitionBy("query_id")))
    return top_k(counted, ["query_id"], "score", ["doc_id", "chunk_id"], k).select(
        "query_id", F.col("rank").cast("int"), "doc_id", "chunk_id", "score", "n_scored"
    )
