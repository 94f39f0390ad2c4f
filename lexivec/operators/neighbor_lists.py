"""The nearest other vectors of every vector, found in rounds.

Vectors that are alike are first brought together: they are sorted by which
of a few pivots lie nearest, and cut into cells of equal size.  In a cell,
every vector meets every other.  Two such passes with different pivots give
each vector a first list of neighbours.

Each round then compares vectors with the neighbours of their neighbours, and
the neighbours of one vector with each other, as those are likely to be alike
too.  Only links that the round before has added lead to new comparisons.
The work of a round grows with the number of vectors, not with its square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, ship_package, shuffle_partitions
from .ranking import global_rank, top_k

CELL_ROWS = 512
PIVOTS, NAMED_PIVOTS = 64, 8  # pivots of a pass, and how many of them order the vectors
PASSES, ROUNDS = 2, 3
WIDTH = 3  # while it improves, a list is this many times as long as asked for
BACK_LINKS = 32_768  # links into a cell that one task follows
PAIRS_AT_ONCE = 65_536

# ``scored`` is 0 for a pair.  Another row per task counts the pairs that the task has scored.
PAIR_SCHEMA = "id long, home int, other long, other_home int, score double, scored long"


def _cells(nodes: DataFrame, seed: int, name: str) -> DataFrame:
    """Add the cell of every vector as column ``name``."""
    chosen = nodes.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(PIVOTS).select("vec").collect()
    pivots = np.array([row.vec for row in chosen], dtype=np.float64)
    if len(pivots):
        pivots -= pivots.mean(axis=0)

    @F.pandas_udf("long")
    def nearest_pivots(vec: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(vec.to_numpy()) @ pivots.T), axis=1, kind="stable")[:, :NAMED_PIVOTS]
        return pd.Series(order @ PIVOTS ** np.arange(order.shape[1], dtype=np.int64)[::-1])

    ranked = global_rank(nodes.withColumn("_pivots", nearest_pivots("vec")), [F.col("_pivots").asc(), F.col("id").asc()], "_place")
    return ranked.withColumn(name, F.floor((F.col("_place") - 1) / CELL_ROWS).cast("int")).drop("_pivots", "_place")


def _pairs(rows: pd.DataFrame, a: np.ndarray, b: np.ndarray, score: np.ndarray, scored: int) -> pd.DataFrame:
    ids, homes = rows["id"].to_numpy(), rows["home"].to_numpy()
    return pd.DataFrame({
        "id": np.append(ids[a], 0), "home": np.append(homes[a], 0), "other": np.append(ids[b], 0), "other_home": np.append(homes[b], 0),
        "score": np.append(score, 0.0), "scored": np.append(np.zeros(len(a), dtype=np.int64), scored),
    })


def best_in_cell(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest others of each row among ``rows``."""
    vectors, n = np.stack(rows["vec"].to_numpy()).astype(np.float64), len(rows)
    scores, take = vectors @ vectors.T, min(k, n - 1)
    np.fill_diagonal(scores, -np.inf)
    a, b = np.repeat(np.arange(n), take), np.argsort(-scores, axis=1, kind="stable")[:, :take].ravel()
    return _pairs(rows, a, b, scores[a, b], n * (n - 1) // 2)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """The place of each entry of a sorted array among those equal to it."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def pairs_to_compare(links: pd.DataFrame, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``ids`` of pairs that some vector's links connect, each pair once.

    ``links`` has at (the vector in the middle), node, ahead (true where
    node is in the list of at, false where at is in the list of node), fresh
    and part.
    """
    links = links.sort_values(["at", "node"], ignore_index=True)
    node, at, fresh = np.searchsorted(ids, links["node"]), links["at"].to_numpy(), links["fresh"].to_numpy(bool)
    ahead = links["ahead"].to_numpy(bool)
    middles, row = np.unique(at[ahead], return_inverse=True)
    lists, new = np.full((len(middles), k), -1), np.zeros((len(middles), k), dtype=bool)
    column = positions_in_runs(row)
    lists[row, column], new[row, column] = node[ahead], fresh[ahead]

    via = np.searchsorted(middles, at[~ahead])
    a, b = [np.repeat(node[~ahead], k)], [lists[via].ravel()]
    wanted = [(new[via] | fresh[~ahead, None]).ravel()]
    if links["part"].iloc[0] == 0:
        left, right = np.triu_indices(k, 1)
        a.append(lists[:, left].ravel())
        b.append(lists[:, right].ravel())
        wanted.append((new[:, left] | new[:, right]).ravel())
    a, b, wanted = np.concatenate(a), np.concatenate(b), np.concatenate(wanted)
    wanted &= (a >= 0) & (b >= 0) & (a != b)
    codes = np.unique(np.minimum(a, b)[wanted] * len(ids) + np.maximum(a, b)[wanted])
    return codes // len(ids), codes % len(ids)


def better_pairs(links: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Pairs that ``links`` connect and that are nearer than the worst pair in a vector's list, ``k`` for each vector."""
    if links.empty or rows.empty:
        return _pairs(pd.DataFrame({"id": np.zeros(0, dtype=np.int64), "home": np.zeros(0, dtype=np.int32)}), *[np.zeros(0, dtype=int)] * 3, 0)
    rows = rows.sort_values("id", ignore_index=True)
    vectors, worst = np.stack(rows["vec"].to_numpy()).astype(np.float64), rows["worst"].to_numpy()
    a, b = pairs_to_compare(links, rows["id"].to_numpy(), k)
    starts = range(0, len(a), PAIRS_AT_ONCE)
    score = np.concatenate([np.zeros(0), *[
        np.einsum("ij,ij->i", vectors[a[i : i + PAIRS_AT_ONCE]], vectors[b[i : i + PAIRS_AT_ONCE]]) for i in starts
    ]])
    scored = len(a)
    a, b, score = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([score, score])
    better = score > worst[a]
    a, b, score = a[better], b[better], score[better]
    order = np.lexsort((b, -score, a))
    order = order[positions_in_runs(a[order]) < k]
    return _pairs(rows, a[order], b[order], score[order], scored)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best pairs of each vector; a pair is fresh if no earlier round has listed it."""
    pairs = found.groupBy("id", "home", "other", "other_home").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    return top_k(pairs, ["id"], "score", ["other"], k).drop("rank")


def _compared(nodes: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """One round: the pairs that two links connect and that improve a list."""
    parts = lists.groupBy(F.col("other_home").alias("cell")).agg(F.ceil(F.count("*") / BACK_LINKS).cast("int").alias("parts"))
    ahead = lists.withColumnRenamed("home", "cell").join(parts, "cell", "left").select(
        "cell", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
        F.col("id").alias("at"), F.col("other").alias("node"), F.lit(True).alias("ahead"), "fresh",
    )
    back = lists.withColumnRenamed("other_home", "cell").join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"),
        F.col("other").alias("at"), F.col("id").alias("node"), F.lit(False).alias("ahead"), "fresh",
    )
    links = ahead.unionByName(back)
    tasks = shuffle_partitions(nodes.sparkSession)
    worst = lists.groupBy("id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(-2.0).alias("worst"))
    needed = links.select(F.col("cell").alias("to_cell"), F.col("part").alias("to_part"), F.col("node").alias("id")).distinct()
    vectors = needed.join(nodes.join(worst, "id"), "id").repartition(tasks, "to_cell", "to_part").groupBy("to_cell", "to_part")
    return links.repartition(tasks, "cell", "part").groupBy("cell", "part").cogroup(vectors).applyInPandas(
        lambda a, b: better_pairs(a, b, k), PAIR_SCHEMA
    )


def neighbor_lists(vectors: DataFrame, k: int = 10, rounds: int = ROUNDS, width: int = WIDTH) -> tuple[DataFrame, int]:
    """``id, other, score``: up to ``k`` near others of every vector, and the number of pairs scored.

    ``vectors`` has id (long, unique) and vec, of one width and length 1;
    ``score`` is the cosine.  Equal vectors should be merged before, as many
    of them would fill each other's lists.
    """
    ship_package(vectors.sparkSession)
    nodes = _cells(vectors.select("id", F.col("vec").cast("array<float>").alias("vec")), 0, "home")
    asked, k = k, k * width
    lists, total, tasks = None, 0, shuffle_partitions(vectors.sparkSession)
    for step in range(PASSES + rounds):
        if step < PASSES:
            cells = nodes.withColumn("cell", F.col("home")) if step == 0 else _cells(nodes, step, "cell")
            found = cells.repartition(tasks, "cell").groupBy("cell").applyInPandas(lambda rows: best_in_cell(rows, k), PAIR_SCHEMA)
        else:
            found = _compared(nodes, lists, k)
        found = checkpointed(found)
        total += found.agg(F.sum("scored")).first()[0] or 0
        fresh = found.where("scored = 0").drop("scored").withColumn("fresh", F.lit(True))
        # The first round follows the links of all passes.
        known = lists.withColumn("fresh", F.lit(step < PASSES)) if lists is not None else fresh.limit(0)
        lists = checkpointed(_merged(known.unionByName(fresh), k))
    return top_k(lists, ["id"], "score", ["other"], asked).select("id", "other", "score"), total
