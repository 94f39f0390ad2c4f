"""Hard-negative mining: rows of other labels that score almost as high as an anchor's own positives.

Scores are inner products of whole-number vectors.  Blocks of anchors meet
blocks of candidates in one task each, which multiplies them tile by tile
with Strassen's recursion and keeps only the best rows seen so far: first
the best positives of each anchor, then, inside the window that each
positive's score opens, the best negatives.  What the tasks keep is merged
by score, so no table of all pairs is ever built, and a label that holds
most of the rows is spread over as many tasks as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package, work_dir
from .whole_vectors import is_usable, to_integers

ANCHOR_BLOCK, CANDIDATE_BLOCK = 16_384, 32_768  # rows that meet in one task
ANCHOR_TILE, CANDIDATE_TILE = 512, 2048  # rows multiplied at once
LEAF = 32  # tiles are halved while every side has at least twice this length
LOWEST = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The plain product; in doubles where every sum stays a whole number that they hold exactly."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion: seven half-sized products for eight.

    Sides of odd length are padded with zeros.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) < 2 * leaf:
        return _leaf_product(a, b)
    if rows % 2 or inner % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    if inner % 2 or columns % 2:
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    top, middle, left = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :middle], a[:top, middle:], a[top:, :middle], a[top:, middle:]
    b11, b12, b21, b22 = b[:middle, :left], b[:middle, left:], b[middle:, :left], b[middle:, left:]
    both = multiply(a11 + a22, b11 + b22, leaf)
    lower = multiply(a21 + a22, b11, leaf)
    right = multiply(a11, b12 - b22, leaf)
    down = multiply(a22, b21 - b11, leaf)
    upper = multiply(a11 + a12, b22, leaf)
    product = np.empty((2 * top, 2 * left), dtype=np.int64)
    product[:top, :left] = both + down - upper + multiply(a12 - a22, b21 + b22, leaf)
    product[:top, left:] = right + upper
    product[top:, :left] = lower + down
    product[top:, left:] = both - lower + right + multiply(a21 - a11, b11 + b12, leaf)
    return product[:rows, :columns]


class BestRows:
    """For each anchor, its ``size`` best candidates with a score from ``low`` to ``high``.

    Candidates are offered in the order of their places, so of equal scores
    the earliest stay.
    """

    def __init__(self, size: int, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        self.scores = np.full((len(low), size), LOWEST)
        self.places = np.full((len(low), size), -1)

    def bar(self) -> np.ndarray:
        """The score that a further candidate of each anchor must reach."""
        return np.maximum(self.low, self.scores[:, -1] + 1)

    def offer(self, anchors: np.ndarray, places: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.bar()[anchors]) & (scores <= self.high[anchors])
        if not good.any():
            return
        size, changed = self.scores.shape[1], np.unique(anchors[good])
        anchors = np.concatenate([np.repeat(changed, size), anchors[good]])
        places = np.concatenate([self.places[changed].ravel(), places[good]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[good]])
        order = np.lexsort((places, -1 - scores, anchors))  # -1 - x reverses the order of all int64 values
        anchors = anchors[order]
        rank = np.arange(len(order)) - np.searchsorted(anchors, anchors)
        best = order[rank < size]
        self.scores[changed] = scores[best].reshape(-1, size)
        self.places[changed] = places[best].reshape(-1, size)


def _columns(rows: pa.Table, scale: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbered labels and vectors of a block."""
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), to_integers(rows["embedding"], scale, width)


def _tiles(n: int, size: int) -> list[slice]:
    return [slice(start, min(start + size, n)) for start in range(0, n, size)]


def _best_positives(anchors: pa.Table, candidates: pa.Table, scale: int, width: int, size: int) -> pa.Table:
    """The best candidates of each anchor's label, the anchor itself left out."""
    ids, labels, vectors = _columns(anchors, scale, width)
    other_ids, other_labels, others = _columns(candidates.sort_by("vec_id"), scale, width)
    found = []
    for label in np.unique(labels):
        own, same = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        for part in _tiles(len(own), ANCHOR_TILE):
            rows = own[part]
            best = BestRows(size, np.full(len(rows), LOWEST + 1), np.full(len(rows), -1 - LOWEST))
            for tile in _tiles(len(same), CANDIDATE_TILE):
                scores = multiply(vectors[rows], others[same[tile]].T)
                scores[ids[rows][:, None] == other_ids[same[tile]]] = LOWEST
                bar = best.bar()
                if scores.shape[1] > size:
                    bar = np.maximum(bar, np.partition(scores, -size, axis=1)[:, -size])
                anchor, place = np.nonzero(scores >= bar[:, None])
                best.offer(anchor, same[tile][place], scores[anchor, place])
            anchor, rank = np.nonzero(best.places >= 0)
            found.append((ids[rows[anchor]], other_ids[best.places[anchor, rank]], best.scores[anchor, rank]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))


def _best_negatives(anchors: pa.Table, candidates: pa.Table, scale: int, width: int, size: int,
                    low: int, high: int) -> pa.Table:
    """For each anchor and positive, the best candidates of other labels inside the positive's window."""
    ids, labels, vectors = _columns(anchors, scale, width)
    other_ids, other_labels, others = _columns(candidates.sort_by("vec_id"), scale, width)
    positives = anchors["positives"].combine_chunks()
    counts, first = np.diff(positives.offsets.to_numpy()), positives.offsets.to_numpy()[:-1] - positives.offsets[0].as_py()
    flat = positives.flatten()
    positive_ids, positive_scores = (flat.field(name).to_numpy() for name in ("positive_id", "positive_score"))
    found = []
    for part in _tiles(len(ids), ANCHOR_TILE):
        windows = []
        for number in range(counts[part].max(initial=0)):
            has = number < counts[part]
            pair = np.where(has, first[part] + number, 0)
            own = positive_scores[pair]
            least, most = np.where(has, -(-low * own // 100), -1 - LOWEST), np.where(has, high * own // 100, LOWEST)
            windows.append((pair, BestRows(size, least, most)))
        for tile in _tiles(len(other_ids), CANDIDATE_TILE):
            scores = multiply(vectors[part], others[tile].T)
            bar = np.min([best.bar() for _, best in windows], axis=0)
            top = np.max([best.high for _, best in windows], axis=0)
            anchor, place = np.nonzero((scores >= bar[:, None]) & (scores <= top[:, None]))
            other = labels[part][anchor] != other_labels[tile][place]
            anchor, place = anchor[other], place[other]
            for _, best in windows:
                best.offer(anchor, tile.start + place, scores[anchor, place])
        for pair, best in windows:
            anchor, rank = np.nonzero(best.places >= 0)
            found.append((ids[part][anchor], positive_ids[pair[anchor]], positive_scores[pair[anchor]],
                          other_ids[best.places[anchor, rank]], best.scores[anchor, rank]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 5
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table(dict(zip(names, columns)))


def _meet(anchors: DataFrame, candidates: DataFrame, anchor_blocks: int, candidate_blocks: int, step, schema: str) -> DataFrame:
    """Apply ``step`` to every block of anchors with every block of candidates, each pair in a task of its own."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", block(anchor_blocks).alias("anchor_block"), every(candidate_blocks).alias("candidate_block"))
    right = candidates.select("*", every(anchor_blocks).alias("anchor_block"), block(candidate_blocks).alias("candidate_block"))
    keys = ["anchor_block", "candidate_block"]
    groups = [side.repartition(anchor_blocks * candidate_blocks, *keys).groupBy(*keys) for side in (left, right)]
    return groups[0].cogroup(groups[1]).applyInArrow(step, schema)


def _first(rows: DataFrame, keys: list[str], kind: str, limit: int) -> DataFrame:
    """The best ``limit`` rows of each key by score, then id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)


def mine_negatives(embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, for each anchor and positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; the anchors
    are its rows that meet ``is_anchor``.  Components become
    ``floor(scale * x)``, and a score is the inner product with the anchor.
    An anchor's positives are its ``positives`` best other rows of the same
    label.  A positive's negatives are the ``negatives`` best rows of other
    labels with ``low_percent`` to ``high_percent`` of its score.  Ties go
    to the smaller id.

    Rows take no part if their id, label or vector is null or the vector
    has a component that is null, not finite or beyond 32,768.  Of rows
    that share an id, the one with the smallest label, then vector, counts.
    Shorter vectors count as ending in zeros.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("embedding")
    rows = embeddings.withColumn("_anchor", is_anchor).filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = rows.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding", "_anchor")).alias("row"))
    folder = work_dir(spark, "hard-negatives")
    rows = materialize(rows.select("vec_id", "row.*"), f"{folder}/rows")
    total, chosen, width = rows.agg(
        F.count("*"), F.count_if("_anchor"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    ).first()
    anchor_blocks, candidate_blocks = max(1, -(-chosen // ANCHOR_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))
    candidates = rows.drop("_anchor")
    anchors = rows.filter("_anchor").drop("_anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_positives(left, right, scale, width, positives)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_negatives(left, right, scale, width, negatives, low_percent, high_percent)

    schema = "anchor_id long, positive_id long, positive_score long"
    found = _meet(anchors, candidates, anchor_blocks, candidate_blocks, find_positives, schema)
    own = _first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    own = own.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(own, "vec_id"), f"{folder}/anchors")
    schema += ", negative_id long, negative_score long"
    found = _meet(anchors, candidates, anchor_blocks, candidate_blocks, find_negatives, schema)
    best = _first(found, ["anchor_id", "positive_id"], "negative", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
