"""Quality classifier: a generalised additive model with pairwise interactions.

Boosting cycles over the features.  Each step fits a shallow regression tree
to one feature's bins and adds it to that feature's lookup table; the
strongest pairs of features then get tables of their own.  A score is a sum
of table entries, so every feature's effect can be read from its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import Block, blocks
from .frames import bounded_sample, map_batches
from .text_shape import NAMES, shape_features

TRAINING_DOCUMENTS = 20_000
BINS, PAIR_BINS = 32, 8


@dataclass
class AdditiveModel:
    base: float
    cuts: list[np.ndarray]  # per feature, the upper edges of its bins but the last
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, x, side="left") for cuts, x in zip(self.cuts, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values per bin of a regression tree of ``depth`` levels over ordered bins."""
    if depth and len(slope) > 1:
        left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left_slope, left_weight) + _gain(slope.sum() - left_slope, weight.sum() - left_weight)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 5) -> AdditiveModel:
    """Learn from rows of numbers and labels 0 or 1; without rows, every score is one half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(x, quantiles)) if len(x) else np.zeros(0) for x in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(BINS) for _ in cuts])
    if not len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size))

    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            step = rate * _tree(*sums(b, BINS), depth=2)
            table += step
            total += step[b]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(cuts)), 2)}
    strength = {pair: _gain(*sums(c, PAIR_BINS**2)).sum() for pair, c in cells.items()}
    model.pairs = sorted(strength, key=strength.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            slope, weight = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2))
            halves = _tree(slope.sum(axis=1), weight.sum(axis=1), depth=1)
            step = np.zeros_like(table)
            for value in np.unique(halves):  # one cut of the first feature, then one of the second on either side
                side = halves == value
                step[side] = _tree(slope[side].sum(axis=0), weight[side].sum(axis=0), depth=1)
            table += rate * step
            total += rate * step.ravel()[cells[pair]]
    return model


def document_features(block: Block) -> np.ndarray:
    """``text_shape.NAMES`` of each whole document."""
    word_starts, word_ends = block.words()
    hashes = block.hashes(word_starts, word_ends)
    return shape_features(block, block.offsets[:-1], block.offsets[1:], block.document_of(word_starts), word_starts, word_ends, hashes)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Learn ``labels.quality`` from at most ``limit`` labelled documents whose label row is ``usable``."""
    marked = labels.filter(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    marked = bounded_sample(marked, "doc_id", limit).select(F.col("doc_id").alias("marked_id"), "quality")
    texts = documents.select("doc_id", "text")  # other columns may share a name with the labels
    rows = texts.join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id")).select("text", "quality")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.concatenate([document_features(block) for _, block in blocks(batch["text"])]).astype(float)
        return pa.RecordBatch.from_arrays([pa.array(list(values)), batch["quality"].cast(pa.int32())], ["features", "quality"])

    table = map_batches(rows, features, "features array<double>, quality int").limit(2 * limit).toArrow()
    values = np.array(table["features"].to_pylist(), dtype=float).reshape(-1, len(NAMES))
    return fit(values, table["quality"].to_numpy().astype(float))


def score_documents(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a null text is scored as an empty one."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.concatenate([model.score(document_features(block)) for _, block in blocks(batch["text"])])
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], ["doc_id", "score"])

    return map_batches(documents.select("doc_id", "text"), score, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
