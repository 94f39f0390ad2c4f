"""Token vectors: the occurrence-weighted mean of the vectors of chunks holding a token.

For each (shard, token), ``vec = sum(tf * chunk_vec) / sum(tf)`` in double.
Each task sums the vectors of a few chunks at a time with NumPy, so a frequent
token becomes one row per slice instead of one per occurrence.  Each dimension
is then its own ``sum``, which combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import stat_tokens
from ..functions.vectors import norm
from ..session import ship_package
from ..sources.chunk_records import DEFAULT_DIM

SLICE_TOKENS = 100_000  # occurrences summed at a time, about; bounds the memory of a task


def token_vectors(chunks: DataFrame, dim: int = DEFAULT_DIM, scope: str = "shard", with_freq: bool = False) -> DataFrame:
    """``shard, token, vec`` (array<double>); ``scope="global"`` treats the corpus as shard 0.

    With ``with_freq`` a ``freq`` column holds the token's occurrences in the
    scope: the same count as the vocabulary, so one pass over the chunks can
    give both.
    """
    ship_package(chunks.sparkSession)
    shard = F.col("shard").cast("int") if scope == "shard" else F.lit(0)
    words = chunks.select(shard.alias("shard"), "vec", stat_tokens("text").alias("tokens")).where(F.size("tokens") > 0)
    partial = words.mapInArrow(lambda batches: slice_sums(batches, dim), "shard int, token string, n bigint, total array<double>")
    agg = partial.groupBy("shard", "token").agg(
        F.sum("n").alias("_n"), *[F.sum(F.col("total")[i]).alias(f"_s{i}") for i in range(dim)]
    )
    vec = F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(dim)])
    freq = [F.col("_n").alias("freq")] if with_freq else []
    return agg.select("shard", "token", vec.alias("vec"), *freq)


def slice_sums(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """``shard, token, n, total`` of each slice of chunks: occurrences and the sum of their chunks' vectors."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["tokens"]).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // SLICE_TOKENS, prepend=0)) if len(ends) else []
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            if first < last:
                yield _summed(batch.slice(first, last - first), dim)


def _summed(part: pa.RecordBatch, dim: int) -> pa.RecordBatch:
    rows = part.num_rows
    lengths = pc.list_value_length(part["tokens"]).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(rows), lengths)
    tokens = part["tokens"].flatten().dictionary_encode()
    shards, shard = np.unique(part["shard"].to_numpy(zero_copy_only=False), return_inverse=True)
    key = shard[row] * len(tokens.dictionary) + tokens.indices.to_numpy()
    pairs, tf = np.unique(key * rows + row, return_counts=True)  # each token once per chunk
    key, row = np.divmod(pairs, rows)
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    vectors = part["vec"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, dim)
    totals = np.add.reduceat(tf[:, None] * vectors[row], starts)
    shard, token = np.divmod(key[starts], len(tokens.dictionary))
    return pa.RecordBatch.from_arrays([
        pa.array(shards[shard], pa.int32()), tokens.dictionary.take(pa.array(token)), pa.array(np.add.reduceat(tf, starts), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * dim, pa.int32()), pa.array(totals.ravel())),
    ], ["shard", "token", "n", "total"])


def with_norm(vectors: DataFrame, dim: int = DEFAULT_DIM, vec_col: str = "vec") -> DataFrame:
    """Add ``norm`` once per row, so pairwise cosines reuse it."""
    return vectors.withColumn("norm", norm(vec_col, dim))
