"""Corpus vocabulary: token counts per shard and merged, top tokens and sketches.

Counting uses the statistics tokeniser (lower-cased ASCII letter/digit runs
of 2 to 25 characters) and counts every occurrence in every chunk, so a
word inside the overlap of two chunks counts twice.  Aggregations combine
map-side before the shuffle, so a very frequent word costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import stat_tokens
from .ranking import global_rank, top_k

TOP_N = 50
SKETCH_BITS, SKETCH_ITEMS = 16, 20_000  # log2 of the registers that count distinct words; words whose frequency is followed
SKETCH_SCHEMA = (
    "n_tokens long, words binary, "
    "frequent struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"
)


def chunk_tokens(chunks: DataFrame) -> DataFrame:
    """``shard, doc_id, chunk_id, tokens``: statistics tokens of every chunk, in text order."""
    return chunks.select("shard", "doc_id", "chunk_id", stat_tokens("text").alias("tokens"))


def token_occurrences(chunks: DataFrame) -> DataFrame:
    """One row per token occurrence: ``shard, word``."""
    return chunks.select("shard", F.explode(stat_tokens("text")).alias("word"))


def vocab_by_shard(chunks: DataFrame) -> DataFrame:
    """``shard, word, freq``: occurrences of each word in each shard's chunks."""
    return token_occurrences(chunks).groupBy("shard", "word").agg(F.count(F.lit(1)).alias("freq"))


def merge_vocabulary(vocab: DataFrame) -> DataFrame:
    """Sum per-shard counts into ``word, freq, rank`` (rank 1 = most frequent, ties by word)."""
    merged = vocab.groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq"))
    return global_rank(merged, [F.col("freq").desc(), F.col("word").asc()]).select("word", "freq", "rank")


def vocab_merged(chunks: DataFrame) -> DataFrame:
    """Corpus vocabulary over all shards, ranked by falling frequency."""
    return merge_vocabulary(vocab_by_shard(chunks))


def top_tokens(vocab: DataFrame, n: int = TOP_N) -> DataFrame:
    """``shard, rank, word, freq``: each shard's n most frequent words (ties by word)."""
    ranked = top_k(vocab, ["shard"], "freq", ["word"], n)
    return ranked.select("shard", F.col("rank").cast("int"), "word", "freq")


def top_words(vocab: DataFrame, n: int = TOP_N) -> DataFrame:
    """``word, freq``: the n most frequent words over all shards (distributed top-k)."""
    merged = vocab.groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq"))
    return merged.orderBy(F.col("freq").desc(), F.col("word").asc()).limit(n)


def vocab_size_approx(chunks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``shard, n_tokens, n_distinct`` per shard plus a whole-corpus row (shard null).

    ``n_tokens`` is exact; ``n_distinct`` is a HyperLogLog++ estimate with
    relative standard deviation ``rsd`` (bounded memory per group).
    """
    occ = token_occurrences(chunks)
    return occ.rollup("shard").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.approx_count_distinct("word", rsd).alias("n_distinct")
    ).select(F.col("shard").cast("int"), "n_tokens", "n_distinct")


def top_tokens_approx(chunks: DataFrame, k: int = 100, max_items_tracked: int = 20000) -> DataFrame:
    """``word, freq``: the k most frequent words from a frequent-items sketch, in one pass.

    Each task keeps a fixed-size sketch; sketches are merged, so memory does
    not grow with the vocabulary.  Counts are estimates.
    """
    occ = token_occurrences(chunks)
    top = occ.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("freq")
    )


def vocabulary_sketches(chunks: DataFrame) -> DataFrame:
    """``shard`` and ``SKETCH_SCHEMA``: one row of mergeable sketches per shard, for estimates without its chunks."""
    return token_occurrences(chunks).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.hll_sketch_agg("word", SKETCH_BITS).alias("words"),
        F.expr(f"approx_top_k_accumulate(word, {SKETCH_ITEMS})").alias("frequent"),
    )


def estimate_vocabulary_size(sketches: DataFrame) -> DataFrame:
    """``n_tokens, n_distinct`` of all shards together.

    ``n_tokens`` is exact.  ``n_distinct`` has a relative standard error of 0.4%, so it is all but surely within 2%.
    """
    return sketches.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("words")), F.lit(0)).alias("n_distinct"),
    )


def estimate_top_tokens(sketches: DataFrame, k: int = 100) -> DataFrame:
    """``word, freq``: the most frequent words of all shards together, each count within 0.1% of all occurrences."""
    merged = F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {SKETCH_ITEMS}), {int(k)})")
    # Without a grouping key, Spark cannot combine these sketches where a task has no rows.
    return sketches.groupBy(F.lit("all")).agg(merged.alias("top")).select(F.inline("top").alias("word", "freq"))
