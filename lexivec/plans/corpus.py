"""Corpus statistics jobs: tokenisation, vocabularies, token vectors and word relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relations as R
from ..operators import topics
from ..operators import vocabulary as V
from ..operators.token_vectors import token_vectors as _token_vectors
from ..session import checkpointed, read_table
from ..sources.chunk_records import DEFAULT_DIM
from . import inputs


def tokenize_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics tokens of every chunk: ``doc_id, chunk_id, tokens``."""
    return V.chunk_tokens(inputs.chunks(spark, folder)).select("doc_id", "chunk_id", "tokens")


def vocab_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per shard."""
    return V.vocab_by_shard(inputs.chunks(spark, folder))


def vocab_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus vocabulary with ranks."""
    return V.vocab_merged(inputs.chunks(spark, folder))


def top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each shard's 50 most frequent words."""
    return V.top_tokens(V.vocab_by_shard(inputs.chunks(spark, folder)))


def vocab_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences and estimated distinct tokens per shard and overall."""
    return V.vocab_size_approx(inputs.chunks(spark, folder))


def top_tokens_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words, estimated in one bounded-memory pass."""
    return V.top_tokens_approx(inputs.chunks(spark, folder))


def stored_token_vectors(spark: SparkSession, folder: str, scope: str = "shard") -> DataFrame:
    """Token vectors of a folder's chunks, checkpointed for reuse."""
    return checkpointed(_token_vectors(inputs.chunks(spark, folder), DEFAULT_DIM, scope))


def token_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-shard token vectors."""
    return _token_vectors(inputs.chunks(spark, folder), DEFAULT_DIM, "shard")


def token_vectors_global(spark: SparkSession, folder: str) -> DataFrame:
    """Token vectors of the whole corpus."""
    return _token_vectors(inputs.chunks(spark, folder), DEFAULT_DIM, "global").drop("shard")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_pairs").select("pair_id", "word1", "word2")


def _triplets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_triplets").select("triplet_id", "a", "b", "c")


def word_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of each probe pair within each shard holding both words."""
    return R.word_similarity(stored_token_vectors(spark, folder), _pairs(spark, folder))


def word_similarity_global(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of each probe pair over the whole corpus."""
    sims = R.word_similarity(stored_token_vectors(spark, folder, "global"), _pairs(spark, folder))
    return sims.drop("shard")


def token_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest other tokens of each shard's 50 most frequent words."""
    c = inputs.chunks(spark, folder)
    # Token vectors carry each token's count, so the probes need no second pass over the chunks.
    tv = checkpointed(_token_vectors(c, DEFAULT_DIM, "shard", with_freq=True))
    probes = V.top_tokens(tv.select("shard", F.col("token").alias("word"), "freq")).select("shard", "word")
    return R.token_neighbors(tv.drop("freq"), probes, few_probes=True)


def token_neighbors_global(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest other tokens of the corpus's 50 most frequent words."""
    tv = checkpointed(_token_vectors(inputs.chunks(spark, folder), DEFAULT_DIM, "global", with_freq=True))
    probes = V.top_words(tv.select("shard", F.col("token").alias("word"), "freq")).select(F.lit(0).alias("shard"), "word")
    return R.token_neighbors(tv.drop("freq"), probes, few_probes=True).drop("shard")


def probe_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest tokens of every word named in the probe pairs."""
    return R.probe_neighbors(stored_token_vectors(spark, folder, "global"), _pairs(spark, folder))


def word_analogy(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard, the token nearest to a - b + c for each triplet."""
    return R.word_analogy(stored_token_vectors(spark, folder), _triplets(spark, folder))


def word_analogy_global(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus token nearest to a - b + c for each triplet."""
    out = R.word_analogy(stored_token_vectors(spark, folder, "global"), _triplets(spark, folder))
    return out.drop("shard")


def token_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten nearest tokens of every corpus token (lists of neighbours, improved in rounds)."""
    tv = stored_token_vectors(spark, folder, "global")
    return R.token_neighbors_approx(tv)


def chunk_topics(spark: SparkSession, folder: str) -> DataFrame:
    """What is the collection about?  The topic of every chunk, out of 64."""
    return topics.chunk_topics(inputs.chunks(spark, folder), DEFAULT_DIM)
