"""Keyword-search jobs over the chunk records and the question log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import search_terms
from ..operators import search as S
from ..operators.chunking import chunk_words
from ..session import materialize, read_table, work_dir
from ..sources import index_store as store
from . import inputs


def tokenize_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms of every chunk: ``doc_id, chunk_id, terms``."""
    c = inputs.chunks(spark, folder)
    return c.select("doc_id", "chunk_id", search_terms("text").alias("terms"))


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index: ``shard, term, doc_id, chunk_id, tf, dl``."""
    return S.build_postings(inputs.chunks(spark, folder))


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and term: ``df``, plus the shard's ``n_chunks`` and ``total_len``."""
    return inputs.search_index(inputs.chunks(spark, folder)).term_stats


def bm25_search(spark: SparkSession, folder: str) -> DataFrame:
    """Top four chunks per logged question by BM25 over all shards."""
    index = inputs.search_index(inputs.chunks(spark, folder))
    return S.bm25_search(index, inputs.questions(spark, folder))


def bm25_search_exact_length(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook BM25: as ``bm25_search`` with exact chunk lengths."""
    index = inputs.search_index(inputs.chunks(spark, folder))
    return S.bm25_search(index, inputs.questions(spark, folder), quantize_length=False)


def bm25_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 search with AND / NOT constraints from the questions."""
    index = inputs.search_index(inputs.chunks(spark, folder))
    return S.bm25_boolean(index, inputs.questions(spark, folder))


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 hits with their stored text and a 200-character snippet."""
    c = materialize(inputs.chunks(spark, folder), work_dir(spark, "search-hits") + "/chunks")
    hits = S.bm25_search(inputs.search_index(c), inputs.questions(spark, folder))
    return S.search_hits(hits, c)


def search_shards(spark: SparkSession, index: str, questions: DataFrame, shards: list[int]) -> DataFrame:
    """BM25 over chosen shards of a stored index, as if it held no others: hits with their ``shard``.

    The shards and builds that were read are stored beside the index, under
    ``<index>/searches``.
    """
    tables = {name: store.open_table(spark, index, name, shards) for name in ("postings", "shard_stats", "term_stats", "chunks")}
    read = store.read_manifest(spark, index).where(F.col("shard").isin(list(shards)))
    read.select("shard", "path", "n_chunks").write.mode("append").json(f"{index}/searches")
    hits = S.bm25_search(S.SearchIndex(tables["postings"], tables["shard_stats"], tables["term_stats"]), questions)
    return hits.join(tables["chunks"].select("shard", "doc_id", "chunk_id"), ["doc_id", "chunk_id"]).select(
        "query_id", "rank", "shard", "doc_id", "chunk_id", "score"
    )


def index_search_by_shard(spark: SparkSession, folder: str, shards: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Store the chunks as an index, then search two of its shards."""
    out = work_dir(spark, "index")
    store.write_index(inputs.chunks(spark, folder), out, {"num_shards": 4})
    return search_shards(spark, out, inputs.questions(spark, folder), list(shards))


def search_benchmark(spark: SparkSession, folder: str, size: int = 64, overlap: int = 16) -> DataFrame:
    """Batch BM25 of the benchmark questions over the documents, chunked 64/16."""
    docs = inputs.documents(spark, folder)
    chunked = chunk_words(docs, size, overlap).withColumn("shard", F.lit(0))
    bench = read_table(spark, folder, "benchmark").select(
        F.col("item_id").alias("query_id"), F.col("text").alias("query")
    )
    return S.bm25_search(inputs.search_index(chunked), bench)


def entry_question_hits(spark: SparkSession, folder: str, question: str) -> DataFrame:
    """Top chunks of the documents for one question, with their text (the flagship query)."""
    docs = inputs.documents(spark, folder)
    chunked = chunk_words(docs, 64, 16).withColumn("shard", F.lit(0))
    q = spark.createDataFrame([(1, question)], "query_id bigint, query string")
    hits = S.bm25_search(inputs.search_index(chunked), q)
    return S.search_hits(hits, chunked).select("query_id", "rank", "doc_id", "chunk_id", "score", "text")
