"""Shared readers for the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search as S
from ..session import materialize, read_table, shuffle_partitions, work_dir
from ..sources.chunk_records import DEFAULT_DIM, ChunkLoad, load_chunks


def chunk_load(spark: SparkSession, folder: str, dim: int = DEFAULT_DIM) -> ChunkLoad:
    """Decode ``chunk_records`` of a folder into chunks and rejects."""
    return load_chunks(read_table(spark, folder, "chunk_records"), dim)


def chunks(spark: SparkSession, folder: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """The valid, de-duplicated chunk table of a folder."""
    return chunk_load(spark, folder, dim).chunks


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions").select("query_id", "asked_at", "logged_at", "query")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text`` of the documents table, partitioned by ``doc_id``.

    A table of few row groups is then cut into words by all cores, and
    counts per document or chunk need no further shuffle.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return documents.repartition(shuffle_partitions(spark), "doc_id")


def search_index(chunks: DataFrame) -> S.SearchIndex:
    """Build the keyword index of ``chunks`` and store it before it is searched.

    Scoring reads document frequencies from the term statistics, then
    matches from the postings; stored tables are read instead of
    re-tokenising every chunk for each use, and they survive a lost executor.
    The chunks are read once: the shard statistics come from the stored
    postings (a chunk with at least one term is a chunk with postings).
    """
    spark = chunks.sparkSession
    out = work_dir(spark, "search-index")
    postings = materialize(S.build_postings(chunks), out + "/postings")
    stored = S.SearchIndex(
        postings=postings,
        shard_stats=materialize(S.shard_stats_of_postings(postings), out + "/shard_stats"),
    )
    stored.stored_term_stats = materialize(stored.term_stats, out + "/term_stats")
    return stored
