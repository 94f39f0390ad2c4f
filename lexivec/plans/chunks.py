"""Chunk-table jobs: decode and validate records, assign shards, split documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import shard_of
from ..operators.chunking import DEFAULT_OVERLAP, DEFAULT_SIZE
from ..operators.chunking import chunk_words as _chunk_words
from ..session import read_table, work_dir
from ..sources.chunk_records import chunk_validate as _chunk_validate
from ..sources.chunk_records import classified_records, write_chunk_load
from . import inputs


def load_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the chunk records, store chunks and rejects, and return the stored chunks."""
    stored = write_chunk_load(read_table(spark, folder, "chunk_records"), work_dir(spark, "chunks"))
    return stored.chunks


def chunk_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Refused chunk records per shard and reason."""
    return _chunk_validate(read_table(spark, folder, "chunk_records"))


def shard_assign(spark: SparkSession, folder: str, num_shards: int = 4) -> DataFrame:
    """Shard of every document id by the Java string hash, checked against the recorded shard.

    All records that are valid by themselves count, also those that contradict each other.
    """
    return check_shards(read_table(spark, folder, "chunk_records"), num_shards)


def check_shards(records: DataFrame, num_shards: int) -> DataFrame:
    """``doc_id, shard, recorded_shard, mismatch`` for the documents of some chunk records."""
    c = classified_records(records).where("reason is null or reason = 'conflict'")
    per_doc = c.groupBy("doc_id").agg(
        F.min("shard").alias("recorded_shard"), F.collect_set("shard").alias("_seen")
    )
    computed = shard_of("doc_id", num_shards)
    return per_doc.select(
        "doc_id",
        computed.alias("shard"),
        F.col("recorded_shard").cast("int"),
        F.exists("_seen", lambda s: s != computed).alias("mismatch"),
    )


def chunk_words(
    spark: SparkSession, folder: str, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP
) -> DataFrame:
    """Overlapping word windows of every document."""
    docs = inputs.documents(spark, folder)
    return _chunk_words(docs, size, overlap)
