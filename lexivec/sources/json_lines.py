"""Chunk records as JSON Lines: export and re-import with the decoder's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunk_records import DEFAULT_DIM, ChunkLoad, load_chunks


def encode_records(chunks: DataFrame) -> DataFrame:
    """``shard, value``: one JSON object per chunk with doc_id, chunk_id, text and vec.

    Spark's JSON writer escapes quotes, backslashes and control characters,
    so every text survives a round trip.
    """
    return chunks.select("shard", F.to_json(F.struct("doc_id", "chunk_id", "text", "vec")).alias("value"))


def write_json_lines(chunks: DataFrame, path: str) -> None:
    """Write the records as text files, one folder per shard."""
    encode_records(chunks).write.mode("overwrite").partitionBy("shard").text(path)


def read_json_lines(spark: SparkSession, path: str, dim: int = DEFAULT_DIM) -> ChunkLoad:
    """Decode exported records (shard from the folder) with the chunk loader's rules."""
    raw = spark.read.text(path).select(
        F.col("shard").cast("int").alias("shard"),
        F.col("value"),
        F.xxhash64(F.col("_metadata.file_path"), F.monotonically_increasing_id()).alias("record_id"),
    )
    return load_chunks(raw, dim)
