"""Bringing findings back to the texts: documents travel compressed to the spans found in them.

A document is known by its id and a hash of its text, so rows that share an
id do not mix.  Rows with equal ids and texts count as one document.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches


def with_tag(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``tag`` (a hash of the text) and ``text``."""
    return documents.select("doc_id", F.hash("text").alias("tag"), "text")


def join_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``doc_id``, ``tag``, ``packed`` text and the array ``spans`` of each document's (start, stop)."""
    def compress(batch: pa.RecordBatch) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(level=1).compress
        texts = pa.array([pack((text or "").encode()) for text in batch["text"].to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["tag"], texts], ["doc_id", "tag", "packed"])

    packed = map_batches(with_tag(documents), compress, f"doc_id {dict(documents.dtypes)['doc_id']}, tag int, packed binary")
    own = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("tag").alias("span_tag"))
    own = own.agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = packed.join(own, packed["doc_id"].eqNullSafe(own["span_id"]) & (packed["tag"] == own["span_tag"]), how)
    return joined.select("doc_id", "tag", "packed", "spans")


def unpack(packed: pa.Array) -> pa.Array:
    """The texts of a ``packed`` column, as bytes."""
    read = zstandard.ZstdDecompressor().decompress
    return pa.array([read(text) for text in packed.to_pylist()], pa.large_binary())
