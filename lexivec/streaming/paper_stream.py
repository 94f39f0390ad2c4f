"""Index uploaded papers as they arrive, so the stored index matches the uploads seen so far.

Each micro-batch keeps the uploads named by the manifest, extracts, chunks
and embeds them once, and stores the per-file outcome and chunks under the
epoch.  The documents the batch touches are then re-decided from every
stored upload with their id: one readable file gives the document's
chunks; a second listed file with the same id moves the id to rejects and
removes its chunks; an unreadable file is quarantined.  Their outcome is
stored under the epoch, and readers take each document's newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.hashing import shard_of
from ..operators.chunking import chunk_words
from ..operators.inference import embed_texts
from ..session import materialize
from ..sources.chunk_records import CHUNK_COLUMNS
from ..sources.papers import extract_text
from .chunk_stream import TABLE_SCHEMA
from .tables import DEFAULT_BUCKETS, epoch_done, key_bucket, latest, read_epochs, write_epoch

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
DOC_SCHEMA = "path string, doc_id string, error string, bucket int, epoch bigint"
CHUNKS_SCHEMA = "path string, shard int, doc_id string, chunk_id int, text string, vec array<float>, bucket int, epoch bigint"


def _update(batch: DataFrame, epoch_id: int, out: str, listed: DataFrame, model, size: int, overlap: int,
            num_shards: int, buckets: int) -> None:
    spark = batch.sparkSession
    if epoch_done(spark, f"{out}/table", epoch_id):
        return
    newest = batch.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    wanted = batch.join(newest.join(listed.select("path"), "path", "left_semi"), ["path", "modification_time"], "left_semi")
    wanted = wanted.dropDuplicates(["path"])
    # Stored rather than cached: a lost executor must not parse the files again.
    extracted = extract_text(wanted).withColumn("bucket", key_bucket("doc_id", buckets=buckets))
    texts = materialize(extracted, f"{out}/texts/{epoch_id}")
    readable = texts.where(F.col("error").isNull())
    chunks = embed_texts(chunk_words(readable.select("doc_id", "text"), size, overlap), model)
    with_path = chunks.join(readable.select("doc_id", "path"), "doc_id").withColumn(
        "shard", shard_of("doc_id", num_shards)
    ).withColumn("bucket", key_bucket("doc_id", buckets=buckets))
    write_epoch(with_path.select("path", *CHUNK_COLUMNS, "bucket"), f"{out}/chunks", epoch_id, ("bucket",))
    write_epoch(texts.select("path", "doc_id", "error", "bucket"), f"{out}/docs", epoch_id, ("bucket",))
    touched = [r.bucket for r in texts.select("bucket").distinct().collect()]
    if not touched:
        return
    # A paper uploaded again under its path counts as it was last uploaded.
    docs = latest(read_epochs(spark, f"{out}/docs", DOC_SCHEMA).where(F.col("bucket").isin(touched)), "path")
    docs = docs.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    per_doc = docs.groupBy("doc_id").agg(
        F.countDistinct("path").alias("_paths"), F.max(F.col("error").isNull()).alias("_readable")
    )
    live_docs = per_doc.where((F.col("_paths") == 1) & F.col("_readable")).select("doc_id")
    stored = read_epochs(spark, f"{out}/chunks", CHUNKS_SCHEMA).where(F.col("bucket").isin(touched))
    live = stored.join(docs.select("path", "epoch"), ["path", "epoch"], "left_semi").join(live_docs, "doc_id", "left_semi").select(*CHUNK_COLUMNS, F.lit(True).alias("live"))
    dead = per_doc.join(live_docs, "doc_id", "left_anti").select(
        F.lit(None).cast("int").alias("shard"), "doc_id", F.lit(None).cast("int").alias("chunk_id"),
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("array<float>").alias("vec"),
        F.lit(False).alias("live"),
    )
    write_epoch(live.unionByName(dead), f"{out}/table", epoch_id)


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str, manifest_lines: DataFrame, model,
    size: int = 1800, overlap: int = 250, num_shards: int = 4, buckets: int = DEFAULT_BUCKETS,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start indexing uploads arriving as Parquet listings in ``source``."""
    from ..sources.manifest import manifest_scan

    listed = manifest_scan(manifest_lines).select("path", "doc_id").cache()
    stream = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, e: _update(df, e, out, listed, model, size, overlap, num_shards, buckets))
        .trigger(availableNow=True).start()
    )


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """The current chunk table kept by the stream."""
    return latest(read_epochs(spark, f"{out}/table", TABLE_SCHEMA), "doc_id").where("live").select(*CHUNK_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Uploads refused so far: unreadable files and ids shared by several listed files."""
    docs = latest(read_epochs(spark, f"{out}/docs", DOC_SCHEMA), "path")
    shared = docs.groupBy("doc_id").agg(F.countDistinct("path").alias("_n")).where("_n > 1").select("doc_id")
    unreadable = docs.where(F.col("error").isNotNull()).select("path", "doc_id", F.lit("unreadable").alias("reason"))
    dup = docs.join(shared, "doc_id", "left_semi").select("path", "doc_id", F.lit("duplicate_id").alias("reason"))
    return unreadable.unionByName(dup)
