"""Decode arriving chunk records into the stored chunk table, exactly once across restarts.

Each micro-batch of raw records is decoded and stored under its epoch,
partitioned by key bucket.  The keys of the batch are then decided anew from
all their stored records with the chunk loader's rules, so a repeat arriving
later collapses into the existing row and a conflicting record arriving later
withdraws the earlier row.  The outcome of these keys is stored under the
epoch, and nothing older is rewritten; keys that lost their row are kept as
tombstones (``live = false``).  Readers take each key's newest outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.chunk_records import CHUNK_COLUMNS, DEFAULT_DIM, ChunkLoad, decode_records, resolve_decoded
from .tables import DEFAULT_BUCKETS, key_bucket, latest, read_epochs, write_epoch

RECORD_SCHEMA = "record_id bigint, shard int, value string"
DECODED_SCHEMA = (
    "record_id bigint, shard int, doc_id string, chunk_id int, text string, vec array<float>, reason string, "
    "bucket int, epoch bigint"
)

TABLE_SCHEMA = "shard int, doc_id string, chunk_id int, text string, vec array<float>, live boolean, epoch bigint"


def _update(batch: DataFrame, epoch_id: int, out: str, dim: int, buckets: int) -> None:
    spark = batch.sparkSession
    decoded = decode_records(batch, dim).withColumn(
        "bucket", F.when(F.col("doc_id").isNotNull(), key_bucket("doc_id", "chunk_id", buckets=buckets)).otherwise(-1)
    )
    write_epoch(decoded, f"{out}/records", epoch_id, ("bucket",))
    stored = spark.read.schema(DECODED_SCHEMA).parquet(f"{out}/records")
    arrived = stored.where((F.col("epoch") == epoch_id) & F.col("reason").isNull())
    touched = [r.bucket for r in arrived.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = stored.where(F.col("bucket").isin(touched))
    keys = arrived.select("doc_id", "chunk_id").distinct()
    valid = stored.where(F.col("reason").isNull()).join(keys, ["doc_id", "chunk_id"], "left_semi")
    live = resolve_decoded(valid).chunks.withColumn("live", F.lit(True))
    dead = keys.join(live.select("doc_id", "chunk_id"), ["doc_id", "chunk_id"], "left_anti").select(
        F.lit(None).cast("int").alias("shard"), "doc_id", "chunk_id",
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("array<float>").alias("vec"),
        F.lit(False).alias("live"),
    )
    write_epoch(live.unionByName(dead), f"{out}/table", epoch_id)


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str, dim: int = DEFAULT_DIM,
    buckets: int = DEFAULT_BUCKETS, files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files of raw records arriving in ``source``."""
    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch_id: _update(df, epoch_id, out, dim, buckets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, out: str) -> ChunkLoad:
    """The current chunk table and rejects kept by the stream."""
    table = latest(read_epochs(spark, f"{out}/table", TABLE_SCHEMA), "doc_id", "chunk_id").where("live").select(*CHUNK_COLUMNS)
    records = read_epochs(spark, f"{out}/records", DECODED_SCHEMA)
    invalid = records.where(F.col("reason").isNotNull()).select("record_id", "shard", "doc_id", "chunk_id", "reason")
    conflicts = resolve_decoded(records.where(F.col("reason").isNull())).rejects
    return ChunkLoad(chunks=table, rejects=invalid.unionByName(conflicts))
