"""Decode and validate JSON chunk records into the typed chunk table.

A chunk record is the embedding step's output: one JSON object per chunk
with ``doc_id``, ``chunk_id``, ``text`` and ``vec``.  Records are parsed
strictly (Spark's variant parser rejects NaN, raw control characters in
strings and cut-off values), every field is type-checked, and each record
either lands in the chunk table or in the rejects with the first reason
that applies:

``malformed``  not one strict JSON object
``bad_field``  doc_id not a string, chunk_id not an int-range integer, text not a string
``no_vec``     vec missing, null or empty
``bad_vec``    vec not an array of finite numbers (as 32-bit floats)
``wrong_dim``  vec length differs from the model width
``conflict``   valid, but another valid record has the same key with other shard/text/vec

Exact repeats of a record collapse to one row.  The whole decode needs a
single shuffle: the window on ``(doc_id, chunk_id)`` that finds repeats and
conflicts also leaves the table hash-partitioned by the chunk key, which
later per-chunk aggregations reuse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import is_finite_vector
from ..session import shuffle_partitions

DEFAULT_DIM = 128
RECORDS_PER_TASK = 10_000  # records that one task sorts at a time, about

CHUNK_SCHEMA = "shard int, doc_id string, chunk_id int, text string, vec array<float>"
CHUNK_COLUMNS = ["shard", "doc_id", "chunk_id", "text", "vec"]

REASONS = ("malformed", "bad_field", "no_vec", "bad_vec", "wrong_dim", "conflict")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>$"
_OBJECT_START = "^[ \\t\\n\\r]*\\{"
# The parser ignores what follows a complete value.  So a record is parsed as the first element of a list
# that this mark ends: text after the object breaks the list, or gives it another length.
_END_MARK = "end of record"


def _type_of(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


@dataclass
class ChunkLoad:
    """The result of decoding: valid chunks and rejected records."""

    chunks: DataFrame
    rejects: DataFrame


def decode_records(records: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Parse and type-check every record, spread evenly over the tasks first (parsing costs more than moving).

    Returns ``record_id, shard, doc_id, chunk_id, text, vec, reason`` where
    ``reason`` is null for records that pass all per-record checks.  Each
    parsed field is projected once and then tested, so no variant path is
    evaluated twice.
    """
    spread = records.select("record_id", "shard", "value").repartition(shuffle_partitions(records.sparkSession))
    parsed = spread.select(
        "record_id",
        "shard",
        F.col("value").rlike(_OBJECT_START).alias("_braced"),
        F.try_parse_json(F.concat(F.lit("["), "value", F.lit(f',"{_END_MARK}"]'))).alias("_j"),
    )
    j = F.col("_j")
    alone = (F.size(F.try_variant_get(j, "$", "array<variant>")) == 2) & (F.try_variant_get(j, "$[1]", "string") == _END_MARK)
    fields = parsed.select(
        "record_id",
        "shard",
        F.coalesce(alone & F.col("_braced"), F.lit(False)).alias("_object"),
        _type_of(j, "$[0].doc_id").alias("_t_doc"),
        _type_of(j, "$[0].chunk_id").alias("_t_cid"),
        _type_of(j, "$[0].text").alias("_t_text"),
        _type_of(j, "$[0].vec").alias("_t_vec"),
        F.try_variant_get(j, "$[0].doc_id", "string").alias("_doc"),
        F.try_variant_get(j, "$[0].chunk_id", "bigint").alias("_cid"),
        F.try_variant_get(j, "$[0].text", "string").alias("_text"),
        F.try_variant_get(j, "$[0].vec", "array<float>").alias("_vec"),
        F.size(F.try_variant_get(j, "$[0].vec", "array<variant>")).alias("_vec_n"),
    )
    t_doc, t_cid, t_text, t_vec = (F.col(c) for c in ("_t_doc", "_t_cid", "_t_text", "_t_vec"))
    cid, vec_f, vec_n = F.col("_cid"), F.col("_vec"), F.col("_vec_n")

    malformed = ~F.col("_object")
    bad_field = (
        F.coalesce(t_doc, F.lit("")) != "STRING"
    ) | ~F.coalesce(t_cid, F.lit("")).isin(*_INTEGER_TYPES) | (
        F.coalesce(t_text, F.lit("")) != "STRING"
    ) | ~F.coalesce(cid.between(_INT_MIN, _INT_MAX), F.lit(False))
    no_vec = t_vec.isNull() | (t_vec == "VOID") | (t_vec.startswith("ARRAY<") & (vec_n == 0))
    bad_vec = ~t_vec.rlike(_NUMERIC_ARRAY) | vec_f.isNull() | ~is_finite_vector(vec_f)
    wrong_dim = F.size(vec_f) != dim

    reason = (
        F.when(malformed, "malformed")
        .when(bad_field, "bad_field")
        .when(no_vec, "no_vec")
        .when(bad_vec, "bad_vec")
        .when(wrong_dim, "wrong_dim")
    )
    checked = fields.withColumn("reason", reason)
    ok_fields = F.col("_object") & (t_doc == "STRING") & (t_text == "STRING") & t_cid.isin(*_INTEGER_TYPES)
    return checked.select(
        "record_id",
        "shard",
        F.when(F.col("_object") & (t_doc == "STRING"), F.col("_doc")).alias("doc_id"),
        F.when(ok_fields & cid.between(_INT_MIN, _INT_MAX), cid.cast("int")).alias("chunk_id"),
        F.when(ok_fields, F.col("_text")).alias("text"),
        F.when(F.col("reason").isNull(), vec_f).alias("vec"),
        "reason",
    )


def classify(decoded: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every decoded record once, with ``kind``: ``chunk`` (kept), ``reject`` (with reason) or ``repeat`` (dropped).

    One window over all records finds repeats and conflicts.  Records that
    fail a per-record check get a key of their own there, so they spread over
    tasks instead of gathering under a null key.  ``key_doc`` and
    ``key_chunk`` are ``doc_id`` and ``chunk_id`` for all others; the result
    is partitioned by them, over ``tasks`` tasks (default: as for shuffles).
    """
    valid = F.col("reason").isNull()
    own = F.concat(F.lit("\0record "), F.col("record_id").cast("string"))
    keyed = decoded.withColumn("key_doc", F.when(valid, F.col("doc_id")).otherwise(own)).withColumn(
        "key_chunk", F.when(valid, F.col("chunk_id")).otherwise(F.lit(-1))
    )
    if tasks:
        keyed = keyed.repartition(tasks, "key_doc", "key_chunk")
    key = Window.partitionBy("key_doc", "key_chunk")
    content = F.struct("shard", "text", "vec")
    marked = (
        keyed.withColumn("_lo", F.min(content).over(key))
        .withColumn("_hi", F.max(content).over(key))
        .withColumn("_n", F.row_number().over(key.orderBy("record_id")))
    )
    conflict = valid & (F.col("_lo") != F.col("_hi"))
    return marked.select(
        "record_id", *CHUNK_COLUMNS, "key_doc", "key_chunk",
        F.when(conflict, F.lit("conflict")).otherwise(F.col("reason")).alias("reason"),
        F.when(~valid | conflict, F.lit("reject")).when(F.col("_n") == 1, F.lit("chunk"))
        .otherwise(F.lit("repeat")).alias("kind"),
    )


def sorting_tasks(records: DataFrame) -> int:
    """Tasks that sort ``records`` with their texts and vectors: more for larger tables, so none has to hold much."""
    return max(shuffle_partitions(records.sparkSession), -(-records.count() // RECORDS_PER_TASK))


def classified_records(records: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Decode and :func:`classify` chunk records."""
    return classify(decode_records(records, dim), sorting_tasks(records))


def load_chunks(records: DataFrame, dim: int = DEFAULT_DIM) -> ChunkLoad:
    """Decode ``chunk_records`` (record_id, shard, value) into chunks and rejects.

    ``chunks`` has one row per (doc_id, chunk_id): shard, doc_id, chunk_id,
    text (byte for byte) and vec (array<float>).  ``rejects`` has
    record_id, shard, doc_id, chunk_id and reason for every refused record.
    Both are chosen after the window over all records: a filter on the
    reason before it would parse each record again for every condition.
    """
    return resolve_decoded(decode_records(records, dim), sorting_tasks(records))


def resolve_decoded(decoded: DataFrame, tasks: int | None = None) -> ChunkLoad:
    """Chunks and rejects from records that are decoded already."""
    classified = classify(decoded, tasks)
    chunks = classified.where(F.col("kind") == "chunk").select(
        "shard", F.col("key_doc").alias("doc_id"), F.col("key_chunk").alias("chunk_id"), "text", "vec"
    )
    rejects = classified.where(F.col("kind") == "reject").select("record_id", "shard", "doc_id", "chunk_id", "reason")
    return ChunkLoad(chunks=chunks, rejects=rejects)


def chunk_validate(records: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Count refused records per (shard, reason)."""
    rejects = load_chunks(records, dim).rejects
    return rejects.groupBy("shard", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def write_chunk_load(records: DataFrame, path: str, dim: int = DEFAULT_DIM) -> ChunkLoad:
    """Decode ``records`` once and store the chunk table (partitioned by shard) and the rejects; read both back.

    One job writes both tables, partitioned by kind: the JSON is parsed
    once, and a failed job leaves neither half visible as complete.
    """
    spark = records.sparkSession
    table = classified_records(records, dim).where(F.col("kind") != "repeat").drop("key_doc", "key_chunk")
    table.write.mode("overwrite").partitionBy("kind", "shard").parquet(f"{path}/records")
    stored = spark.read.parquet(f"{path}/records")
    chunks = stored.where(F.col("kind") == "chunk").select(*CHUNK_COLUMNS)
    rejects = stored.where(F.col("kind") == "reject").select("record_id", "shard", "doc_id", "chunk_id", "reason")
    return ChunkLoad(chunks=chunks, rejects=rejects)
