"""SimHash near-dedup: group documents whose 64-bit fingerprints differ in at most three bits.

Equal fingerprints are merged first.  Then pairs meet in the middle: if two
fingerprints differ in three bits, flipping one bit of one and two bits of
the other gives the same value.  So each emits the values around it, rows are
grouped by value, and everything at a value is linked to one member.  No pair
is compared or emitted, and a value has at most 2,081 fingerprints around it.

Before that, a cheaper round of the same kind finds the fingerprints that can
have a partner at all: of two halves of 32 bits, one must differ in at most
one bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import materialize, work_dir
from .blocks import LOWER, SPACE, Block, blocks
from .components import connected_components
from .frames import map_batches, unused_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprints_of(block: Block, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each document: a bit is set if it is set in over half of the shingles' hashes."""
    starts, ends = block.words()
    document = block.document_of(starts)
    inside = ~SPACE[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # each word and the one byte after it, which becomes a space if it is not part of a word
    place = np.concatenate([[0], np.cumsum(keep)])
    text = np.where(inside, LOWER[block.data], 0x20)[keep].astype(np.uint8).tobytes()
    first_word = np.searchsorted(starts, block.offsets)
    n_words = np.diff(first_word)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    at = np.arange(len(starts)) - first_word[document]
    begin = np.flatnonzero(at < n_shingles[document])
    end = np.minimum(begin + width, first_word[document[begin] + 1]) - 1
    spans = zip(place[starts[begin]].tolist(), place[ends[end]].tolist())
    hashes = np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in spans), dtype="<u8", count=len(begin))
    result = np.zeros(block.size, dtype=np.uint64)
    full = np.flatnonzero(n_shingles)
    if len(full):
        first = (np.cumsum(n_shingles) - n_shingles)[full]
        for bit in np.arange(64, dtype=np.uint64):  # one at a time: 64 numbers a shingle would take hundreds of megabytes
            n_set = np.add.reduceat(hashes >> bit & np.uint64(1), first).astype(np.int64)
            result[full] |= (2 * n_set > n_shingles[full]).astype(np.uint64) << bit
    return result


def fingerprints(documents: DataFrame, key: Column, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key`` (the value of ``key``) and ``fingerprint``; texts without words get fingerprint 0."""
    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.concatenate([fingerprints_of(block, width) for _, block in blocks(batch["text"])])
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(values.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    rows = documents.select("doc_id", key.alias("row_key"), "text")
    return map_batches(rows, compute, f"doc_id {dict(documents.dtypes)['doc_id']}, row_key long, fingerprint long")


def _flip(value: Column, bit: Column) -> Column:
    """``value`` with one bit flipped; a negative ``bit`` leaves it as it is."""
    flipped = value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.when(bit < 0, value).otherwise(flipped)


def possible_partners(nodes: DataFrame) -> DataFrame:
    """The distinct fingerprints that have another one with a half that differs in at most one bit."""
    high = F.shiftrightunsigned("fingerprint", 32)
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF) + (1 << 32)
    halves = nodes.select("fingerprint", F.explode(F.array(high, low)).alias("half"))
    counted = halves.groupBy("half").agg(F.count("*").alias("n")).withColumnRenamed("half", "value")
    around = halves.select("fingerprint", "half", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit"))
    around = around.select("fingerprint", (F.col("bit") < 0).alias("own"), _flip(F.col("half"), F.col("bit")).alias("value"))
    found = around.join(counted, (around["value"] == counted["value"]) & (~F.col("own") | (F.col("n") > 1)), "left_semi")
    return found.select("fingerprint").distinct()


def links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within three bits of each other.

    Those one flip away from a value are linked to the smallest of them: they
    differ in two bits at most.  Three bits change the parity, so only odd
    fingerprints need to flip two; and since two of any three bits lie in the
    same half, only pairs of bits within a half.
    """
    bit = F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    near = nodes.select("fingerprint", bit).select("fingerprint", F.lit(True).alias("near"), _flip(F.col("fingerprint"), F.col("bit")).alias("value"))
    odd = nodes.filter(F.bit_count("fingerprint") % 2 == 1).select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("one"))
    odd = odd.filter("one % 32 < 31").select("fingerprint", "one", F.explode(F.expr("sequence(one + 1, one - one % 32 + 31)")).alias("two"))
    far = odd.select("fingerprint", F.lit(False).alias("near"), _flip(_flip(F.col("fingerprint"), F.col("one")), F.col("two")).alias("value"))
    met = near.unionByName(far)
    centre = F.expr("min(if(near, fingerprint, null)) over (partition by value)")
    return met.select(F.col("fingerprint").alias("a"), centre.alias("b")).filter("a <> b").distinct()


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``survivor`` for every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links of at most three differing bits (null if all ids there are null).
    ``survivor`` is the ``row_key`` of the one document that stands for the
    component: rows with the same ``doc_id`` and text share a key and count
    as one document.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "simhash")
    rows = materialize(fingerprints(documents, F.xxhash64("doc_id", "text"), width), folder + "/fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    nodes = materialize(rows.groupBy("fingerprint").agg(first), folder + "/distinct")
    partners = materialize(possible_partners(nodes.select("fingerprint")), folder + "/partners")
    roots = connected_components(links(partners)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    members = nodes.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    best = members.groupBy("root").agg(F.min("first").alias("best"))
    chosen = materialize(members.select("fingerprint", "root").join(best, "root").select("fingerprint", "best"), folder + "/chosen")
    return rows.join(chosen, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", F.col("best.doc_id").alias("component_id"), F.col("best.row_key").alias("survivor")
    )


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The one document of each component that has the smallest ``doc_id``, with all its columns."""
    key = unused_name(documents, "row_key")
    stay = near_duplicates(documents, width).filter("row_key = survivor").select(F.col("row_key").alias(key)).distinct()
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)
