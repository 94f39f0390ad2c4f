"""The corpus operators applied to a folder of tables, each to all rows of its table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, read_table, work_dir
from . import (
    additive_model, licence_spans, line_quality, personal_data, repeated_bytes, repeated_words, secret_spans,
    sequence_packing, simhash, spaced_seeds, vector_codes, web_archive,
)


def quality_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept as content."""
    documents = read_table(spark, folder, "documents")
    model = line_quality.fit_line_model(documents, read_table(spark, folder, "labels"))
    return line_quality.rate_documents(documents, model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = additive_model.fit_quality(documents, read_table(spark, folder, "labels"), ~held_out)
    scores = additive_model.score_documents(documents, model)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: how many of each fixed pattern, and all spans as text."""
    documents = read_table(spark, folder, "documents")
    found = secret_spans.find_secrets(documents, secret_spans.fit_tagger(documents))
    return _span_columns(found, "secrets", secret_spans.KINDS[:3])


def _span_columns(found: DataFrame, spans: str, patterns: Sequence[str]) -> DataFrame:
    """How many spans each fixed pattern has found, a digest of those, and all spans as text."""
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *map(count, patterns),
        F.sha2(joined(F.filter(spans, lambda x: x["kind"].isin(*patterns))), 256).alias("base_sha256"),
        joined(F.col(spans)).alias("spans"),
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of each document: how many of each fixed pattern, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), personal_data.fit_tagger())
    return _span_columns(found, "personal", personal_data.PATTERNS)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    found = licence_spans.find_licences(read_table(spark, folder, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    named, quoted, places = F.col("phrases.label"), F.col("notices.label"), F.col("phrases.word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"), labels(named, quoted).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.cover"), F.lit(0.0))).alias("score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.cut_pieces(read_table(spark, folder, "documents"), tokenizer)
    return sequence_packing.pack(pieces)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark texts that each document holds, word for word or with some words replaced."""
    return spaced_seeds.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back, by its URL, from the web archive that it was written to."""
    pages = read_table(spark, folder, "pages")
    archive = web_archive.write_archive(pages, work_dir(spark, "web-archive"))
    records = web_archive.read_records(archive, web_archive.find_captures(archive, pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occur earlier in the corpus."""
    found = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur anywhere else."""
    found = repeated_words.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 16 hexadecimal digits, with what the code loses for it and for all of its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    coded = materialize(coded, f"{work_dir(spark, 'vector-codes')}/coded")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, coded["label"].eqNullSafe(totals["of_label"])).select(
        "vec_id", F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
