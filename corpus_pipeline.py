"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it has kept.  All but
the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexivec.llm import line_quality, secret_spans, sequence_packing, simhash, spaced_seeds
from lexivec.session import materialize, read_table, work_dir


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist mostly of boilerplate lines."""
    model = line_quality.fit_line_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return line_quality.keep_content(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return spaced_seeds.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    clean = secret_spans.redact(docs, secret_spans.fit_tagger(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give every piece its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack(sequence_packing.cut_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing the result of each."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
