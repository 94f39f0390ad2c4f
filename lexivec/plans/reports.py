"""Report jobs: parse, audit, merge and write the per-shard CSV reports; the build report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relations as R
from ..operators import vocabulary as V
from ..operators.token_vectors import token_vectors
from ..session import checkpointed, materialize, read_table, work_dir
from ..sources import reports as REP
from ..sources.chunk_records import DEFAULT_DIM
from . import inputs


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shard_reports").select("line_id", "shard", "report", "line_no", "line")


def vocab_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts parsed from the vocab report lines, tolerating malformed lines."""
    return REP.parse_vocab_lines(_reports(spark, folder))


def vocab_merged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus vocabulary merged from the shard vocab reports; also written as vocab.csv."""
    merged = materialize(REP.merge_vocab_reports(_reports(spark, folder)), work_dir(spark, "vocab-merged") + "/table")
    lines = merged.select("rank", F.concat_ws(",", "word", F.col("freq").cast("string")).alias("line"))
    REP.write_ordered_lines(lines, [F.col("rank")], REP.HEADERS["vocab"], work_dir(spark, "merged-stats") + "/vocab.csv")
    return merged


def stats_union(spark: SparkSession, folder: str) -> DataFrame:
    """Relation report lines of all shards, one report per kind, written with one header each."""
    union = REP.stats_union(_reports(spark, folder))
    out = work_dir(spark, "merged-stats")
    for name in REP.RELATION_REPORTS:
        part = union.where(F.col("report") == name)
        REP.write_ordered_lines(part, [F.col("shard"), F.col("line_no")], REP.HEADERS[name], f"{out}/{name}.csv")
    return union.orderBy("report", "shard", "line_no")


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole statistics merge: four report files written under one folder, with row counts."""
    return REP.write_merged_stats(_reports(spark, folder), work_dir(spark, "merged-stats"))


def report_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header, good and malformed line counts per shard and report."""
    return REP.audit_report_lines(_reports(spark, folder))


def shard_statistics(
    chunks: DataFrame, pairs: DataFrame, triplets: DataFrame, dim: int = DEFAULT_DIM, few_triplets: bool = False
):
    """Vocabulary, neighbours, similarities and analogies of every shard (token vectors stored once)."""
    # One pass over the chunks: token vectors carry each token's count, which is the vocabulary.
    counted = checkpointed(token_vectors(chunks, dim, "shard", with_freq=True))
    vocab = counted.select("shard", F.col("token").alias("word"), "freq")
    tv = counted.drop("freq")
    neighbors = R.token_neighbors(tv, V.top_tokens(vocab).select("shard", "word"), dim=dim, few_probes=True)
    similarities = R.word_similarity(tv, pairs, dim)
    analogies = R.word_analogy(tv, triplets, dim, few_probes=few_triplets)
    return vocab, neighbors, similarities, analogies


def _probes(spark: SparkSession, folder: str):
    pairs = read_table(spark, folder, "word_pairs").select("pair_id", "word1", "word2")
    triplets = read_table(spark, folder, "word_triplets").select("triplet_id", "a", "b", "c")
    return pairs, triplets


def write_shard_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the four CSV reports of every shard; return their lines, read back from the files."""
    out = work_dir(spark, "shard-reports")
    chunks = materialize(inputs.chunks(spark, folder), out + "/chunks")
    stats = shard_statistics(chunks, *_probes(spark, folder))
    lines = materialize(REP.shard_report_lines(chunks.select("shard"), *stats), out + "/lines")
    REP.write_report_files(lines, out + "/csv")
    return REP.read_report_files(spark, out + "/csv")


def build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: documents, chunks, largest document and the row counts of each statistic."""
    out = work_dir(spark, "build-report")
    chunks = materialize(inputs.chunks(spark, folder), out + "/chunks")
    vocab, neighbors, similarities, analogies = shard_statistics(chunks, *_probes(spark, folder))
    per_doc = chunks.groupBy("shard", "doc_id").agg(F.count(F.lit(1)).alias("_n"))
    base = per_doc.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("_n").cast("bigint").alias("n_chunks"),
        F.max("_n").cast("bigint").alias("max_chunks_per_doc"),
    )

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("shard").agg(F.count(F.lit(1)).alias(name))

    report = base
    for df, name in ((vocab, "n_vocab"), (neighbors, "n_neighbors"), (similarities, "n_similarities"),
                     (analogies, "n_analogies")):
        report = report.join(F.broadcast(count_of(df, name)), "shard", "left")
    return report.select(
        F.col("shard").cast("int"), "n_docs", "n_chunks", "max_chunks_per_doc",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_vocab", "n_neighbors", "n_similarities", "n_analogies")],
    )
