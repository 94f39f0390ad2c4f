"""Question and vector jobs: clean the log, embed, and search by vector or by both rankings."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_content
from ..functions.vectors import norm
from ..operators import search as S
from ..operators import vector_search as VS
from ..operators.chunking import chunk_words
from ..operators.inference import HashingEmbedder, embed_texts
from ..operators.neighbor_graph import search_graphs
from ..operators.similarity import nearest
from ..session import checkpointed, materialize, read_table, shuffle_partitions, work_dir
from ..sources.chunk_records import CHUNK_COLUMNS, DEFAULT_DIM, decode_records
from ..sources import index_store as store
from ..sources.questions import clean_questions as _clean_questions
from ..sources.vector_store import embed_new, with_vectors
from . import inputs


def default_embedder(dim: int = DEFAULT_DIM) -> HashingEmbedder:
    """The embedding model used when none is configured: feature hashing of width ``dim``."""
    return HashingEmbedder(dim)


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The question log with one row per question, copies counted and unusable ones marked; stored."""
    cleaned = _clean_questions(inputs.questions(spark, folder))
    return materialize(cleaned, work_dir(spark, "questions") + "/clean")


def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null question vector at unit length (zero vectors unchanged)."""
    return VS.normalize_vectors(read_table(spark, folder, "question_vectors"))


def _query_vectors(spark: SparkSession, folder: str, out: str) -> DataFrame:
    valid, rejects = VS.split_query_vectors(read_table(spark, folder, "question_vectors"))
    rejects.write.mode("overwrite").parquet(out + "/rejected_vectors")
    return valid


def vector_search(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Exact top four chunks per question vector; rejected vectors are stored beside the hits."""
    out = work_dir(spark, "vector-search")
    q = _query_vectors(spark, folder, out)
    chunks = materialize(inputs.chunks(spark, folder), out + "/chunks")
    return materialize(VS.vector_search(chunks, q, k), out + "/hits")


def vector_search_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Approximate top ten chunks per question vector; rejected vectors are stored beside the hits."""
    out = work_dir(spark, "vector-search-approx")
    q = _query_vectors(spark, folder, out)
    chunks = materialize(inputs.chunks(spark, folder), out + "/chunks")
    return materialize(VS.vector_search_approx(chunks, q, k), out + "/hits")


def search_vector_index(spark: SparkSession, index: str, query_vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` chunks nearest to each query vector, found with the vector index stored under ``index``."""
    return search_graphs(store.open_table(spark, index, "graphs"), query_vectors, k)


def vector_index_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Store the chunks with a vector index per shard, then answer all question vectors from it."""
    out = work_dir(spark, "vector-index")
    store.write_index(inputs.chunks(spark, folder), f"{out}/index", {"model": "recorded", "dim": DEFAULT_DIM})
    store.write_graphs(spark, f"{out}/index")
    return materialize(search_vector_index(spark, f"{out}/index", _query_vectors(spark, folder, out), k), f"{out}/hits")


def hybrid_search(spark: SparkSession, folder: str, k: int = 4, depth: int = 50) -> DataFrame:
    """Reciprocal rank fusion of BM25 and vector rankings (each to depth 50), top four."""
    out = work_dir(spark, "hybrid-search")
    chunks = materialize(inputs.chunks(spark, folder), out + "/chunks")
    keyword = S.bm25_search(inputs.search_index(chunks), inputs.questions(spark, folder), k=depth)
    vector = VS.vector_search(chunks, _query_vectors(spark, folder, out), k=depth)
    return VS.reciprocal_rank_fusion([keyword, vector], k)


def embed_questions(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Unit vectors of every distinct, non-blank question, from the chunk embedding model."""
    model = model or default_embedder()
    q = inputs.questions(spark, folder).groupBy("query_id").agg(F.first("query").alias("query"))
    q = q.where(has_content("query")).repartition(shuffle_partitions(spark))
    out = embed_texts(q, model, text_col="query").select("query_id", "vec", F.size("vec").alias("dim"))
    return materialize(out, work_dir(spark, "question-vectors"))


def embed_chunks(spark: SparkSession, folder: str, model=None, size: int = 64, overlap: int = 16) -> DataFrame:
    """Chunk the documents (64/16 words), embed every chunk in batches and store the result."""
    model = model or default_embedder()
    docs = inputs.documents(spark, folder)
    embedded = embed_texts(chunk_words(docs, size, overlap), model)
    return materialize(embedded, work_dir(spark, "embedded-chunks"))


def embed_missing(
    stored: DataFrame, records: DataFrame, model, dim: int = DEFAULT_DIM
) -> DataFrame:
    """Upsert vectors for chunk keys whose records failed only on their vectors.

    ``stored`` is the chunk table (with ``re_embedded``); targets are keys
    absent from it whose records all have a valid doc_id, chunk_id and text
    but a missing, empty, non-finite or wrong-length vector.  Returns the
    merged table; keys already present are left as they are, so a second
    run finds no targets.
    """
    decoded = decode_records(records, dim)
    vec_only = F.col("reason").isin("no_vec", "bad_vec", "wrong_dim")
    keyed = decoded.where(F.col("doc_id").isNotNull() & F.col("chunk_id").isNotNull())
    per_key = keyed.groupBy("doc_id", "chunk_id").agg(
        F.min(F.when(vec_only, F.struct("record_id", "shard", "text"))).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(vec_only, 1)).alias("_n_vec"),
    )
    targets = (
        per_key.where(F.col("_n") == F.col("_n_vec"))
        .select("doc_id", "chunk_id", "_first.shard", "_first.text")
        .join(stored.select("doc_id", "chunk_id"), ["doc_id", "chunk_id"], "left_anti")
    )
    fresh = embed_texts(targets, model).select(*CHUNK_COLUMNS, F.lit(True).alias("re_embedded"))
    return stored.select(*CHUNK_COLUMNS, "re_embedded").unionByName(fresh)


def embed_missing_chunks(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Embed the chunks that lack a valid vector and merge them into the stored chunk table."""
    model = model or default_embedder(DEFAULT_DIM)
    base = work_dir(spark, "chunk-table")
    first = inputs.chunks(spark, folder).withColumn("re_embedded", F.lit(False))
    table = materialize(first, base + "/v0")
    records = read_table(spark, folder, "chunk_records")
    merged = materialize(embed_missing(table, records, model), base + "/v1")
    return merged


def switch_model(chunks: DataFrame, questions: dict[str, DataFrame], model, index: str, vectors: str) -> DataFrame:
    """Move an index and tables of questions to another embedding model: ``source, n_texts, n_sent``.

    ``questions`` names tables with ``query_id`` and ``query``.  Every
    distinct text is sent once, in the order chunks, then questions; texts
    with a vector of the model under ``vectors`` are not sent at all.  The
    new index is written beside the one under ``index`` and takes its place
    once it is complete.  The questions' vectors are stored first.
    """
    spark = chunks.sparkSession
    sources = {"chunks": chunks.select("text"), **{name: table.select(F.col("query").alias("text")) for name, table in questions.items()}}
    counts = [(name, texts.where("text IS NOT NULL").count(), embed_new(texts, model, vectors)) for name, texts in sources.items()]
    for name, table in questions.items():
        materialize(with_vectors(table.select("query_id", "query"), model, vectors, "query"), f"{index}/{name}/{uuid4().hex[:12]}")
    moved = with_vectors(chunks.drop("vec"), model, vectors).select(*CHUNK_COLUMNS)
    store.write_index(moved, index, {"model": model.name, "dim": model.dim})
    return spark.createDataFrame(counts, "source string, n_texts bigint, n_sent bigint")


def related(chunks: DataFrame, k: int = 5, dim: int = DEFAULT_DIM) -> DataFrame:
    """``doc_id, rank, related_id, score``: the k other documents whose mean chunk vectors are most similar."""
    means = chunks.groupBy("doc_id").agg(*[F.avg(F.col("vec")[i].cast("double")).alias(f"_m{i}") for i in range(dim)])
    vectors = checkpointed(means.select("doc_id", F.array(*[f"_m{i}" for i in range(dim)]).alias("vec")).withColumn("norm", norm("vec", dim)))
    probes = vectors.select("doc_id", F.col("vec").alias("pvec"), F.col("norm").alias("pnorm"))
    others = vectors.select(F.col("doc_id").alias("related_id"), F.col("vec").alias("cvec"), F.col("norm").alias("cnorm"))
    best = nearest(probes, others, ["doc_id"], ["related_id"], k, dim, exclude=[("doc_id", "related_id")])
    return best.select("doc_id", "rank", "related_id", "score")


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """For every paper, the five papers most similar to it by their chunk embeddings."""
    return related(inputs.chunks(spark, folder))
