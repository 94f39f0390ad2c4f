"""Keyword search: the inverted index, collection statistics and batch BM25.

The index is three tables, all keyed by shard so that one shard can be
rebuilt alone:

``postings``     shard, term, doc_id, chunk_id, tf, dl   (one row per term of a chunk)
``term_stats``   shard, term, df, n_chunks, total_len
``shard_stats``  shard, n_chunks, total_len              (chunks holding at least one term)

Search runs for a whole table of questions at once.  Statistics are pooled
over all shards.  The score of a chunk is the sum over the distinct query
terms it holds of

    qtf * idf * tf / (tf + k1 * (1 - b + b * L / avgdl)),   k1 = 1.2, b = 0.75
    idf = ln(1 + (N - df + 0.5) / (df + 0.5))

where L is the chunk length, by default quantised to its four highest bits
above 24 terms (the length norm of a compact index); ``quantize_length=False``
gives textbook BM25.

Ranked search cuts chunks and questions into hash blocks.  Each pair of
blocks meets in one task, which sums the scores of its chunks and forwards
only the k best of each question, so a term found in every chunk never
makes a table of all its matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_operator, query_terms, query_words, search_terms
from ..session import checkpointed, ship_package, shuffle_partitions
from .ranking import top_k
from .similarity import local_top

K1 = 1.2
B = 0.75
DEFAULT_K = 4
HIT_COLUMNS = ["query_id", "rank", "doc_id", "chunk_id", "score"]
BLOCK_POSTINGS = 1_000_000  # postings and question terms that one task holds at a time, about
BLOCK_QUESTION_TERMS = 1_000_000


@dataclass
class SearchIndex:
    """The keyword index of a chunk table."""

    postings: DataFrame
    shard_stats: DataFrame
    stored_term_stats: DataFrame | None = None

    @property
    def term_stats(self) -> DataFrame:
        """Per (shard, term) statistics: the stored table if there is one, else derived from the postings."""
        if self.stored_term_stats is not None:
            return self.stored_term_stats
        return term_stats(self.postings, self.shard_stats)


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """``shard, doc_id, chunk_id, terms``: the search terms of every chunk."""
    return chunks.select("shard", "doc_id", "chunk_id", search_terms("text").alias("terms"))


def build_postings(chunks: DataFrame) -> DataFrame:
    """One row per (chunk, term): term frequency ``tf`` and chunk length ``dl``.

    Terms are counted inside their chunk, so a task never holds a table of
    all its postings.  When ``chunks`` is already hash-partitioned by its key
    (as the chunk loader leaves it), this adds no shuffle.  Rows that repeat a
    chunk's key and length are counted as one chunk.
    """
    terms = chunk_terms(chunks).withColumn("dl", F.size("terms").cast("bigint")).where("dl > 0")
    merged = terms.groupBy("doc_id", "chunk_id", "shard", "dl").agg(F.sort_array(F.flatten(F.collect_list("terms"))).alias("_terms"))
    begins = F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1)))
    counted = F.transform("_begins", lambda begin, i: F.struct(
        F.get("_terms", begin).alias("term"),
        (F.coalesce(F.get("_begins", i + 1), F.size("_terms")) - begin).cast("bigint").alias("tf"),
    ))
    postings = merged.withColumn("_begins", begins).select("shard", "doc_id", "chunk_id", "dl", F.inline(counted))
    return postings.select("shard", "term", "doc_id", "chunk_id", "tf", "dl")


def chunk_lengths(chunks: DataFrame) -> DataFrame:
    """``shard, doc_id, chunk_id, dl`` for every chunk (dl may be 0)."""
    return chunk_terms(chunks).select("shard", "doc_id", "chunk_id", F.size("terms").cast("bigint").alias("dl"))


def shard_stats_of(chunks: DataFrame) -> DataFrame:
    """Per shard: chunks with at least one term, and the sum of their lengths."""
    return (
        chunk_lengths(chunks)
        .where(F.col("dl") > 0)
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("n_chunks"), F.sum("dl").alias("total_len"))
    )


def shard_stats_of_postings(postings: DataFrame) -> DataFrame:
    """The same per-shard statistics as :func:`shard_stats_of`, from postings that carry ``dl``."""
    per_chunk = postings.groupBy("shard", "doc_id", "chunk_id").agg(F.max("dl").alias("dl"))
    return per_chunk.groupBy("shard").agg(F.count(F.lit(1)).alias("n_chunks"), F.sum("dl").alias("total_len"))


def build_index(chunks: DataFrame) -> SearchIndex:
    """Postings and shard statistics of a chunk table."""
    return SearchIndex(postings=build_postings(chunks), shard_stats=shard_stats_of(chunks))


def term_stats(postings: DataFrame, shard_stats: DataFrame) -> DataFrame:
    """Per (shard, term): document frequency plus the shard's chunk count and length total."""
    per_term = postings.groupBy("shard", "term").agg(F.count(F.lit(1)).alias("df"))
    # One row per shard: the shard count bounds this side, so it is broadcast.
    return per_term.join(F.broadcast(shard_stats), "shard").select(
        "shard", "term", "df", "n_chunks", "total_len"
    )


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per query_id (repeated deliveries of a question are identical)."""
    return questions.groupBy("query_id").agg(F.first("query", ignorenulls=False).alias("query"))


def question_terms(questions: DataFrame) -> DataFrame:
    """``query_id, term, qtf`` for each distinct question (operators left out)."""
    q = distinct_questions(questions)
    return (
        q.select("query_id", F.explode(query_terms("query")).alias("term"))
        .groupBy("query_id", "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )


def quantized_length(dl: Column) -> Column:
    """Chunk length with all but its four highest bits above 24 cleared (41 -> 40, 1800 -> 1688)."""
    excess = dl - 24
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(excess)) - 4, F.lit(0))).cast("bigint")
    return F.when(dl < 24, dl).otherwise(F.lit(24) + excess - excess % unit)


def _collection(index: SearchIndex) -> DataFrame:
    """One row: N (chunks with terms) and avgdl, pooled over all shards."""
    return index.shard_stats.agg(
        F.sum("n_chunks").alias("_N"), (F.sum("total_len") / F.sum("n_chunks")).alias("_avgdl")
    )


def _term_weights(index: SearchIndex, asked: DataFrame) -> DataFrame:
    """``asked`` with ``_w``: each question term's weight qtf * idf, with N pooled over all shards.

    Terms that no chunk holds stay, since a question may require them.
    """
    wanted = asked.select("term").distinct()
    df_global = (
        index.term_stats.select("term", "df").join(wanted, "term", "left_semi")
        .groupBy("term").agg(F.sum("df").alias("_df"))
    )
    n_chunks = _collection(index).select("_N").scalar()
    df = F.coalesce("_df", F.lit(0))
    weight = F.col("qtf") * F.log(1 + (n_chunks - df + 0.5) / (df + 0.5))
    return asked.join(df_global, "term", "left").select("query_id", "term", "excluded", "required", weight.alias("_w"))


def _tf_factors(index: SearchIndex, quantize_length: bool) -> DataFrame:
    """``term, doc_id, chunk_id, _tfn``: each posting's tf / (tf + k1 * length norm), computed once per posting."""
    avgdl = _collection(index).select("_avgdl").scalar()
    length = quantized_length(F.col("dl")) if quantize_length else F.col("dl")
    tf_part = F.col("tf") / (F.col("tf") + K1 * (1 - B + B * length / avgdl))
    return index.postings.select("term", "doc_id", "chunk_id", tf_part.alias("_tfn"))


def rank_hits(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scores, ["query_id"], "score", ["doc_id", "chunk_id"], k)
    return ranked.select(
        F.col("query_id").cast("bigint"), F.col("rank").cast("int"), "doc_id", F.col("chunk_id").cast("int"), "score"
    )


def bm25_search(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_K, quantize_length: bool = True
) -> DataFrame:
    """Top-k chunks per distinct question: ``query_id, rank, doc_id, chunk_id, score``.

    Questions without any matching chunk give no rows.
    """
    free = question_terms(questions).select("*", F.lit(False).alias("excluded"), F.lit(False).alias("required"))
    return _search(index, free, k, quantize_length)


def _search(index: SearchIndex, asked: DataFrame, k: int, quantize_length: bool) -> DataFrame:
    """Hits for ``asked``: ``query_id, term, qtf, excluded, required``."""
    spark = asked.sparkSession
    ship_package(spark)
    weights = checkpointed(_term_weights(index, asked))
    n_terms = index.shard_stats.agg(F.sum("total_len")).first()[0] or 0
    chunk_blocks = max(-(-n_terms // BLOCK_POSTINGS), shuffle_partitions(spark))
    question_blocks = max(-(-weights.count() // BLOCK_QUESTION_TERMS), 1)

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int, *key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")

    wanted = _tf_factors(index, quantize_length).join(weights.select("term").distinct(), "term", "left_semi")
    postings = wanted.select("*", block(chunk_blocks, "doc_id", "chunk_id").alias("_c"), copies(question_blocks).alias("_q"))
    asked = weights.select("*", block(question_blocks, "query_id").alias("_q"), copies(chunk_blocks).alias("_c"))
    postings, asked = (one_pair_a_task(side, chunk_blocks, question_blocks) for side in (postings, asked))
    doc_type = index.postings.schema["doc_id"].dataType.simpleString()
    best = postings.groupBy("_pair").cogroup(asked.groupBy("_pair")).applyInArrow(
        lambda p, w: best_in_block(p, w, k), f"query_id bigint, doc_id {doc_type}, chunk_id int, score double"
    )
    return rank_hits(best, k)


def one_pair_a_task(side: DataFrame, chunk_blocks: int, question_blocks: int) -> DataFrame:
    """Rows of chunk block ``_c`` and question block ``_q``, with each ``_pair`` of blocks in a partition of its own.

    Hashing the pairs would put several of them into one task, which sorts them together.
    """
    paired = side.withColumn("_pair", F.col("_c") * question_blocks + F.col("_q")).drop("_c", "_q")
    return paired.repartitionById(chunk_blocks * question_blocks, "_pair")


def best_in_block(postings: pa.Table, weights: pa.Table, k: int) -> pa.Table:
    """Each question's k best chunks of one block (with near ties), by summed term contributions.

    Chunks that hold an excluded term or lack a required one are left out.
    """
    weights = weights.sort_by([("query_id", "ascending"), ("term", "ascending")])
    terms = pc.unique(weights["term"])
    code = pc.fill_null(pc.index_in(postings["term"], value_set=terms), -1).to_numpy()
    doc = postings["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    doc_code, doc = doc.indices.to_numpy(), doc.dictionary
    doc_rank = np.empty(len(doc), dtype=np.int64)
    doc_rank[pc.array_sort_indices(doc).to_numpy()] = np.arange(len(doc))
    chunk, factor = postings["chunk_id"].to_numpy(), postings["_tfn"].to_numpy()
    by_chunk = np.lexsort((chunk, doc_rank[doc_code]))
    doc_code, chunk, code, factor = (column[by_chunk] for column in (doc_code, chunk, code, factor))
    starts = np.flatnonzero(np.r_[True, (np.diff(doc_code) != 0) | (np.diff(chunk) != 0)][: len(chunk)])
    place = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(chunk)]))

    by_term = np.argsort(code, kind="stable")
    place, factor = place[by_term], factor[by_term]
    bounds = np.searchsorted(code[by_term], np.arange(len(terms) + 1))
    asked, weight = pc.index_in(weights["term"], value_set=terms).to_numpy(), weights["_w"].to_numpy()
    question = weights["query_id"].to_numpy()
    excluded, required = (weights[name].to_numpy().astype(bool) for name in ("excluded", "required"))
    edges = np.r_[np.flatnonzero(np.r_[True, np.diff(question) != 0][: len(question)]), len(question)]

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first, last in zip(edges[:-1], edges[1:]):
        scores = np.zeros(len(starts))
        for t, w in zip(asked[first:last], weight[first:last]):
            matches = slice(bounds[t], bounds[t + 1])
            scores[place[matches]] += w * factor[matches]  # a term has one posting a chunk
        for t in asked[first:last][excluded[first:last]]:
            scores[place[bounds[t] : bounds[t + 1]]] = 0
        for t in asked[first:last][required[first:last]]:
            scores[np.setdiff1d(np.arange(len(starts)), place[bounds[t] : bounds[t + 1]])] = 0
        hit = np.flatnonzero(scores)
        if hit.size:
            _, best = local_top(scores[None, hit], k, lambda: np.arange(hit.size))
            found.append((np.full(best.size, question[first]), starts[hit[best]], scores[hit[best]]))
    ids, rows, scores = (np.concatenate(part) for part in zip(*found)) if found else (np.array([], dtype=t) for t in "qqd")
    return pa.table({
        "query_id": pa.array(ids, pa.int64()), "doc_id": doc.take(pa.array(doc_code[rows])),
        "chunk_id": pa.array(chunk[rows], pa.int32()), "score": pa.array(scores, pa.float64()),
    })


def boolean_query_terms(questions: DataFrame) -> DataFrame:
    """Per distinct question and term: counts and the constraints from AND / NOT.

    Returns ``query_id, term, qtf, excluded, required``.  A word right after
    NOT is excluded; the words right before and after AND are required;
    OR adds nothing.  ``qtf`` counts the term in words that are not excluded.
    """
    q = distinct_questions(questions).select("query_id", query_words("query").alias("_w"))
    roles = q.select(
        "query_id",
        F.explode(
            F.transform(
                "_w",
                lambda w, i: F.struct(
                    w.alias("word"),
                    F.get(F.col("_w"), i - 1).alias("prev"),
                    F.get(F.col("_w"), i + 1).alias("next"),
                ),
            )
        ).alias("_r"),
    ).select("query_id", "_r.*")
    op = is_operator(F.col("word"))
    flagged = roles.where(~op).select(
        "query_id",
        F.explode(search_terms("word")).alias("term"),
        F.coalesce(F.col("prev") == "NOT", F.lit(False)).alias("_excl"),
        F.coalesce((F.col("prev") == "AND") | (F.col("next") == "AND"), F.lit(False)).alias("_req"),
    )
    return flagged.groupBy("query_id", "term").agg(
        F.sum(F.when(~F.col("_excl"), 1).otherwise(0)).cast("bigint").alias("qtf"),
        F.max("_excl").alias("excluded"),
        F.max("_req").alias("required"),
    )


def bm25_boolean(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_K, quantize_length: bool = True
) -> DataFrame:
    """BM25 search honouring AND (required terms) and NOT (excluded terms).

    A chunk qualifies when it holds at least one scoring term, every
    required term and no excluded term; scores sum over the scoring terms
    (those not excluded).  Questions without operators match ``bm25_search``.
    """
    return _search(index, boolean_query_terms(questions), k, quantize_length)


def search_hits(hits: DataFrame, chunks: DataFrame, snippet_chars: int = 200) -> DataFrame:
    """Attach the stored text and a snippet (first N code points, then '...') to each hit."""
    text = chunks.select("doc_id", "chunk_id", "text")
    return hits.join(text, ["doc_id", "chunk_id"]).select(
        *HIT_COLUMNS, "text", F.concat(F.substring("text", 1, snippet_chars), F.lit("...")).alias("snippet")
    )
