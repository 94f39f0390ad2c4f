"""Word relations over token vectors: similarity, nearest tokens and analogies.

All scores are cosines in double (0.0 when either vector is zero).  Probe
words match tokens exactly: no trimming or lower-casing.  Relations are
computed per shard (``scope="shard"``) or over the corpus as one shard.

Nearest-token searches compare every probe with every candidate token of
its shard.  Probe lists of bounded length are broadcast, so candidates never
move; whole tables of probes are scored in blocks of probes against blocks of
candidates, so no task holds one hot shard.  Each task forwards only its local top-k either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import cosine_from_parts, dot, l2_normalize, norm, vector_offset
from ..session import checkpointed
from ..sources.chunk_records import DEFAULT_DIM
from .neighbor_lists import neighbor_lists
from .ranking import top_k
from .similarity import nearest
from .token_vectors import with_norm

NEIGHBORS_K = 5


def nearest_tokens(
    probes: DataFrame,
    vectors: DataFrame,
    probe_keys: list[str],
    k: int,
    dim: int = DEFAULT_DIM,
    exclude: list[str] | None = None,
    few_probes: bool = False,
    block: int | None = None,
) -> DataFrame:
    """For each probe, the k tokens of its shard with the highest cosine to its vector.

    ``probes`` has ``shard``, the ``probe_keys``, ``pvec`` and ``pnorm``;
    ``vectors`` has ``shard, token, vec, norm``.  Candidates equal to any
    column in ``exclude`` are skipped.  Returns the probe columns plus
    ``rank, neighbor, similarity``; ties go to the smaller token.
    """
    cand = vectors.select(
        "shard", F.col("token").alias("neighbor"), F.col("vec").alias("cvec"), F.col("norm").alias("cnorm")
    )
    pairs = [(c, "neighbor") for c in (exclude or [])]
    return nearest(
        probes, cand, probe_keys, ["neighbor"], k, dim, scope=["shard"], exclude=pairs,
        few_probes=few_probes, score_col="similarity", **({"block": block} if block else {}),
    )


def word_similarity(vectors: DataFrame, pairs: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``pair_id, shard, word1, word2, similarity`` for pairs whose words both have a vector in the shard."""
    v = with_norm(vectors, dim)
    v1 = v.select("shard", F.col("token").alias("word1"), F.col("vec").alias("_v1"), F.col("norm").alias("_n1"))
    v2 = v.select("shard", F.col("token").alias("word2"), F.col("vec").alias("_v2"), F.col("norm").alias("_n2"))
    p = pairs.select("pair_id", "word1", "word2").where(F.col("word1").isNotNull() & F.col("word2").isNotNull())
    joined = p.join(v1, "word1").join(v2, ["shard", "word2"])
    sim = cosine_from_parts(dot("_v1", "_v2", dim), F.col("_n1"), F.col("_n2"))
    return joined.select("pair_id", F.col("shard").cast("int"), "word1", "word2", sim.alias("similarity"))


def token_neighbors(
    vectors: DataFrame, probe_words: DataFrame, k: int = NEIGHBORS_K, dim: int = DEFAULT_DIM, few_probes: bool = False
) -> DataFrame:
    """``shard, token, rank, neighbor, similarity``: k nearest other tokens of each probe word.

    ``probe_words`` has ``shard, word``; probes without a vector give no rows.
    ``few_probes`` suits lists of bounded length, like each shard's top tokens.
    """
    v = with_norm(vectors, dim)
    probes = probe_words.select("shard", F.col("word").alias("token")).join(
        v.select("shard", "token", F.col("vec").alias("pvec"), F.col("norm").alias("pnorm")), ["shard", "token"]
    )
    return nearest_tokens(probes, v, ["token"], k, dim, exclude=["token"], few_probes=few_probes).select(
        "shard", "token", "rank", "neighbor", "similarity"
    )


def word_analogy(
    vectors: DataFrame, triplets: DataFrame, dim: int = DEFAULT_DIM, few_probes: bool = False
) -> DataFrame:
    """Complete ``a : b :: c : ?`` with the token nearest to ``a - b + c`` (per shard).

    One row per (triplet_id, shard) where a, b and c all have vectors;
    ``predicted`` is ``(none)`` with score 0.0 when the shard has no other token.
    ``few_probes`` suits a short configured list of triplets.
    """
    v = with_norm(vectors, dim)
    va = v.select("shard", F.col("token").alias("a"), F.col("vec").alias("_va"))
    vb = v.select("shard", F.col("token").alias("b"), F.col("vec").alias("_vb"))
    vc = v.select("shard", F.col("token").alias("c"), F.col("vec").alias("_vc"))
    t = triplets.select("triplet_id", "a", "b", "c").where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull()
    )
    targets = (
        t.join(va, "a")
        .join(vb, ["shard", "b"])
        .join(vc, ["shard", "c"])
        .select("triplet_id", "shard", "a", "b", "c", vector_offset("_va", "_vb", "_vc").alias("pvec"))
        .withColumn("pnorm", norm("pvec"))
    )
    best = nearest_tokens(targets, v, ["triplet_id"], 1, dim, exclude=["a", "b", "c"], few_probes=few_probes)
    best = best.select("triplet_id", "shard", F.col("neighbor").alias("predicted"), F.col("similarity").alias("score"))
    return targets.select("triplet_id", "shard", "a", "b", "c").join(best, ["triplet_id", "shard"], "left").select(
        "triplet_id",
        F.col("shard").cast("int"),
        "a",
        "b",
        "c",
        F.coalesce("predicted", F.lit("(none)")).alias("predicted"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def probe_neighbors(vectors: DataFrame, pairs: DataFrame, k: int = 10, dim: int = DEFAULT_DIM) -> DataFrame:
    """``probe, rank, neighbor, similarity``: k nearest tokens of every word named in the pairs."""
    words = (
        pairs.select(F.col("word1").alias("word"))
        .unionByName(pairs.select(F.col("word2").alias("word")))
        .where(F.col("word").isNotNull())
        .distinct()
    )
    probes = words.select(F.lit(0).alias("shard"), "word")
    out = token_neighbors(vectors, probes, k, dim)
    return out.select(F.col("token").alias("probe"), "rank", "neighbor", "similarity")


def token_neighbors_approx(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``token, rank, neighbor, similarity``: approximate k nearest other tokens of every token.

    Tokens with equal vectors (rare words of one chunk) share one list of
    neighbours, so only different vectors are compared.  Zero vectors have a
    similarity of 0 with every token and get the first ones.
    """
    # Equal vectors are told by a 64-bit hash.
    named = vectors.select("token", "vec", F.xxhash64("vec").alias("id"), (norm("vec") == 0).alias("zero"))
    first = named.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy("token"))).where(F.col("_n") <= k + 1)
    first = checkpointed(first.select("id", F.col("token").alias("neighbor"), "zero", "_n", l2_normalize("vec").alias("vec")))
    distinct = first.where("_n = 1")
    lists, _ = neighbor_lists(distinct.where("not zero").select("id", "vec"), k)

    own = distinct.where("not zero").select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    pairs = own.unionByName(lists.withColumnRenamed("score", "similarity"))
    near = pairs.join(first.select(F.col("id").alias("other"), "neighbor"), "other").select("id", "neighbor", "similarity")
    # All zero vectors have one id, and k + 1 names are enough for them.
    any_names = first.select("neighbor").orderBy("neighbor").limit(k + 1)
    near = near.unionByName(distinct.where("zero").join(F.broadcast(any_names.withColumn("zero", F.lit(True)).withColumnRenamed("neighbor", "any")), "zero")
                            .select("id", F.col("any").alias("neighbor"), F.lit(0.0).alias("similarity")))
    shared = top_k(near, ["id"], "similarity", ["neighbor"], k + 1).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbor", "similarity"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["neighbor"] != F.col("token")), 1, k)
    return named.join(shared, "id").select("token", F.posexplode(others).alias("place", "n")).select(
        "token", (F.col("place") + 1).alias("rank"), "n.neighbor", "n.similarity"
    )
