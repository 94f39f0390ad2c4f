"""Topics of a collection: chunks grouped by the direction of their embeddings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import cosine, l2_normalize, norm
from ..session import checkpointed

MAX_ITERATIONS, TOLERANCE = 100, 1e-6


def _with_centres(placed: DataFrame, dim: int) -> DataFrame:
    """Add each row's cosine with the mean of its topic."""
    centres = placed.groupBy("topic").agg(Summarizer.mean(F.col("unit")).alias("centre"))
    # One row per topic, so the centres are broadcast.
    near = placed.join(F.broadcast(centres.withColumn("centre", vector_to_array("centre"))), "topic")
    return near.withColumn("similarity", cosine(vector_to_array("unit"), F.col("centre"), dim)).drop("centre")


def _fill_topics(placed: DataFrame, k: int, dim: int) -> DataFrame:
    """Give every number below ``k`` a topic: vectors far from their centres leave for those that are empty."""
    used = {row.topic for row in placed.select("topic").distinct().collect()}  # at most k rows
    empty = sorted(set(range(k)) - used)
    if not empty:
        return placed
    vectors = _with_centres(placed, dim).groupBy("vector_id", "topic").agg(F.first("similarity").alias("similarity"))
    staying = vectors.groupBy("topic").agg(F.max_by("vector_id", F.struct("similarity", "vector_id")).alias("vector_id"))
    leaving = vectors.join(staying, ["topic", "vector_id"], "left_anti").orderBy("similarity", "vector_id").limit(len(empty))
    moves = [(row.vector_id, number) for row, number in zip(leaving.collect(), empty)]
    moved = placed.sparkSession.createDataFrame(moves, "vector_id long, new_topic int")
    return placed.join(F.broadcast(moved), "vector_id", "left").withColumn("topic", F.coalesce("new_topic", "topic")).drop("new_topic")


def chunk_topics(chunks: DataFrame, dim: int, k: int = 64, seed: int = 7) -> DataFrame:
    """``doc_id, chunk_id, topic, similarity``: the topic of every chunk, and its cosine with the topic's centre.

    Topics are numbered from 0 to ``k`` - 1.  With no more than ``k``
    different vectors, each is a topic of its own.  A centre is the mean of
    the topic's vectors at length 1.  Chunks with a zero vector have no topic.
    """
    rows = checkpointed(chunks.select(
        "doc_id", "chunk_id", F.xxhash64("vec").alias("vector_id"), (norm("vec", dim) > 0).alias("used"),
        array_to_vector(l2_normalize("vec")).alias("unit"),
    ))
    used = rows.where("used").drop("used")
    few = used.select("vector_id").distinct().limit(k + 1)
    n = few.count()
    if n > k:
        model = KMeans(featuresCol="unit", predictionCol="topic", k=k, seed=seed, distanceMeasure="cosine",
                       maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(used)
        placed = _fill_topics(model.transform(used), k, dim)
    else:
        # At most k rows are numbered in one task.
        numbers = few.select("vector_id", (F.row_number().over(Window.orderBy("vector_id")) - 1).alias("topic"))
        placed = used.join(F.broadcast(numbers), "vector_id")
    columns = ["doc_id", "chunk_id", "topic", "similarity"]
    without = rows.where("not used").select("doc_id", "chunk_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("similarity"))
    return _with_centres(placed, dim).select(*columns).unionByName(without)
