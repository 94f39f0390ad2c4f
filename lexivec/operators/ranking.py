"""Top-k per group with the library's tie order.

Scores are ranked on their value rounded to 6 decimals (descending), then
on the key columns ascending, so results do not depend on floating-point
noise or on partitioning.  ``row_number() <= k`` lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at
most k rows per group instead of every candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def top_k(
    scored: DataFrame,
    group: Sequence[str],
    score: str,
    tie_keys: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the k best rows of each group, numbered 1..k in ``rank_col``."""
    # A column of its own: sorting would round both scores anew for every comparison.
    rounded = scored.withColumn("_rounded", F.round(F.col(score), SCORE_DECIMALS))
    w = Window.partitionBy(*group).orderBy(F.desc("_rounded"), *[F.col(c).asc() for c in tie_keys])
    return rounded.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).drop("_rounded")


def global_rank(
    df: DataFrame,
    order: Sequence,
    rank_col: str = "rank",
    group: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` (within each ``group``) without funnelling them into one task.

    Rows are range-partitioned on (group, order) and sorted within
    partitions; ``monotonically_increasing_id`` then gives each row's
    position inside its partition.  A small table with one row per
    (partition, group) holds counts and first positions, and a running sum
    over it gives every partition's offset within the group.  The sorted
    rows are checkpointed first so both uses see the same partitions.
    Order keys must make the order total.
    """
    from ..session import checkpointed

    spark = df.sparkSession
    group = list(group)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g).asc() for g in group], *order]
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ordered = checkpointed(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        )
    )
    sizes = ordered.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    running = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group): bounded by partitions times groups, so broadcast.
    offsets = sizes.select("_pid", *group, "_first", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), ["_pid", *group]).withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_pid", "_pos", "_offset", "_first")
