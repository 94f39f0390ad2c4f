"""Connected components of very large graphs, without any node or link on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _nearest(links: DataFrame) -> DataFrame:
    """Links with the smallest node that their ``a`` is linked to, or ``a`` itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and its component's smallest node ``b``, for every node but those smallest ones.

    ``links`` has two number columns, ``a`` and ``b``.  Each round moves every
    node's larger neighbours, then its smaller ones, to the smallest node
    nearby, until each component is a star.  The number of rounds grows with
    the logarithm of the longest path; every round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _nearest(moved)
        moved = near.select("a", F.col("low").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = checkpointed(moved.filter("a <> b").distinct())
