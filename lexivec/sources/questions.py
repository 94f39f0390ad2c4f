"""The question log: de-duplicated deliveries and usability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_content, query_terms


def clean_questions(questions: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """One row per query_id with copies counted, terms counted and a status.

    ``status`` is ``null`` (no text), ``blank`` (only white space),
    ``no_terms`` (no search term once operators are left out) or ``ok``;
    ``late`` marks questions logged more than ``late_after_s`` seconds
    after they were asked.  Repeated deliveries of a query_id are identical,
    so any copy's values stand for all of them.
    """
    per_id = questions.groupBy("query_id").agg(
        F.first("asked_at").alias("asked_at"),
        F.first("logged_at").alias("logged_at"),
        F.first("query").alias("query"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    n_terms = F.coalesce(F.size(query_terms("query")), F.lit(0)).cast("int")
    status = (
        F.when(F.col("query").isNull(), "null")
        .when(~has_content("query"), "blank")
        .when(n_terms == 0, "no_terms")
        .otherwise("ok")
    )
    late = F.col("logged_at") > F.col("asked_at") + F.expr(f"INTERVAL {int(late_after_s)} SECONDS")
    return per_id.select(
        "query_id", "asked_at", "logged_at", "query", "n_copies", n_terms.alias("n_terms"), status.alias("status"),
        late.alias("late"),
    )
