"""Labelled lines and words from the marks of several readers, to measure taggers with."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, ship_package

WORD = re.compile(r"[^ \t\n\x0B\f\r]+")
WORD_SCHEMA = "text_id bigint, line_no int, word_no int, word string, start_at int, end_at int"


def word_places(texts: DataFrame) -> DataFrame:
    """Every word of every text with its line (from 1), its number in the line, and its place in characters."""
    ship_package(texts.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in WORD_SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for text_id, text in zip(batch["text_id"], batch["text"]):
                start = 0
                for line_no, line in enumerate((text or "").split("\n"), 1):
                    rows += [(text_id, line_no, n, m[0], start + m.start(), start + m.end()) for n, m in enumerate(WORD.finditer(line))]
                    start += len(line) + 1
            yield pd.DataFrame(rows, columns=names)

    return texts.select("text_id", "text").mapInPandas(cut, WORD_SCHEMA)


def label_texts(texts: DataFrame, reviews: DataFrame) -> DataFrame:
    """``text_id, line_no, label, words, secret`` of every line with a word, in texts that somebody has read.

    More than half of a text's readers must have marked a word for it to
    count as ``secret``, or any word of a line for the line to be
    ``boilerplate`` instead of ``content``.  All reviews of one reader count
    together.  Marks with a null field, of another kind or without any
    length say nothing.
    """
    read = reviews.where("reader IS NOT NULL AND marks IS NOT NULL")
    readers = read.groupBy("text_id").agg(F.countDistinct("reader").alias("n_readers"))
    marks = read.select("text_id", "reader", F.inline("marks")).where("kind IN ('boilerplate', 'secret') AND end_at > start_at")
    marks = marks.select("text_id", "reader", "kind", F.col("start_at").alias("mark_start"), F.col("end_at").alias("mark_end"))
    words = word_places(texts.join(readers.select("text_id"), "text_id", "left_semi"))
    covers = (F.col("mark_start") < F.col("end_at")) & (F.col("mark_end") > F.col("start_at"))
    marked = words.join(marks, "text_id").where(covers)
    secrets = marked.where("kind = 'secret'").groupBy("text_id", "line_no", "word_no").agg(F.countDistinct("reader").alias("n_secret"))
    lines = marked.where("kind = 'boilerplate'").groupBy("text_id", "line_no").agg(F.countDistinct("reader").alias("n_boilerplate"))
    most = lambda n: F.coalesce(2 * F.col(n) > F.col("n_readers"), F.lit(False))
    judged = words.join(secrets, ["text_id", "line_no", "word_no"], "left").join(readers, "text_id")
    whole = judged.groupBy("text_id", "line_no", "n_readers").agg(
        F.sort_array(F.collect_list(F.struct("word_no", "word", most("n_secret").alias("secret")))).alias("row")
    ).join(lines, ["text_id", "line_no"], "left")
    return whole.select("text_id", "line_no", F.when(most("n_boilerplate"), "boilerplate").otherwise("content").alias("label"),
                        F.col("row.word").alias("words"), F.col("row.secret").alias("secret"))


def seed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all reviewed texts as boilerplate or content, and which of their words are secret."""
    return label_texts(read_table(spark, folder, "marked_texts"), read_table(spark, folder, "text_marks"))
