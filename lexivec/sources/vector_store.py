"""Embeddings kept by model and text, so that no text is sent to the same model twice, whatever job needs it.

``<path>/<model>/<number>/`` holds what each run has added: the SHA-256 of
a text and its unit vector.  A run counts once it is written whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inference import embed_texts
from ..session import materialize, shuffle_partitions
from .index_store import last_version

STORE_SCHEMA = "text_key binary, vec array<float>"


def text_key(text: str) -> Column:
    """What stands for a text: equal only for texts that agree in every character."""
    return F.unhex(F.sha2(F.col(text), 256))


def _folder(path: str, model) -> str:
    """The model's folder; names may hold characters that paths may not."""
    return f"{path}/{hashlib.sha256(model.name.encode()).hexdigest()[:16]}"


def known_vectors(spark: SparkSession, path: str, model) -> DataFrame:
    """All stored vectors of a model."""
    folder = _folder(path, model)
    runs = [f"{folder}/{number}" for number in range(1, last_version(spark, folder) + 1)]
    return spark.read.schema(STORE_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], STORE_SCHEMA)


def embed_new(texts: DataFrame, model, path: str, text_col: str = "text") -> int:
    """Embed the distinct texts that have no vector of the model yet; returns how many were sent.  Null is no text."""
    spark, folder = texts.sparkSession, _folder(path, model)
    distinct = texts.where(F.col(text_col).isNotNull()).select(text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    new = distinct.dropDuplicates(["text_key"]).join(known_vectors(spark, path, model), "text_key", "left_anti")
    vectors = embed_texts(new.repartition(shuffle_partitions(spark)), model).select("text_key", "vec")
    return materialize(vectors, f"{folder}/{last_version(spark, folder) + 1}").count()


def with_vectors(rows: DataFrame, model, path: str, text_col: str = "text") -> DataFrame:
    """``rows`` with ``vec``, the stored vector of each text (null for null)."""
    known = known_vectors(rows.sparkSession, path, model)
    return rows.withColumn("text_key", text_key(text_col)).join(known, "text_key", "left").drop("text_key")
