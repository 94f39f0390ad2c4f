"""lexivec: index, describe and query document collections with Spark.

The library turns documents into overlapping word chunks with unit
embeddings, stores them as shard-partitioned Parquet tables, derives
corpus statistics (vocabularies, token vectors, nearest tokens, word
similarities and analogies) and answers whole tables of questions with
BM25 or cosine retrieval, context assembly and a pluggable chat model.

Every operator is a plain function from DataFrames (and parameters) to
DataFrames, so Catalyst plans the whole chain and nothing is collected
to the driver.
"""

__version__ = "0.1.0"
