"""Citations, reader labels, kept embeddings and vocabulary updates on small made-up tables."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from small_pdf import small_pdf
from lexivec.operators.inference import HashingEmbedder
from lexivec.operators.vocabulary import vocab_by_shard
from lexivec.plans import indexing, retrieval
from lexivec.plans.labels import label_texts
from lexivec.sources import chunk_records
from lexivec.sources import index_store as store
from lexivec.sources.vector_store import embed_new, with_vectors


def test_more_than_half_of_the_readers_decide(spark):
    text = "menu \U0001F600 home\r\n\nkey abc def"
    mark = lambda kind, start, end: {"kind": kind, "start_at": start, "end_at": end}
    reviews = [
        (1, "x", [mark("boilerplate", 5, 6), mark("secret", 17, 20)]), (1, "x", [mark("secret", 18, 19)]),
        (1, "y", [mark("boilerplate", 4, 5), mark("secret", 19, 22), mark("unsure", 0, 20)]),
        (1, "z", [mark("boilerplate", 0, 2), mark("secret", 20, 17), mark("secret", None, 40)]),
        (1, "unfinished", None), (1, None, [mark("boilerplate", 0, 30)]), (2, None, []), (9, "x", []), (3, "x", []),
    ]
    texts = spark.createDataFrame([(1, text), (2, "unread"), (3, None), (4, "unread too")], "text_id long, text string")
    marks = spark.createDataFrame(reviews, "text_id long, reader string, marks array<struct<kind: string, start_at: int, end_at: int>>")
    got = [tuple(r) for r in label_texts(texts, marks).orderBy("line_no").collect()]
    assert got == [(1, 1, "boilerplate", ["menu", "\U0001F600", "home"], [False] * 3), (1, 3, "content", ["key", "abc", "def"], [False, True, False])]


def test_known_texts_are_not_sent_again(spark, tmp_path):
    texts = lambda *rows: spark.createDataFrame([(row,) for row in rows], "text string")
    model, path = HashingEmbedder(4), str(tmp_path)
    assert embed_new(texts("one", "One", "one ", "one", "", None), model, path) == 4
    assert embed_new(texts("one", "two", "two"), model, path) == 1
    assert embed_new(texts("one", "two"), model, path) == 0
    assert embed_new(texts("one"), HashingEmbedder(8), path) == 1
    rows = {r.text: r.vec for r in with_vectors(texts("one", "two", None), model, path).collect()}
    assert len(rows["one"]) == 4 and rows["one"] != rows["two"] and rows[None] is None


def test_index_moves_to_another_model(spark, tmp_path):
    chunks = spark.createDataFrame([(0, "a", 0, "fix it", [1.0]), (1, "b", 0, "fix it", [1.0]), (1, "b", 1, "", [0.0])],
                                   "shard int, doc_id string, chunk_id int, text string, vec array<float>")
    index, model = str(tmp_path / "index"), HashingEmbedder(4)
    questions = {"asked": spark.createDataFrame([(1, "fix it"), (2, "why"), (3, None)], "query_id long, query string")}
    store.write_index(chunks, index, {"model": "old"})
    for sent in ([2, 1], [0, 0]):
        counts = retrieval.switch_model(chunks, questions, model, index, str(tmp_path / "vectors"))
        assert [tuple(r) for r in counts.collect()] == [("chunks", 3, sent[0]), ("asked", 2, sent[1])]
        moved = store.read_chunks(spark, index)[0]
        assert sorted(moved.drop("vec").collect()) == sorted(chunks.drop("vec").collect())
        assert moved.where(F.size("vec") != 4).count() == 0


def test_vocabulary_follows_the_index(spark, tmp_path):
    out, model = str(tmp_path), HashingEmbedder(4)
    listed = lambda *names: spark.createDataFrame([(i, "l", f"/p/{n}.pdf") for i, n in enumerate(names)], "line_id long, list_name string, line string")

    def files(**texts):
        rows = [(f"file:/p/{n}.pdf", datetime(2025, 1, 1), len(text), bytearray(small_pdf(text))) for n, text in texts.items()]
        return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")

    expected = {}
    for names, texts in [("ab", {"a": "bug fix bug", "b": "code"}), ("bc", {"b": "code", "c": "bug code"}), ("bc", {"b": "code code new", "c": "bug code"})]:
        indexing.sync_index(listed(*names), files(**texts), out, model)
        changes = {r.word: (r.freq_before, r.freq_after) for r in indexing.update_vocabulary(spark, out).collect()}
        before, expected = expected, {r.word: r.freq for r in vocab_by_shard(store.read_chunks(spark, out)[0]).groupBy("word").agg(F.sum("freq").alias("freq")).collect()}
        assert changes == {w: (before.get(w, 0), expected.get(w, 0)) for w in before | expected if before.get(w, 0) != expected.get(w, 0)}
        version = store.last_version(spark, f"{out}/vocabulary")
        assert {r.word: r.freq for r in spark.read.parquet(f"{out}/vocabulary/{version}").collect()} == expected
        assert indexing.update_vocabulary(spark, out).count() == 0


def test_more_chunk_records_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(chunk_records, "RECORDS_PER_TASK", 5)
    records = spark.range(200).selectExpr("id AS record_id", "0 AS shard", """concat('{"doc_id":"a","chunk_id":', id, ',"text":"x","vec":[1]}') AS value""")
    chunks = chunk_records.load_chunks(records, dim=1).chunks
    assert chunks.count() == 200
    assert chunks.rdd.getNumPartitions() == 40
