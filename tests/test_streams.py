"""Streams over made-up arrivals: files without rows, records without a valid one, and papers uploaded again."""

from datetime import datetime

from small_pdf import small_pdf

from lexivec.operators.inference import HashingEmbedder
from lexivec.session import ship_package
from lexivec.streaming import chunk_stream, paper_stream


def arrive(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def test_empty_file_and_only_invalid_records(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    batches = [[], [(1, 0, "not JSON")], [], [(2, 0, '{"doc_id":"a","chunk_id":0,"text":"x","vec":[1.0,2.0]}')]]
    for number, rows in enumerate(batches):
        arrive(spark, rows, chunk_stream.RECORD_SCHEMA, source)
        chunk_stream.start(spark, source, out, checkpoint, dim=2).awaitTermination()
        table = chunk_stream.read_table(spark, out)
        assert table.chunks.count() == (number == 3)
        assert [r.record_id for r in table.rejects.collect()] == [1] * (number > 0)


def test_paper_uploaded_again_replaces_the_earlier_one(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    lines = spark.createDataFrame([(1, "a.txt", "/p/one.pdf"), (2, "a.txt", "/p/two.pdf")], "line_id long, list_name string, line string")

    def upload(*papers):
        rows = [(f"file:/p/{name}", datetime(2025, 1, day), len(data), bytearray(data)) for name, day, data in papers]
        arrive(spark, rows, paper_stream.FILE_SCHEMA, source)
        paper_stream.start(spark, source, out, checkpoint, lines, HashingEmbedder(4)).awaitTermination()
        return {(r.doc_id, r.text) for r in paper_stream.read_index(spark, out).collect()}

    assert upload(("one.pdf", 1, b"broken")) == set()
    assert upload(("one.pdf", 2, small_pdf("first words")), ("two.pdf", 2, small_pdf("other"))) == {("one.pdf", "first words"), ("two.pdf", "other")}
    assert paper_stream.read_rejects(spark, out).count() == 0
    again = upload(("one.pdf", 3, small_pdf("old")), ("one.pdf", 4, small_pdf("new words")))
    assert again == {("one.pdf", "new words"), ("two.pdf", "other")}


def test_sessions_of_one_context_ship_the_package_once(spark):
    for session in (spark, spark.newSession()):  # a stream runs its batches in a session of its own
        ship_package(session)
    assert sum(file.endswith("/lexivec.zip") for file in spark.sparkContext.listFiles) == 1
