"""Stored index and JSON Lines export: exact round trips, shard replacement, reuse and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lexivec.sources import index_store as store
from lexivec.sources.chunk_records import CHUNK_COLUMNS, CHUNK_SCHEMA, load_chunks
from lexivec.sources.json_lines import read_json_lines, write_json_lines

PARAMS = {"num_shards": 3, "dim": 4}

# Made-up chunks for the test; texts carry the characters an export must preserve.
ODD_TEXTS = [
    "plain words here",
    ' starts with a space and has a "quote"',
    "tab\there, line\nbreak and a \x01 control",
    "ligature ﬁ and no-break space",
    "emoji \U0001F600 CJK 中文 math \U0001D400",
    "back\\slash and } brace {",
    "",
]


def odd_chunks(spark):
    rows = []
    for i, text in enumerate(ODD_TEXTS):
        for shard in range(3):
            rows.append((shard, f"doc {shard}/{i}.pdf", i, text, [0.5, -0.5, 0.25 * i, 1e-7]))
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def as_set(df):
    return {(r.shard, r.doc_id, r.chunk_id, r.text, tuple(r.vec)) for r in df.select(*CHUNK_COLUMNS).collect()}


def new_folder():
    return tempfile.mkdtemp(prefix="lexivec-test-")


def test_json_lines_round_trip_is_exact(spark):
    chunks = odd_chunks(spark)
    out = new_folder() + "/records"
    write_json_lines(chunks, out)
    back = read_json_lines(spark, out, dim=4)
    assert back.rejects.count() == 0
    assert as_set(back.chunks) == as_set(chunks)


def test_index_round_trip_is_exact(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    manifest = store.write_index(chunks, path, PARAMS)
    assert {(r.shard, r.n_chunks, r.status) for r in manifest.collect()} == {
        (s, len(ODD_TEXTS), "complete") for s in range(3)
    }
    back, skipped = store.read_chunks(spark, path)
    assert skipped == []
    assert as_set(back) == as_set(chunks)


def file_times(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            full = os.path.join(root, f)
            out[full] = os.stat(full).st_mtime_ns
    return out


def test_replace_shard_leaves_other_shards_untouched(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    store.write_index(chunks, path, PARAMS)
    before = file_times(path + "/chunks")
    new_rows = chunks.where("shard = 1").withColumn("text", F.upper("text"))
    back = store.replace_shard(spark, path, 1, new_rows, PARAMS)
    after = file_times(path + "/chunks")
    assert before == {f: after[f] for f in before}
    assert all("shard=1" in f for f in set(after) - set(before) if f.endswith(".parquet"))
    expected = as_set(chunks.where("shard != 1")) | as_set(new_rows)
    assert as_set(back) == expected


def test_reuse_needs_a_complete_index_with_equal_parameters(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    assert not store.can_reuse(spark, path, PARAMS)
    assert store.reuse_or_build(spark, path + "/index", chunks, PARAMS) == "build"
    assert store.reuse_or_build(spark, path + "/index", chunks, PARAMS) == "reuse"
    assert store.reuse_or_build(spark, path + "/index", chunks, {**PARAMS, "dim": 8}) == "build"
    assert store.can_reuse(spark, path + "/index", {**PARAMS, "dim": 8})
    assert not store.can_reuse(spark, path + "/index", PARAMS)


def stop_after_first_shard(spark, chunks, path):
    """A build of three shards that stopped when only shard 0 was recorded."""
    done = store.write_tables(chunks.where("shard = 0"), path)
    store.write_record(spark, path, PARAMS, done, [0, 1, 2])
    store.write_tables(chunks.where("shard = 1 and chunk_id < 3"), path)


def test_partly_finished_index_is_not_reused(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    stop_after_first_shard(spark, chunks, path)
    assert not store.can_reuse(spark, path, PARAMS)
    assert store.reuse_or_build(spark, path, chunks, PARAMS) == "build"
    assert as_set(store.read_chunks(spark, path)[0]) == as_set(chunks)


def test_stopped_rebuild_leaves_the_earlier_index(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    store.write_index(chunks, path, PARAMS)
    store.write_tables(chunks.where("shard = 0").withColumn("text", F.lit("new")), path)  # stopped before its record
    assert as_set(store.read_chunks(spark, path)[0]) == as_set(chunks)
    assert store.can_reuse(spark, path, PARAMS)


def test_resume_with_other_parameters_rebuilds_everything(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    stop_after_first_shard(spark, chunks.withColumn("text", F.lit("old")), path)
    assert store.resume_build(spark, path, chunks, {**PARAMS, "dim": 8}) == [0, 1, 2]
    assert as_set(store.read_chunks(spark, path)[0]) == as_set(chunks)


def test_resume_finishes_only_incomplete_shards(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    stop_after_first_shard(spark, chunks, path)
    assert store.resume_build(spark, path, chunks, PARAMS) == [1, 2]
    assert store.completed_shards(spark, path, PARAMS) == {0, 1, 2}
    back, _ = store.read_chunks(spark, path)
    assert as_set(back) == as_set(chunks)
    assert store.resume_build(spark, path, chunks, PARAMS) == []


def test_unreadable_file_fails_unless_skipping(spark):
    chunks = odd_chunks(spark)
    path = new_folder()
    store.write_index(chunks, path, PARAMS)
    shard2 = [f for f in file_times(path + "/chunks") if "shard=2" in f and f.endswith(".parquet")]
    for f in shard2:
        with open(f, "wb") as fh:
            fh.write(b"not a parquet file")
        crc = os.path.join(os.path.dirname(f), "." + os.path.basename(f) + ".crc")
        if os.path.exists(crc):
            os.remove(crc)
    with pytest.raises(Exception):
        store.read_chunks(spark, path)[0].count()
    back, skipped = store.read_chunks(spark, path, skip_unreadable=True)
    assert sorted(os.path.basename(s) for s in skipped) == sorted(os.path.basename(f) for f in shard2)
    assert as_set(back) == as_set(chunks.where("shard != 2"))


def test_file_damaged_in_its_middle_is_skipped_whole(spark):
    chunks = spark.range(20_000).selectExpr(
        "cast(id % 2 AS int) AS shard", "cast(id AS string) AS doc_id", "0 AS chunk_id", "repeat(sha2(cast(id AS string), 256), 4) AS text",
        "array(cast(id AS float)) AS vec")
    path = new_folder()
    store.write_index(chunks.repartition(1), path, PARAMS)
    (file,) = [f for f in file_times(path + "/chunks") if "shard=1" in f and f.endswith(".parquet")]
    with open(file, "r+b") as fh:
        fh.seek(os.path.getsize(file) * 9 // 10)
        fh.write(b"damaged " * 500)
    os.remove(os.path.join(os.path.dirname(file), "." + os.path.basename(file) + ".crc"))
    back, skipped = store.read_chunks(spark, path, skip_unreadable=True)
    assert [os.path.basename(f) for f in skipped] == [os.path.basename(file)]
    assert back.where("shard = 1").count() == 0 and back.count() == 10_000


def test_decoder_rejects_bad_records_and_keeps_repeats_once(spark):
    # Made-up raw records: valid, repeated, conflicting, malformed and mistyped ones.
    good = '{"doc_id":"a.pdf","chunk_id":0,"text":"x y","vec":[1,0,0,0]}'
    rows = [
        (1, 0, good),
        (2, 0, good),
        (3, 1, '{"doc_id":"b.pdf","chunk_id":0,"text":"x","vec":[1,0,0,0]}'),
        (4, 1, '{"doc_id":"b.pdf","chunk_id":0,"text":"other","vec":[1,0,0,0]}'),
        (5, 2, '{"doc_id":"c.pdf","chunk_id":0,"text":"cut'),
        (6, 2, '{"doc_id":"c.pdf","chunk_id":"1","text":"t","vec":[1,0,0,0]}'),
        (7, 2, '{"doc_id":"c.pdf","chunk_id":2,"text":"t","vec":[1,0,0]}'),
        (8, 2, '{"doc_id":"c.pdf","chunk_id":3,"text":"t"}'),
        (9, 2, '{"doc_id":"c.pdf","chunk_id":4,"text":"t","vec":[1,NaN,0,0]}'),
    ]
    raw = spark.createDataFrame(rows, "record_id bigint, shard int, value string")
    load = load_chunks(raw, dim=4)
    assert {(r.doc_id, r.chunk_id) for r in load.chunks.collect()} == {("a.pdf", 0)}
    reasons = {r.record_id: r.reason for r in load.rejects.collect()}
    assert reasons == {3: "conflict", 4: "conflict", 5: "malformed", 6: "bad_field", 7: "wrong_dim",
                       8: "no_vec", 9: "malformed"}


def test_one_pass_store_equals_load(spark, sf001):
    from lexivec.session import read_table
    from lexivec.sources.chunk_records import write_chunk_load

    records = read_table(spark, sf001, "chunk_records")
    expected = load_chunks(records)
    stored = write_chunk_load(records, new_folder())
    assert as_set(stored.chunks) == as_set(expected.chunks)
    cols = ["record_id", "shard", "doc_id", "chunk_id", "reason"]
    assert sorted(tuple(r) for r in stored.rejects.select(*cols).collect()) == sorted(
        tuple(r) for r in expected.rejects.select(*cols).collect()
    )


def test_text_after_the_object_is_malformed(spark):
    # Made-up records: a valid object followed by something else.
    good = '{"doc_id":"a.pdf","chunk_id":0,"text":"x","vec":[1,0,0,0]}'
    values = [f" {good}\n", good + "}", f"{good} {good}", f"{good},{good}", f"{good}] [{good}", f"[{good}]", "{}"]
    raw = spark.createDataFrame(list(enumerate(values)), "record_id bigint, value string").withColumn("shard", F.lit(0))
    load = load_chunks(raw, dim=4)
    assert load.chunks.count() == 1
    reasons = {r.record_id: r.reason for r in load.rejects.collect()}
    assert reasons == {**dict.fromkeys(range(1, 6), "malformed"), 6: "bad_field"}


def test_each_record_is_parsed_once(spark, sf0001):
    from lexivec.plans import inputs

    plan = inputs.chunks(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_document_recorded_on_two_shards_is_a_mismatch(spark):
    from lexivec.plans.chunks import check_shards

    vec = ",".join(["1"] * 128)
    value = '{"doc_id":"42","chunk_id":0,"text":"x","vec":[' + vec + "]}"
    raw = spark.createDataFrame([(1, 2, value), (2, 3, value)], "record_id bigint, shard int, value string")
    assert [tuple(r) for r in check_shards(raw, 4).collect()] == [("42", 2, 2, True)]
