"""Vocabulary estimates from sketches stored with an index, against exact counts."""

from lexivec.operators import vocabulary as V
from lexivec.plans import inputs
from lexivec.sources import index_store as store


def test_stored_sketches_estimate_the_whole_vocabulary(spark, sf001, tmp_path):
    chunks = inputs.chunks(spark, sf001).cache()
    index = str(tmp_path)
    store.write_index(chunks, index, {"model": "recorded"})
    store.write_sketches(spark, index)
    store.write_sketches(spark, index)  # nothing is left to do
    sketches = store.open_table(spark, index, "sketches")
    assert sketches.count() == chunks.select("shard").distinct().count()

    exact = {r.word: r.freq for r in V.vocab_merged(chunks).collect()}
    total = sum(exact.values())
    size = V.estimate_vocabulary_size(sketches).first()
    assert size.n_tokens == total
    assert abs(size.n_distinct - len(exact)) <= 0.02 * len(exact)

    top = {r.word: r.freq for r in V.estimate_top_tokens(sketches, 100).collect()}
    assert len(top) == 100
    assert all(abs(freq - exact[word]) <= 0.001 * total for word, freq in top.items())
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert {word for word, freq in exact.items() if freq > hundredth + 0.002 * total} <= set(top)
    assert not any("/chunks/" in file for file in sketches.inputFiles())


def test_no_sketches_give_an_empty_vocabulary(spark):
    none = spark.createDataFrame([], f"shard int, {V.SKETCH_SCHEMA}")
    assert tuple(V.estimate_vocabulary_size(none).first()) == (0, 0)
    assert V.estimate_top_tokens(none).count() == 0
