"""Model calls: server replies through a stand-in transport, width checks, failures of single rows, and rounds."""

import gc

import pytest
from lexivec.operators.inference import (
    Caller, CallPolicy, ExtractiveChat, HashingEmbedder, HttpChat, HttpEmbedder, embed_texts, generate,
)
from lexivec.plans.retrieval import embed_missing


def test_server_adapters_send_and_read_the_protocol():
    calls = []

    def transport(url, payload, timeout):
        calls.append((url, payload))
        return {"embeddings": [[1.0, 2.0]] * len(payload["input"])} if "input" in payload else {"message": {"content": "yes"}}

    assert HttpEmbedder("http://host/", "m", 2, transport=transport).embed(["a", "b"]) == [[1.0, 2.0], [1.0, 2.0]]
    assert HttpChat("http://host", "m", transport=transport).chat([{"role": "user", "content": "q"}]) == "yes"
    assert [url for url, _ in calls] == ["http://host/api/embed", "http://host/api/chat"]
    assert calls[1][1]["stream"] is False
    with pytest.raises(RuntimeError):
        HttpChat("http://host", "m", transport=lambda *_: {"error": "busy"}).chat([])


def uneven():
    """An embedding model whose vectors are as wide as their text is long."""

    class Uneven:  # defined here so that it travels to the workers by value
        name, dim = "uneven", 2

        def embed(self, texts):
            return [[1.0] * len(t) for t in texts]

    return Uneven()


def test_vector_of_another_width_is_an_error(spark):
    df = spark.createDataFrame([("ab",), ("abc",)], "text string").repartition(2, "text")
    with pytest.raises(Exception, match="expected 2"):
        embed_texts(df, uneven()).collect()


def picky():
    """A chat model that refuses messages with the word 'bad', and else answers with the text in brackets."""

    class Picky:
        name = "picky"

        def chat(self, messages):
            text = messages[-1]["content"].partition("\n\n")[2]
            if "bad" in text:
                raise ValueError("refused")
            return f"[{text}]"

    return Picky()


def test_failed_call_concerns_one_row(spark):
    df = spark.createDataFrame([(1, [("user", "x\n\nbad")]), (2, [("user", "x\n\ngood")])],
                               "id int, messages array<struct<role: string, content: string>>")
    got = {r.id: (r.answer, r.error) for r in generate(df, picky()).collect()}
    assert got[2] == ("[good]", None)
    assert got[1][0] is None and "refused" in got[1][1]


def slow_service(folder):
    """A service that notes when each call begins and ends, and rejects the first call for every third text."""

    class Slow:
        name = "slow"

        def chat(self, messages):
            import os
            import time
            import uuid

            text, begin = messages[-1]["content"], time.time()
            time.sleep(0.05)
            earlier = [name for name in os.listdir(folder) if name.startswith(f"{text}-")]
            with open(f"{folder}/{text}-{uuid.uuid4().hex}", "w") as note:
                note.write(f"{begin} {time.time()} {os.getpid()}")
            if int(text) % 3 == 0 and not earlier:
                raise TimeoutError("no reply")
            return f"[{text}]"

    return Slow()


def test_calls_are_spread_limited_and_repeated(spark, tmp_path):
    df = spark.range(60).coalesce(1).selectExpr("id", "array(struct('user' AS role, cast(id AS string) AS content)) AS messages")
    got = {r.id: (r.answer, r.error, r.n_calls) for r in generate(df, slow_service(str(tmp_path)), policy=CallPolicy(16, 2, 0.01)).collect()}
    assert got == {i: (f"[{i}]", None, 2 if i % 3 == 0 else 1) for i in range(60)}
    notes = [note.read_text().split() for note in tmp_path.iterdir()]
    assert len(notes) == 80
    spans = [(float(a), float(b)) for a, b, _ in notes]
    most = max(sum(a <= begin < b for a, b in spans) for begin, _ in spans)
    assert 4 < most <= 16
    assert len({process for *_, process in notes}) > 1


def test_calls_begin_at_the_set_pace():
    import time

    caller = Caller(ExtractiveChat(1), CallPolicy(), 1, gap_s=0.05)
    begin = time.monotonic()
    for _ in range(5):
        assert caller.ask([{"role": "user", "content": "x"}]) == ("x", None, 1)
    assert time.monotonic() - begin >= 0.2


def test_stand_in_chat_skips_the_instruction():
    assert ExtractiveChat(2).chat([{"role": "user", "content": "Answer this:\n\nfirst words here"}]) == "first words"


def test_missing_vectors_are_embedded_once(spark):
    good = '{"doc_id":"a","chunk_id":0,"text":"kept","vec":[1.0,0.0]}'
    lacking = '{"doc_id":"a","chunk_id":1,"text":"lost words","vec":[]}'
    records = spark.createDataFrame([(1, 0, good), (2, 0, lacking)], "record_id bigint, shard int, value string")
    stored = spark.createDataFrame([(0, "a", 0, "kept", [1.0, 0.0], False)],
                                   "shard int, doc_id string, chunk_id int, text string, vec array<float>, re_embedded boolean")
    once = embed_missing(stored, records, HashingEmbedder(2), 2)
    assert {(r.chunk_id, r.re_embedded) for r in once.collect()} == {(0, False), (1, True)}
    twice = embed_missing(once, records, HashingEmbedder(2), 2)
    assert sorted(twice.collect()) == sorted(once.collect())
