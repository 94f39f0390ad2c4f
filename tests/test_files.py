"""Jobs that start from files on disk: manifests, papers, stored reports, and one shard of an index."""

from lexivec.operators import search as S
from lexivec.operators.inference import HashingEmbedder
from lexivec.plans import indexing
from lexivec.plans.search import search_shards
from lexivec.session import qualified_path
from lexivec.sources import index_store as store
from small_pdf import small_pdf


def test_paper_folder_is_indexed_and_reused(spark, tmp_path, monkeypatch):
    papers, manifests, out = tmp_path / "papers", tmp_path / "lists" / "deep", str(tmp_path / "index")
    manifests.mkdir(parents=True)
    for name, data in {"x/one.pdf": small_pdf("bugs are fixed", "by people"), "x/two.PDF": small_pdf("tests fail"),
                       "x/same.pdf": small_pdf("a"), "y/same.pdf": small_pdf("b"), "x/bad.pdf": b"<html>"}.items():
        (papers / name).parent.mkdir(parents=True, exist_ok=True)
        (papers / name).write_bytes(data)
    (manifests / "list.txt").write_bytes(b"/x/one.pdf\r\n\n  /x/two.PDF \n/x/one.pdf\n/x/same.pdf\n/y/same.pdf\n/x/bad.pdf\n/x/none.pdf\n")

    def run():
        got = indexing.index_paper_folder(spark, str(tmp_path / "lists"), str(papers), out, HashingEmbedder(16), size=3, overlap=1)
        return {r.path: (r.status, r.n_words, r.n_chunks) for r in got.collect()}

    first = run()
    assert first == {
        "file:/x/one.pdf": ("indexed", 5, 2), "file:/x/two.PDF": ("indexed", 2, 1), "file:/x/bad.pdf": ("unreadable", None, None),
        "file:/x/same.pdf": ("duplicate_id", None, None), "file:/y/same.pdf": ("duplicate_id", None, None),
        "file:/x/none.pdf": ("missing", None, None),
    }
    with monkeypatch.context() as patched:
        patched.setattr(indexing, "index_from_files", None)  # a second build would fail
        assert run() == first
    (papers / "x/two.PDF").write_bytes(small_pdf("tests fail again and again"))
    assert run()["file:/x/two.PDF"] == ("indexed", 5, 2)


def embedder_refusing(word, dim):
    """An embedder that fails on texts with ``word``, to show that they are not embedded again."""

    class Refusing(HashingEmbedder):
        def embed(self, texts):
            assert not any(word in text.split() for text in texts)
            return super().embed(texts)

    return Refusing(dim)


def test_second_question_reuses_the_index(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, "l", "/a/one.pdf"), (2, "l", "/a/two.pdf")], "line_id bigint, list_name string, line string")
    content = {"one": small_pdf("bugs are fixed by people"), "two": small_pdf("tests fail often")}
    files = spark.createDataFrame([(f"file:/a/{n}.pdf", None, len(c), bytearray(c)) for n, c in content.items()],
                                  "path string, modification_time timestamp, length bigint, content binary")
    lines.write.parquet(str(tmp_path / "in/manifest_lines.parquet"))
    files.write.parquet(str(tmp_path / "in/paper_files.parquet"))
    index = str(tmp_path / "index")
    first = indexing.index_and_answer(spark, str(tmp_path / "in"), index, "who fixed bugs?").first()
    assert (first.hits, first.answer, first.error) == ("one.pdf#0", "bugs are fixed by people Question: who fixed bugs?", None)
    monkeypatch.setattr(indexing, "index_from_files", None)  # a second build would fail
    none = indexing.index_and_answer(spark, str(tmp_path / "in"), index, "zebra").first()
    assert (none.hits, none.context) == ("", "")


def test_search_of_one_shard_ignores_the_others(spark, tmp_path):
    rows = [(0, "a", 0, "bug bug fix", [1.0]), (0, "a", 1, "fix code", [1.0]), (1, "b", 0, "bug test code code", [1.0])]
    chunks = spark.createDataFrame(rows, "shard int, doc_id string, chunk_id int, text string, vec array<float>")
    questions = spark.createDataFrame([(1, "bug fix"), (2, "test")], "query_id bigint, query string")
    path = str(tmp_path / "index")
    store.write_index(chunks, path, {})

    def hits(df):
        return sorted((r.query_id, r.rank, r.doc_id, r.chunk_id, round(r.score, 6)) for r in df.collect())

    assert hits(search_shards(spark, path, questions, [0, 1, 1, 9])) == hits(S.bm25_search(S.build_index(chunks), questions))
    for file in (tmp_path / "index" / "postings").glob("build=*/shard=1/*.parquet"):
        file.write_bytes(b"damaged")
    alone = S.bm25_search(S.build_index(chunks.where("shard = 0")), questions)
    assert hits(search_shards(spark, path, questions, [0])) == hits(alone)
    assert search_shards(spark, path, questions, []).count() == 0
    assert qualified_path(spark, path) == f"file:{path}"


def test_scores_are_summed_without_a_table_of_all_matches(spark):
    """Only each block's best hits are shuffled by question; no exchange has a key of question and chunk."""
    rows = [(0, f"d{i}", 0, "common word", [1.0]) for i in range(50)]
    chunks = spark.createDataFrame(rows, "shard int, doc_id string, chunk_id int, text string, vec array<float>")
    questions = spark.createDataFrame([(1, "common")], "query_id bigint, query string")
    found = S.bm25_search(S.build_index(chunks), questions)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == ["d0", "d1", "d10", "d11"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "query_id" in line and "doc_id" in line]
