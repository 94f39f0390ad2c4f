"""The segmented index: after every step it holds and finds what a full build of the same papers does."""

import os
import random

import pytest

from lexivec.operators import search as S
from lexivec.sources.chunk_records import CHUNK_SCHEMA
from lexivec.sources.segments import SegmentedIndex


@pytest.fixture(scope="module")
def papers():
    """Made-up papers of a few chunks each."""
    rng = random.Random(6)
    words = "bug fix code test change commit review merge branch patch".split()
    return {f"p{i}": [(i % 3, f"p{i}", c, " ".join(rng.choices(words, k=12)), [float(c), 1.0]) for c in range(i % 4 + 1)] for i in range(12)}


def stored_rows(path):
    """Modification times of all data files of the index."""
    return {os.path.join(root, f): os.stat(os.path.join(root, f)).st_mtime_ns
            for table in ("chunks", "postings") for root, _, files in os.walk(f"{path}/{table}") for f in files}


def test_steps_equal_full_builds(spark, papers, tmp_path):
    path, present = str(tmp_path), set()
    questions = spark.createDataFrame([(1, "bug fix review"), (2, "merge branch branch")], "query_id bigint, query string")
    chunks = lambda ids: spark.createDataFrame([row for i in sorted(ids) for row in papers[i]], CHUNK_SCHEMA)
    ids = lambda *numbers: {f"p{i}" for i in numbers}
    named = lambda ids: spark.createDataFrame([(i,) for i in sorted(ids)], "doc_id string")
    index = SegmentedIndex(spark, path)
    assert index.count_chunks() == 0

    steps = [("add", ids(0, 1, 2, 3)), ("add", ids(4, 5, 6)), ("remove", ids(1, 5)), ("add", ids(1, 7)), ("remove", ids(7)),
             ("merge", set()), ("add", ids(7, 8)), ("merge", set())]
    for action, changed in steps:
        before = stored_rows(path)
        if action == "add":
            index.add(chunks(changed))
            present |= changed
        elif action == "remove":
            index.remove(named(changed))
            present -= changed
        else:
            index.merge()
            assert len(index.segments) == 1 and index.unused() == []
        if action != "merge":
            assert before.items() <= stored_rows(path).items()  # no stored file is touched
        reader, whole = SegmentedIndex(spark, path), S.build_index(chunks(present))
        assert index.count_chunks() == reader.count_chunks() == chunks(present).count()
        assert sorted(map(str, reader.table("chunks").collect())) == sorted(map(str, chunks(present).collect()))
        found, expected = (sorted(map(tuple, S.bm25_search(i, questions, 5).collect())) for i in (reader.search_index(), whole))
        assert [row[:4] for row in found] == [row[:4] for row in expected]
        assert [row[4] for row in found] == pytest.approx([row[4] for row in expected])
