"""Removal of repeated bytes and passages against brute force."""

import re
from collections import Counter

import pytest

from lexivec.llm import repeated_bytes, repeated_words


def without_repeats(documents, match):
    seen, result = set(), {}
    for doc_id, text in sorted(documents, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - match + 1):
            if data[i : i + match] in seen:
                gone[i : i + match] = b"\1" * match
            seen.add(data[i : i + match])
        result[doc_id] = bytes(byte for byte, removed in zip(data, gone) if not removed)
    return result


def test_repeated_bytes_equal_brute_force(documents, odd_documents):
    rows = repeated_bytes.remove_repeats(documents).collect()
    expected = without_repeats(odd_documents, 100)
    assert {row.doc_id: bytes(row.kept) for row in rows} == expected
    lengths = {doc_id: len((text or "").encode()) for doc_id, text in odd_documents}
    assert {row.doc_id: row.n_bytes for row in rows} == lengths
    assert all(row.n_bytes - sum(s.stop - s.start for s in row.removed) == len(row.kept) for row in rows)


def test_repeated_passages_equal_brute_force(documents, odd_documents):
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in odd_documents}
    times = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for doc_id, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 34):
            if times[tuple(own[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected[doc_id] = " ".join(word for word, removed in zip(own, gone) if not removed)
    rows = repeated_words.remove_repeats(documents).collect()
    assert {row.doc_id: bytes(row.kept).decode() for row in rows} == expected
    assert {row.doc_id: row.n_words for row in rows} == {doc_id: len(own) for doc_id, own in words.items()}


def test_passages_are_found_past_a_part_that_repeats_beside_them(spark):
    words = [f"p{i}" for i in range(35)]
    rows = [(1, " ".join(["x", *words[:18]])), (2, " ".join(words)), (3, " ".join(["y", *words])), (4, "")]
    halves = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = {row.doc_id: row.n_removed for row in repeated_words.remove_repeats(halves).collect()}
    assert found == {1: 0, 2: 35, 3: 35, 4: 0}


@pytest.mark.parametrize("remove", [repeated_bytes.remove_repeats, repeated_words.remove_repeats])
def test_empty_table_and_repeated_rows(remove, nothing, repeated_rows):
    assert remove(nothing).collect() == []
    assert remove(repeated_rows).count() == 6


def test_rows_with_equal_id_and_text_count_as_one(repeated_rows):
    rows = repeated_bytes.remove_repeats(repeated_rows).collect()
    kept = sorted(len(row.kept) > 100 for row in rows)
    assert kept == [False] * 5 + [True]  # the row without an id comes first
