"""SimHash groups against comparison of all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexivec.llm import simhash
from lexivec.llm.blocks import blocks
from lexivec.llm.components import connected_components


def fingerprint(text):
    lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """The smallest key that each key can reach over links of at most three bits."""
    label = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups_equal_brute_force(documents, odd_documents):
    rows = simhash.near_duplicates(documents).collect()
    expected = {doc_id: fingerprint(text) for doc_id, text in odd_documents}
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == expected
    assert {row.doc_id: row.component_id for row in rows} == groups(expected)


def test_links_join_exactly_what_three_bits_join(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(12)]
    for distance in (1, 2, 3, 3, 3, 4, 4, 5):
        for value in values[:12]:
            for bit in rng.sample(range(64), distance):
                value ^= 1 << bit
            values.append(value)
    signed = [value - 2**64 if value >= 2**63 else value for value in values]
    nodes = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    partners = simhash.possible_partners(nodes)
    roots = {row.a: row.b for row in connected_components(simhash.links(partners)).collect()}
    expected = groups({value: value % 2**64 for value in signed})
    assert {value: roots.get(value, value) for value in signed} == expected


def test_one_document_of_each_group_stays(documents, odd_documents, nothing, repeated_rows):
    stay = simhash.drop_near_duplicates(documents)
    assert stay.columns == documents.columns
    label = groups({doc_id: fingerprint(text) for doc_id, text in odd_documents})
    assert sorted(row.doc_id for row in stay.collect()) == sorted(set(label.values()))
    assert simhash.drop_near_duplicates(nothing).count() == 0
    assert simhash.drop_near_duplicates(repeated_rows).select(F.count_distinct("text")).first()[0] == 2


def test_fingerprints_of_many_words_take_little_memory():
    text = "".join(f"{i} " for i in range(200_000))
    [(_, block)] = blocks(pa.array([text, "one two"]))
    tracemalloc.start()
    found = simhash.fingerprints_of(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [fingerprint(text), fingerprint("one two")]
    assert peak < 80 << 20
