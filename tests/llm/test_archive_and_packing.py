"""Web archives, benchmark leaks and packed sequences on small made-up rows."""

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from made_up import prose
from tokenizers import Tokenizer

from lexivec.llm import sequence_packing, spaced_seeds, web_archive
from lexivec.llm.blocks import blocks
from lexivec.session import work_dir


def test_archive_round_trip(spark):
    rows = [(i, f"https://www.site{i % 7}.example.org/{i % 50}?q=a b\n", f"<p>{i % 90} é</p>" * 30) for i in range(200)]
    rows += [(200, None, None), (201, "https://u@a.example:80", ""), (202, "no scheme", None), (None, "https://a.example/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = web_archive.write_archive(pages, work_dir(spark, "test-archive"))
    found = web_archive.read_records(archive, web_archive.find_captures(archive, pages)).collect()
    assert len(found) == len(rows)
    html = {page_id: (text or "").encode() for page_id, _, text in rows}
    last = {}
    for page_id, body in html.items():
        last[body] = max(last.get(body, -1), -1 if page_id is None else page_id)
    for row in found:
        body = html[row.page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.payload_bytes == len(body)
        first_hand = row.page_id is None or row.page_id == last[body]
        assert (row.record_type, row.refers_to) == (("response", None) if first_hand else ("revisit", last[body]))
        assert row.payload is None or bytes(row.payload) == body
    one = web_archive.find_captures(archive, spark.createDataFrame([("https://www.site3.example.org/3?q=a b",)], "url string"))
    assert {r.page_id % 50 for r in web_archive.read_records(archive, one).collect()} <= {3}


def test_url_keys_reverse_the_host():
    assert web_archive.url_key("HTTPS://u@News.Example.org:443/a?b#c") == "org,example,news)/a?b"
    assert web_archive.url_key("http://example.org") == "org,example)/"


def test_leaks_survive_replaced_words(spark, nothing, documents):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate([8, 20, 45, 60])] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def changed(text, every):
        return " ".join("other" if every and i % every == every - 1 else w for i, w in enumerate(text.split()))

    rows = [(i, f"{prose(rng, 40)} {changed(items[i][1], every)} {prose(rng, 40)}") for i, every in enumerate([0, 9, 8, 7])]
    rows += [(7, " ".join(items[3][1].split()[:10])), (8, None)]
    leaks = spaced_seeds.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == [(i, i) for i in range(4)]
    clean = spaced_seeds.drop_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(row.doc_id for row in clean.collect()) == [7, 8]
    assert spaced_seeds.find_leaks(nothing, benchmark).count() == 0
    assert spaced_seeds.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_pieces_hold_the_tokenizers_ids(spark, documents, odd_documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = [(900, "It's 3rd-rate; don't ISN'T x'S (A.B)—“q” ĲΣΑΣ é.É a b　c 12,5%"), (901, None)]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    pieces = sequence_packing.pack(sequence_packing.cut_pieces(table, path), 20).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in odd_documents + extra:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for start in range(0, len(ids), 2048):
            expected[doc_id, start // 2048] = (start, len(ids[start : start + 2048]), zlib.crc32(ids[start : start + 2048].tobytes()))
    assert {(p.doc_id, p.piece): (p.start, p.length, p.ids_crc32) for p in pieces} == expected
    places = {}
    for piece in pieces:
        places.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for own in places.values():
        assert [offset for offset, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        assert sum(n for _, n in own) <= 2048
    assert sequence_packing.pack(sequence_packing.cut_pieces(nothing, path)).count() == 0


def test_two_pieces_replace_one_to_close_a_gap():
    lengths = np.array([60, 30, 21, 19])
    sequence, offset = sequence_packing.fill_sequences(lengths, 100)
    assert sequence.tolist() == [0, 1, 0, 0] and offset[[0, 3, 2]].tolist() == [0, 60, 79]
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2049, 3000)
    sequence, _ = sequence_packing.fill_sequences(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.03 * lengths.sum() / 2048


def test_short_texts_are_found_wherever_their_words_are_replaced():
    for n in range(1, 25):
        words = [f"w{i}" for i in range(n)]
        places = list(itertools.combinations(range(n), n // 5))
        texts = [" ".join(["before", *("other" if i in changed else w for i, w in enumerate(words)), "after"]) for changed in places]
        index = spaced_seeds.SeedIndex.build([0], [" ".join(words)])
        found = [(row, start) for row, _, start, _ in spaced_seeds._matches(pa.array(texts), index)]
        assert found == [(row, 1) for row in range(len(texts))]


def test_texts_without_spaces_are_found():
    items = ["北京是中华人民共和国的首都,也是一座古城", "ภาษาไทยไม่มีช่องว่าง", "𠀀𠀁𠀂", "東京 tower 2"]
    texts = ["我们知道北京是中华人民共和国的首府,也是一座古城。", "x" + items[1], "𠀀𠀁𠀂", "この東京Tower 2", "首都", "é", None, "北", "京是中华"]
    index = spaced_seeds.SeedIndex.build(list(range(4)), items)
    assert [(row, item) for row, item, *_ in spaced_seeds._matches(pa.array(texts), index)] == [(i, i) for i in range(4)]
    (_, block), = blocks(pa.array(["ab京c 北京", "京", "é京"]))
    assert spaced_seeds._words(block)[1].tolist() == [0, 5, 6, 8]
