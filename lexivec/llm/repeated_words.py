"""Substring dedup of passages of words that occur anywhere else, by fixed-block anchors.

Every document is cut into non-overlapping reference blocks, short enough that
any passage of the wanted length holds a whole one.  The index of these blocks
is probed with the rolling window at every word of every document.  Around the
hits, whole passages are compared by hash, and neighbouring repeats join to
maximal ones.

Probes far outnumber documents, so they do not travel as rows.  A task sorts
the hashes of a few million words into buckets, and sends each bucket's hashes
as one array.  What repeats within such a group of documents is settled there:
however common a passage is, each group sends it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package, shuffle_partitions, work_dir
from .blocks import Block, blocks, covered, repeats, rolling_hashes, windows
from .frames import map_batches
from .stored_texts import join_spans, unpack, with_tag

PASSAGE_WORDS = 35
GROUP_WORDS = 2_000_000  # words whose hashes a task gathers before it sends them
BUCKETS_PER_PARTITION = 4
BUCKET_BYTES = 64 << 20  # text whose hashes one bucket holds, at most about

#: Hashes of some words of a group, where they start, and which of them are reference blocks.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def block_words(passage: int) -> int:
    """The longest reference block of which every passage holds a whole one."""
    return (passage + 1) // 2


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash and document, and the documents' offsets in words."""
    starts, ends = block.words()
    return block.hashes(starts, ends), block.document_of(starts), np.searchsorted(starts, block.offsets)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


class Group:
    """The findings of some documents, gathered until they are sent."""

    def __init__(self, buckets: int, key_type: str):
        self.buckets, self.key_type = buckets, key_type
        self.parts: list[Found] = []
        self.ids: list[pa.Array] = []
        self.tags: list[pa.Array] = []
        self.offsets, self.words = [np.zeros(1, dtype=np.int64)], 0

    def add(self, found: Found, ids: pa.Array, tags: pa.Array, offsets: np.ndarray) -> None:
        self.parts.append((found[0], (found[1] + self.words).astype(np.int32), found[2]))
        self.ids.append(ids)
        self.tags.append(tags)
        self.offsets.append(offsets[1:] + self.words)
        self.words += int(offsets[-1])

    def messages(self, group: int) -> pa.RecordBatch:
        """One row for each bucket, and one with the documents and the places that are settled already."""
        hashes, places, reference = map(np.concatenate, zip(*self.parts))
        again, earlier = repeats(hashes)
        settled = places[again]
        first = again & ~earlier  # stands for all its repeats, so it is a reference block if any of them is
        reference[first] = np.isin(hashes[first], hashes[again & reference])
        hashes, places, reference = hashes[~earlier], places[~earlier], reference[~earlier]
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keys = hashes if self.key_type == "<u8" else (hashes >> np.uint64(32)).astype(self.key_type)
        keys, places, reference = keys[order], places[order], reference[order]
        edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[b], edges[b + 1])
            steps = np.diff(places[own], prepend=np.int32(0))
            rows.append((b, group, keys[own].tobytes(), _packed(steps), np.packbits(reference[own]).tobytes(), None))
        rows.append(((group + (group >> 32)) % self.buckets, group, None, _packed(np.diff(np.sort(settled), prepend=np.int32(0))), None, np.concatenate(self.offsets)))
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        n = len(rows) - 1
        for values in (self.ids, self.tags):
            whole = pa.concat_arrays(values)
            columns.append(pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(whole)], pa.int32()), whole))
        return pa.RecordBatch.from_arrays(columns, ["bucket", "group", "keys", "places", "reference", "offsets", "ids", "tags"])


def _exchange(documents: DataFrame, find: Callable[[pa.RecordBatch], Iterator[tuple[slice, Found, np.ndarray]]],
              hit: Callable[[np.ndarray, np.ndarray], np.ndarray], key_type: str, reach: int, n_bytes: int) -> DataFrame:
    """Find hashes in documents, decide per bucket which of them hit, and return those places as spans.

    A hit at a word makes the span that starts ``reach`` words before it and
    ends with it.  ``n_bytes`` is the size of all texts, which sets the
    number of buckets.  Returns ``doc_id``, ``tag``, ``start`` and ``stop``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    buckets = max(BUCKETS_PER_PARTITION * shuffle_partitions(spark), -(-n_bytes // BUCKET_BYTES))
    kind = dict(documents.dtypes)["doc_id"]
    schema = (f"bucket int, group long, keys binary, places binary, reference binary, offsets array<long>, "
              f"ids array<{kind}>, tags array<int>")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number = Group(buckets, key_type), TaskContext.get().partitionId() << 32  # the same if the task runs again
        for batch in batches:
            for part, found, offsets in find(batch):
                size = part.stop - part.start
                group.add(found, batch["doc_id"].slice(part.start, size), batch["tag"].slice(part.start, size), offsets)
                if group.words >= GROUP_WORDS:
                    yield group.messages(number)
                    group, number = Group(buckets, key_type), number + 1
        if group.parts:
            yield group.messages(number)

    def decide(rows: pa.Table) -> pa.Table:
        sent = rows.filter(rows["keys"].is_valid())
        keys = [np.frombuffer(k, dtype=key_type) for k in sent["keys"].to_pylist()]
        if not keys:
            return rows
        flags = [np.unpackbits(np.frombuffer(f, dtype=np.uint8), count=len(k)).astype(bool) for f, k in zip(sent["reference"].to_pylist(), keys)]
        hits = np.split(hit(np.concatenate(keys), np.concatenate(flags)), np.cumsum([len(k) for k in keys])[:-1])
        places = [_packed(np.diff(np.cumsum(_unpacked(p, "<i4"))[h], prepend=0).astype("<i4")) if h.any() else None
                  for p, h in zip(sent["places"].to_pylist(), hits)]
        at = sent.schema.get_field_index("places")
        sent = sent.set_column(at, "places", pa.array(places, pa.binary()))
        sent = sent.set_column(sent.schema.get_field_index("keys"), "keys", pa.nulls(len(sent), pa.binary()))
        return pa.concat_tables([rows.filter(rows["keys"].is_null()), sent.filter(sent["places"].is_valid())])

    def locate(rows: pa.Table) -> pa.Table:
        places = np.concatenate([np.cumsum(_unpacked(p, "<i4")) for p in rows["places"].to_pylist()]).astype(np.int64)
        listing = rows.filter(rows["offsets"].is_valid())
        offsets, ids, tags = (listing[name].combine_chunks().flatten() for name in ("offsets", "ids", "tags"))
        offsets = offsets.to_numpy()
        row = np.searchsorted(offsets, places, side="right") - 1
        starts = np.maximum(places - reach, offsets[row])
        open_ = covered(starts, places + 1, int(offsets[-1]))
        edge = np.zeros(len(open_) + 1, dtype=bool)
        edge[offsets] = True  # spans end with their document
        before = np.concatenate([[False], open_[:-1]])
        begins = np.flatnonzero(open_ & (~before | edge[:-1]))
        ends = np.flatnonzero(open_ & (~np.concatenate([open_[1:], [False]]) | edge[1:])) + 1
        row = np.searchsorted(offsets, begins, side="right") - 1
        columns = [ids.take(pa.array(row)), tags.take(pa.array(row)), pa.array(begins - offsets[row], pa.int32()), pa.array(ends - offsets[row], pa.int32())]
        return pa.table(columns, names=["doc_id", "tag", "start", "stop"])

    decided = documents.mapInArrow(send, schema).groupBy("bucket").applyInArrow(decide, schema)
    return decided.groupBy("group").applyInArrow(locate, f"doc_id {kind}, tag int, start int, stop int")


def _hits_reference(keys: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Which keys equal a reference block other than themselves."""
    index, n = np.unique(keys[reference], return_counts=True)
    if not len(index):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(index, keys), len(index) - 1)
    return (index[at] == keys) & (n[at] > reference)


def repeated_passages(documents: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, ``tag`` and the starts (``start`` to before ``stop``) of all passages that also start elsewhere."""
    width = block_words(passage)

    def probes(batch: pa.RecordBatch) -> Iterator[tuple[slice, Found, np.ndarray]]:
        for part, block in blocks(batch["text"]):
            hashes, document, offsets = _hashes(block)
            at = windows(document, width)
            yield part, (rolling_hashes(hashes, width)[at], at, (at - offsets[document[at]]) % width == 0), offsets

    def passages(batch: pa.RecordBatch) -> Iterator[tuple[slice, Found, np.ndarray]]:
        spans = batch["spans"]
        sizes = spans.value_lengths().to_numpy()
        firsts, lasts = (np.array(spans.flatten().field(i)) for i in (0, 1))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        for part, block in blocks(unpack(batch["packed"])):
            hashes, document, offsets = _hashes(block)
            own = (owner >= part.start) & (owner < part.stop)
            base = offsets[owner[own] - part.start]
            near = covered(base + firsts[own], base + lasts[own], len(hashes))
            at = windows(document, passage)
            at = at[near[at]]
            yield part, (rolling_hashes(hashes, passage)[at], at, np.zeros(len(at), dtype=bool)), offsets

    folder = work_dir(documents.sparkSession, "repeated-words")
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    near = _exchange(with_tag(documents), probes, _hits_reference, "<u4", passage - width, n_bytes)
    candidates = join_spans(documents, materialize(near, folder + "/candidates"), "inner")
    return _exchange(candidates, passages, lambda keys, _: repeats(keys)[0], "<u8", 0, n_bytes)


def remove_repeats(documents: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word of a passage of ``passage`` words that also starts anywhere else.

    Passages are judged on the input and never cross documents; a null text
    has no words.  Rows that repeat both id and text are different places, so
    their passages repeat.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(unpack(batch["packed"]).to_pylist(), batch["spans"]):
            words = text.split()
            n_words.append(len(words))
            if spans.is_valid and len(spans):
                starts, stops = (np.array(spans.values.field(i)) for i in (0, 1))
                gone = covered(starts, stops - 1 + passage, len(words))
                words = [words[i] for i in np.flatnonzero(~gone)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    joined = join_spans(documents, repeated_passages(documents, passage), "left")
    return map_batches(joined, cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_removed long, kept binary")
