"""Suffix-array dedup of long repeated byte strings, by prefix-free parsing.

1. A rolling hash picks triggers, and texts are cut into phrases at them.
   The trigger of a position is the smallest hash in the string of
   ``match`` bytes that starts there, so equal strings lie in phrases with
   equal triggers, at the same place.  Phrases overlap, and every such
   string lies whole in exactly one.
2. The dictionary holds each distinct phrase once, the parse lists where each
   occurs.  All but the first occurrence of a phrase repeat earlier text.
3. Only the suffixes of dictionary phrases that share a trigger, and half of
   the text around it, with another phrase are still open.  They are ordered
   among each other, equal ones by their place in the parse: all but the first
   of a run repeat earlier text.

Suffixes are compared over ``match`` bytes only, by hashes of 64 bits or more,
since their order beyond that makes no difference to what is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, work_dir
from .blocks import BYTE_VALUES, Block, blocks, covered, mix, rolling_hashes, span_hashes
from .frames import map_batches
from .stored_texts import join_spans, unpack, with_tag

MATCH_BYTES = 100
TRIGGER_BYTES = 20


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in every window, the leftmost of equal ones."""
    at, best, size = np.arange(len(values), dtype=np.int32), values, 1
    while size < width:
        step = min(size, width - size)
        left = best[:-step] <= best[step:]
        at = np.where(left, at[:-step], at[step:])
        best = np.where(left, best[:-step], best[step:])
        size += step
    return at


def cut_phrases(block: Block, match: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Phrases as runs of string starts: first start, end of starts, middle, and hashes of four stretches.

    These are the trigger, the whole phrase, and the trigger with the bytes
    on its left and on its right that make up half of a string's other bytes.
    Strings that start before the middle hold the left stretch, the others
    the right one.
    """
    n = len(block.data) - match + 1
    if n <= 0:
        return *[np.zeros(0, dtype=np.int64)] * 3, *[np.zeros(0, dtype=np.uint64)] * 4
    values = BYTE_VALUES[block.data]
    hashes = rolling_hashes(values, trigger)
    at = smallest_in_window(hashes, match - trigger + 1)
    whole = np.zeros(len(block.data) + 1, dtype=np.int8)  # string starts that leave room before the document's end
    lasts = np.maximum(block.offsets[1:] - match + 1, block.offsets[:-1])
    np.add.at(whole, block.offsets[:-1], 1)
    np.add.at(whole, lasts, -1)
    whole = np.cumsum(whole[:n], dtype=np.int8) > 0
    edge = np.ones(n + 1, dtype=bool)
    edge[1:-1] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])
    edge[block.offsets[block.offsets <= n]] = True
    edges = np.flatnonzero(edge)
    starts, stops = edges[:-1], edges[1:]
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    place, half = at[starts].astype(np.int64), (match - trigger) // 2
    own = block.document_of(place)
    lefts = np.maximum(place - half, block.offsets[own])
    rights = np.minimum(place + trigger + half, block.offsets[own + 1])
    return (starts, stops, np.clip(place - half, starts, stops), hashes[place], span_hashes(values, starts, stops - 1 + match),
            span_hashes(values, lefts, place + trigger), span_hashes(values, place, rights))


def settle(batch: pa.RecordBatch, row: np.ndarray, starts: np.ndarray, stops: np.ndarray, middle: np.ndarray,
           trigger: np.ndarray, content: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Rows for the spans of a batch, with those that repeat earlier ones of the same batch already ``settled``.

    This keeps what many documents share from travelling more than once per
    batch.  Neighbouring settled spans are merged, and get a random key.
    """
    ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy() if pa.types.is_integer(batch["doc_id"].type) else np.array(batch["doc_id"].to_pylist(), dtype=str)
    order = np.lexsort((batch["tag"].to_numpy(), ids))
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (batch["tag"].to_numpy()[order][1:] != batch["tag"].to_numpy()[order][:-1])
    rank = np.empty(len(ids), dtype=np.int64)
    rank[order] = np.cumsum(new)
    place = (rank[row] << 32) + starts
    key = mix(trigger) ^ content
    order = np.lexsort((place, key))
    first = np.ones(len(key), dtype=bool)
    first[1:] = key[order][1:] != key[order][:-1]
    lowest = np.empty(len(key), dtype=np.int64)
    lowest[order] = place[order][np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
    settled = place > lowest
    opens = np.ones(len(key), dtype=bool)
    opens[1:] = ~(settled[1:] & settled[:-1] & (row[1:] == row[:-1]) & (starts[1:] == stops[:-1]))
    at = np.flatnonzero(opens)
    lasts = np.append(at[1:], len(key)) - 1 if len(at) else at
    lone = mix(trigger[at] + mix(place[at].astype(np.uint64)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(settled[at], lone, trigger[at]).view(np.int64)), pa.array(content[at].view(np.int64)),
        batch["doc_id"].take(pa.array(row[at])), batch["tag"].take(pa.array(row[at])),
        pa.array(starts[at].astype(np.int32)), pa.array(stops[lasts].astype(np.int32)), pa.array(settled[at]),
        pa.array((middle - starts)[at].astype(np.int16)), pa.array((left[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array((right[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
    ], ["trigger", "content", "doc_id", "tag", "start", "stop", "settled", "before_middle", "left", "right"])


def repeated_spans(documents: DataFrame, match: int = MATCH_BYTES, trigger: int = TRIGGER_BYTES) -> DataFrame:
    """``doc_id``, ``tag`` and the starts (``start`` to before ``stop``) of all strings that also start earlier."""
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"trigger long, content long, doc_id {kind}, tag int, start int, stop int, settled boolean, before_middle short, left int, right int"

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for part, block in blocks(batch["text"]):
            *places, trigger_hashes, content, left, right = cut_phrases(block, match, trigger)
            own = block.document_of(places[0])
            places = [place - block.offsets[own] for place in places]
            parts.append((own + part.start, *places, trigger_hashes, content, left, right))
        return settle(batch, *map(np.concatenate, zip(*parts)))

    def suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, parts = batch["spans"], []
        sizes = spans.value_lengths().to_numpy()
        firsts, lasts = (np.array(spans.flatten().field(i)) for i in (0, 1))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        for part, block in blocks(unpack(batch["packed"])):
            own = (owner >= part.start) & (owner < part.stop)
            row = owner[own]
            base, length = block.offsets[row - part.start] + firsts[own], lasts[own] - firsts[own]
            starts = np.repeat(base - np.cumsum(length) + length, length) + np.arange(length.sum())
            row = np.repeat(row, length)
            order = np.argsort(starts, kind="stable")
            starts, row = starts[order], row[order]
            hashes = rolling_hashes(BYTE_VALUES[block.data], match)[starts]
            here = starts - block.offsets[row - part.start]
            parts.append((row, here, here + 1, here, hashes, *[np.zeros(len(hashes), dtype=np.uint64)] * 3))
        return settle(batch, *map(np.concatenate, zip(*parts)))

    folder = work_dir(documents.sparkSession, "repeated-bytes")
    place = ("doc_id", "tag", "start")
    again = F.rank().over(Window.partitionBy("trigger", "content").orderBy(*place)) > 1
    parsed = map_batches(with_tag(documents), parse, schema).withColumn("again", again | F.col("settled"))

    def several(*columns: str) -> Column:
        """Whether different phrases have the same values."""
        own = Window.partitionBy(*columns)
        return F.min("content").over(own) != F.max("content").over(own)

    found = parsed.withColumn("shared", several("trigger")).filter("again or shared")
    found = found.withColumn("on_left", several("trigger", "left")).withColumn("on_right", several("trigger", "right"))
    middle = F.col("start") + F.col("before_middle")
    first = F.when(F.col("again") | F.col("on_left"), F.col("start")).otherwise(middle)
    stop = F.when(F.col("again") | F.col("on_right"), F.col("stop")).otherwise(middle)
    found = found.select("doc_id", "tag", first.alias("start"), stop.alias("stop"), "again").filter("start < stop")
    found = materialize(found, folder + "/phrases")
    open_phrases = join_spans(documents, found.filter("not again"), "inner")
    ordered = map_batches(open_phrases, suffixes, schema).withColumn("again", again | F.col("settled"))
    return found.filter("again").select(*place, "stop").unionByName(ordered.filter("again").select(*place, "stop"))


def remove_repeats(documents: DataFrame, match: int = MATCH_BYTES, trigger: int = TRIGGER_BYTES) -> DataFrame:
    """Remove every byte of a string of ``match`` bytes that also starts earlier.

    Earlier means in a document with a smaller id (null first, then by a hash
    of the text), or further left in the same one.  Strings are judged on the
    input and never cross documents; a null text is empty.  Returns
    ``doc_id``, ``n_bytes``, ``removed`` (the removed runs' starts and ends)
    and ``kept``, the remaining bytes.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept, sizes = [], [], []
        for text, spans in zip(unpack(batch["packed"]), batch["spans"]):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            sizes.append(len(data))
            if not spans.is_valid or not len(spans):
                removed.append([])
                kept.append(data.tobytes())
                continue
            starts, stops = (np.array(spans.values.field(i)) for i in (0, 1))
            gone = covered(starts, stops - 1 + match, len(data))
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            removed.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(data[~gone].tobytes())
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    joined = join_spans(documents, repeated_spans(documents, match, trigger), "left")
    return map_batches(joined, cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
