"""Benchmark decontamination: find benchmark passages in documents, even with some words replaced.

A spaced seed hashes only some of the words in a short window, so a replaced
word between them does not hide a copy.  Short texts are cut into more pieces
than words may be replaced, so one piece is always whole, and each piece is a
seed.  Seeds of the benchmark texts are looked up at every word of every
document, and each hit is checked by laying the whole benchmark text over the
document there and counting equal words.
The benchmark is read in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import LOWER, Block, blocks, byte_class, span_hashes, text_bytes
from .frames import map_batches

#: Words of a window that each seed looks at.
MASKS = (
    (0, 1, 2, 4, 6, 9, 10, 11),
    (0, 2, 3, 5, 7, 8, 10, 11),
    (0, 1, 3, 4, 5, 8, 9, 11),
    (0, 1, 2, 3, 4, 5, 6, 7),
)
STRETCH = 25  # words that must agree, or the whole benchmark text if it is shorter
MIN_EQUAL = 0.8
BLOCK_WORDS = 500_000  # words of benchmark text sent to the tasks at once

WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # after lower-casing A-Z
FILTER_BITS = 20

#: The first two bytes of characters in scripts without spaces (Thai, Lao, Burmese, Khmer, Chinese, Japanese).
UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    UNSPACED[_first : _last + 1] = True


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and each document's offsets in them.

    In scripts without spaces, every character is a word.
    """
    lower = LOWER[block.data]
    starts, ends = block.runs(WORD, lower)
    wide = np.flatnonzero(lower[:-1] >= 0xE0)
    wide = wide[UNSPACED[lower[wide].astype(np.int64) << 8 | lower[wide + 1]]]
    if len(wide):
        edges = np.concatenate([wide, wide + np.where(lower[wide] >= 0xF0, 4, 3)])
        starts, ends = (np.union1d(own, np.setdiff1d(edges, other)) for own, other in ((starts, ends), (ends, starts)))
    return block.hashes(starts, ends, lower), np.searchsorted(starts, block.offsets)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed of the window that starts at each word."""
    n = max(0, len(words) - mask[-1])
    seed = np.zeros(n, dtype=np.uint64)
    for offset in mask:
        seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
    return seed ^ (seed >> np.uint64(29))


def pieces(n_words: int) -> tuple[int, int]:
    """How many pieces a short text is cut into, one more than the words that may differ, and the words in each."""
    n = 1 + sum((n_words - changed) / n_words >= MIN_EQUAL for changed in range(1, n_words))
    return n, n_words // n


@dataclass
class SeedIndex:
    """The seeds of some benchmark texts."""

    items: list
    words: np.ndarray
    offsets: np.ndarray
    seeds: list[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]  # mask, sorted seeds, their words, first-bits filter

    @classmethod
    def build(cls, items: list, texts: list[str]) -> SeedIndex:
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words, offsets = _words(Block(data, offsets))
        lengths = np.diff(offsets)
        cuts = np.array([(0, 0), *map(pieces, range(1, STRETCH))])[np.where(lengths < STRETCH, lengths, 0)]
        masks = [*MASKS, *(tuple(range(n)) for n in np.unique(cuts[:, 1]).tolist() if n)]
        seeds = []
        for mask in masks:
            values = _seeds(words, mask)
            own = np.searchsorted(offsets, np.arange(len(values)), side="right") - 1
            place = np.arange(len(values)) - offsets[own]
            if mask in MASKS:
                fits = (lengths[own] >= STRETCH) & (place + mask[-1] < lengths[own])
            else:
                fits = (cuts[own, 1] == len(mask)) & (place % len(mask) == 0) & (place < cuts[own, 0] * len(mask))
            at = np.flatnonzero(fits)
            at = at[np.argsort(values[at], kind="stable")]
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[values[at] >> np.uint64(64 - FILTER_BITS)] = True
            seeds.append((mask, values[at], at, known))
        return cls(items, words, offsets, seeds)

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (document, word of ``words`` at which a benchmark text would start there, number of that text)."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for mask, seeds, at, known in self.seeds:
            values = _seeds(words, mask)
            place = np.flatnonzero(known[values >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(seeds, values[place], side=side) for side in ("left", "right"))
            n = high - low
            there = at[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            item = np.searchsorted(self.offsets, there, side="right") - 1
            here = np.repeat(place, n)
            document = np.searchsorted(offsets, here, side="right") - 1
            found.append(np.stack([document, here - (there - self.offsets[item]), item], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: np.ndarray, offsets: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """For each hit, the largest share of equal words in a stretch of the benchmark text laid over the document there."""
        document, start, item = hits.T
        size = np.diff(self.offsets)[item]
        firsts = np.cumsum(size) - size
        hit = np.repeat(np.arange(len(hits)), size)
        place = np.arange(len(hit)) - firsts[hit]
        here = start[hit] + place
        equal = (here >= offsets[document][hit]) & (here < offsets[document + 1][hit])
        equal &= self.words[self.offsets[item][hit] + place] == words[np.clip(here, 0, len(words) - 1)]
        sums = np.concatenate([[0], np.cumsum(equal)])
        width = np.minimum(size, STRETCH)
        ends = np.minimum(np.arange(len(hit)) + width[hit], (firsts + size)[hit])  # stretches cut short hold no more
        return np.maximum.reduceat(sums[ends] - sums[:-1], firsts) / width


def index_benchmark(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes over all benchmark texts, each of about ``BLOCK_WORDS`` words; null texts are skipped."""
    items, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").distinct().toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield SeedIndex.build(items, texts)
            items, texts, size = [], [], 0
    yield SeedIndex.build(items, texts)


def _matches(texts: pa.Array, index: SeedIndex) -> Iterator[tuple[int, int, int, float]]:
    """(row, number of the benchmark text, its first word's place, share of equal words), the best place for each pair."""
    for part, block in blocks(texts):
        words, offsets = _words(block)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        hits = index.hits(words, offsets)
        batch = np.cumsum(np.diff(index.offsets)[hits[:, 2]]) // BLOCK_WORDS
        for some in np.split(hits, np.flatnonzero(np.diff(batch)) + 1) if len(hits) else []:
            shares = index.overlaps(words, offsets, some)
            found = shares >= MIN_EQUAL
            for (document, start, item), share in zip(some[found].tolist(), shares[found].tolist()):
                key = (part.start + document, item)
                best[key] = max(best.get(key, (0.0, 0)), (share, int(offsets[document]) - start))
        yield from ((row, item, -shift, share) for (row, item), (share, shift) in sorted(best.items()))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark text found in it: ``doc_id``, ``item_id``, ``start`` (in words) and ``equal``.

    ``equal`` is the share of equal words in the best stretch of ``STRETCH``
    words.  Null and empty texts match nothing.
    """
    ids, items = dict(documents.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type

    def search(index: SeedIndex) -> DataFrame:
        def find(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            rows = list(_matches(batch["text"], index))
            if not rows:
                return None
            row, item, start, equal = zip(*rows)
            columns = [batch["doc_id"].take(pa.array(row)), pa.array([index.items[i] for i in item], item_type), pa.array(start), pa.array(equal)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "equal"])

        return map_batches(documents.select("doc_id", "text"), find, f"doc_id {ids}, item_id {items}, start long, equal double")

    first, *rest = map(search, index_benchmark(benchmark))
    for other in rest:
        first = first.unionByName(other)
    return first


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    for index in index_benchmark(benchmark):
        def keep(batch: pa.RecordBatch, index: SeedIndex = index) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[row for row, *_ in _matches(batch["text"], index)]] = False
            return batch.filter(pa.array(clean))

        documents = map_batches(documents, keep, documents.schema)
    return documents
