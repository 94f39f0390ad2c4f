"""Texts of an Arrow batch as byte arrays, so that whole columns are cut, counted and hashed at once.

A batch is walked in blocks of a few megabytes, which bounds the memory of
the arrays that hold one number per byte.  A document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = (2 << 20) - 1  # running sums over a block have one place more
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes within ``ranges`` (ends included)."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
CONTINUATION = byte_class((0x80, 0xBF))  # bytes after the first of a UTF-8 character
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(BASE), series(_INVERSE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(21, int(size - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, from one running sum over all values."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each span."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def totals(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of whole-number ``values`` in each group."""
    return np.bincount(groups, weights=values, minlength=n_groups).astype(np.int64)


class Block:
    """Some documents' texts as one array of bytes; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.size = len(offsets) - 1

    def runs(self, member: np.ndarray, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes in a byte class, which end with their document."""
        inside = member[self.data if data is None else data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: longest runs of bytes other than ASCII white space."""
        return self.runs(~SPACE)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines, as split at each line feed; an empty document has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        """The document that holds each byte position (of a non-empty span)."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        return span_hashes(BYTE_VALUES[self.data if data is None else data], starts, ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, Block]]:
    """Blocks of whole documents, each with the rows that it covers."""
    if len(texts) == 0:
        return
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts))
        cut = offsets[first : last + 1]
        yield slice(first, last), Block(data[cut[0] : cut[-1]], cut - cut[0])
        first = last


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it also occurs earlier in the array."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    ranked = keys[order]
    same[1:-1] = ranked[1:] == ranked[:-1]
    again, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order] = same[:-1] | same[1:]
    earlier[order] = same[:-1]
    return again, earlier


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def windows(groups: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` neighbours that lie within one group (``groups`` is sorted)."""
    if len(groups) < width:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(groups[: len(groups) - width + 1] == groups[width - 1 :])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` values, by its start."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(values) - width + 1])
