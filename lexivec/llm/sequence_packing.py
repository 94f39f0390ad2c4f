"""Best-fit packing: put tokenised documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut into pieces; nothing else is cut.
Pieces are dealt at random to groups of bounded size, so each group sees the
same mix of lengths and is packed by itself.  Within a group, a sequence is
filled greedily, largest fitting piece first; if a gap is left, its smallest
piece is exchanged for two waiting ones that fill the gap more tightly.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import materialize, work_dir
from .blocks import LOWER, Block, blocks, byte_class
from .frames import map_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 100_000  # pieces packed together, about
CACHED_WORDS = 2_000_000  # a process that has seen more words forgets them and starts anew
LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
MARK = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))  # all but the apostrophe


class WordTokens:
    """Token ids of whole texts, from each distinct word's ids.

    Holds for tokenizers that lower-case, drop white space and never join
    an ASCII letter and an ASCII mark, like byte-pair encodings with word
    ends.  Words are cut at those places too, so that fewer differ.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # of known words, sorted
        self.starts = np.zeros(0, dtype=np.int64)  # of their ids in the table
        self.sizes = np.zeros(0, dtype=np.int64)
        self.table = np.zeros(0, dtype=np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise words that are not known yet; ``hashes`` is sorted."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in encoded], dtype=np.int64)
        starts = len(self.table) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes))
        )
        self.table = np.concatenate([self.table, np.fromiter(chain.from_iterable(encoded), dtype=np.uint32)])

    def ids(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents one after another, and each document's offsets in them."""
        starts, ends = block.words()
        data, lower = block.data, LOWER[block.data]
        cut = LETTER[data[:-1]] & MARK[data[1:]] | MARK[data[:-1]] & LETTER[data[1:]]
        begins, stops = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = stops[1:-1] = cut
        begins[starts] = stops[ends] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        hashes, first, which = np.unique(block.hashes(starts, ends, lower), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        text = lower.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        self.learn(hashes[new], [text[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.hashes, hashes)[which]
        lengths = self.sizes[at]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.table[np.arange(sums[-1]) + np.repeat(self.starts[at] - sums[:-1], lengths)]
        return ids, sums[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordTokens(path)


def cut_pieces(documents: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every text and cut it into pieces of at most ``tokens`` ids.

    Each document ends with id 0, so an empty or null text is one piece of
    one id.  ``tokenizer`` is the path of a vocabulary file that every
    executor can read.  ``ids_crc32`` is the CRC-32 of a piece's ids as
    little-endian 32-bit numbers.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = word_tokens(tokenizer)
        rows: list[tuple[int, int, int, int, int]] = []
        for part, block in blocks(batch["text"]):
            ids, offsets = own.ids(block)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), part.start):
                stream = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(stream), tokens)):
                    out = stream[start : start + tokens]
                    rows.append((i, piece, start, len(out), crc32(out.tobytes())))
        row, *columns = (pa.array(values) for values in zip(*rows))
        columns[0] = columns[0].cast(pa.int32())
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return map_batches(documents.select("doc_id", "text"), cut, schema)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to sequences: the number of each piece's sequence, and its offset there."""
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(lengths, kind="stable").tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    sizes = sorted(waiting)  # lengths of which pieces are waiting

    def take(size: int) -> int:
        piece = waiting[size].pop()
        if not waiting[size]:
            sizes.pop(bisect_right(sizes, size) - 1)
        return piece

    def give(size: int, piece: int) -> None:
        if not waiting[size]:
            sizes.insert(bisect_right(sizes, size), size)
        waiting[size].append(piece)

    def closest_pair(room: int) -> tuple[int, int, int]:
        """The two waiting lengths with the largest sum up to ``room``, by two pointers; the sum comes first."""
        best, low, high = (0, 0, 0), 0, bisect_right(sizes, room) - 1
        while low <= high and best[0] < room:
            total = sizes[low] + sizes[high]
            if total > room or low == high and len(waiting[sizes[low]]) < 2:
                high -= 1
                continue
            best = max(best, (total, sizes[low], sizes[high]))
            low += 1
        return best

    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while sizes:
        inside, room = [], capacity
        while at := bisect_right(sizes, room):
            size = sizes[at - 1]
            inside.append((size, take(size)))
            room -= size
        if room and len(inside) > 1:
            size, piece = inside[-1]  # the smallest: pieces come in falling length
            total, one, two = closest_pair(room + size)
            if total > size:
                inside[-1:] = [(one, take(one)), (two, take(two))]
                give(size, piece)
        place = 0
        for size, piece in inside:
            sequence[piece], offset[piece] = number, place
            place += size
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, group_pieces: int = GROUP_PIECES, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``tokens`` ids.

    The pieces are stored and counted, then dealt to groups of about
    ``group_pieces`` by a hash of all their values.  Each group may leave one
    sequence partly filled, so large groups keep the loss small.
    """
    pieces = materialize(pieces, work_dir(pieces.sparkSession, "sequence-pieces"))
    groups = -(-pieces.count() // group_pieces) or 1

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            rows = pa.Table.from_batches(batches)
            sequence, offset = fill_sequences(rows["length"].to_numpy(), tokens)
            sequence += TaskContext.get().partitionId() << 40
            yield from rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return dealt.mapInArrow(fill, ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long")
