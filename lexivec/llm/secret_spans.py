"""Secret scans: credentials by fixed patterns, and by a conditional random field that reads their surroundings.

The patterns find assignments to a password-like name, access keys and long
hexadecimal strings.  The field tags every token of a line as beginning,
continuing or lying outside a secret, from the token's shape, its neighbours
and features of the whole file.  It learns from what the patterns find, but
never sees the patterns, so it also finds credentials of other forms.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import chain_crf
from .blocks import CONTINUATION, LOWER, Block, blocks, byte_class, counts, totals
from .frames import bounded_sample, map_batches

#: The kinds of spans, in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Names that often stand before a secret.
KEY_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer", "credential")

#: Texts that hold what one of the patterns finds, for Spark to pick training examples by.
HOLDS_SECRET = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)
SAMPLE_TEXTS = 1000  # documents used for training
LINE_TOKENS = 64  # longest training sequence
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

DIGIT, UPPER, LOWERCASE = byte_class((0x30, 0x39)), byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A))
HEX_DIGIT = byte_class((0x30, 0x39), (0x61, 0x66))
FOREIGN = byte_class((0x80, 0xFF))
TOKEN = DIGIT | UPPER | LOWERCASE | FOREIGN
TOKEN[list(b"+/_-")] = True
SIGN, QUOTE = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
SIGN[list(b"=:")] = True
QUOTE[list(b"\"'`")] = True

Span = tuple[int, int, int]  # place in KINDS, start and end in characters


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and non-overlapping for each kind; short matches are dropped."""
    found = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(1, *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    return found + [(2, *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]


def _may_match(block: Block) -> np.ndarray:
    """Documents that hold a sign of assignment, the start of an access key or a long hexadecimal run."""
    data, n = block.data, block.size
    starts, ends = block.runs(HEX_DIGIT)
    hits = np.flatnonzero(SIGN[data])
    access = np.flatnonzero((data[:-3] == 0x41) & (data[1:-2] == 0x4B) & (data[2:-1] == 0x49) & (data[3:] == 0x41))
    hits = np.concatenate([hits, access, starts[ends - starts >= MIN_HEX]])
    return np.bincount(block.document_of(hits), minlength=n) > 0


_KEY_BYTES = np.frombuffer("".join(KEY_NAMES).encode(), dtype=np.uint8)
_KEY_OFFSETS = np.cumsum([0, *map(len, KEY_NAMES)])
_KEY_HASHES = np.sort(Block(_KEY_BYTES, _KEY_OFFSETS).hashes(_KEY_OFFSETS[:-1], _KEY_OFFSETS[1:]))


def token_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every token, the offsets of each line's tokens, and the tokens' starts and ends."""
    data = block.data
    starts, ends = block.runs(TOKEN)
    length = ends - starts
    digits, upper, lower, hexes = (counts(x[data], starts, ends) for x in (DIGIT, UPPER, LOWERCASE, HEX_DIGIT))
    foreign = counts(FOREIGN[data], starts, ends) > 0
    is_key = np.isin(block.hashes(starts, ends, LOWER[data]), _KEY_HASHES)
    lines = np.sort(np.concatenate([block.offsets, np.flatnonzero(data == 0x0A)]))
    offsets = np.searchsorted(starts, lines)
    gap = np.zeros(len(starts), dtype=np.int64)
    gap[1:] = ends[:-1]
    gap = np.maximum(gap, starts - 4)
    first = np.zeros(len(starts), dtype=bool)
    first[offsets[offsets < len(starts)]] = True
    after_key = np.zeros(len(starts), dtype=bool)
    after_key[1:] = is_key[:-1]
    after_key &= ~first
    signed = (counts(SIGN[data], gap, starts) > 0) & ~first
    quoted = counts(QUOTE[data], gap, starts) > 0
    document = block.document_of(starts)
    in_file = lambda flags: totals(flags, document, block.size)[document]
    mixed = (digits > 0) & (upper + lower > 0)
    share = digits / np.maximum(length, 1)
    columns = [
        np.ones(len(starts)), length >= 8, length >= 16, length >= 24, digits > 0, (share > 0.2) & (share < 0.8),
        mixed, (hexes == length) & (length >= 16) & mixed, (upper > 1) & (lower > 1) & (digits > 0), foreign,
        signed, quoted, is_key, after_key, after_key & signed & (length >= 8), mixed & (length >= 16) & ~foreign,
        in_file(is_key) > 0, in_file(digits > 0) / np.maximum(in_file(length > 0), 1),
    ]
    return np.stack(columns, axis=1).astype(np.float32), offsets, starts, ends


def fit_tagger(documents: DataFrame, texts: int = SAMPLE_TEXTS) -> chain_crf.ChainModel:
    """Learn tags from what the patterns find in a sample.

    The sample is at most ``texts`` documents, drawn from all those in which
    a pattern finds something, however rare they are.  Without any, the model
    tags everything as outside.
    """
    holders = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").rlike(HOLDS_SECRET))
    rows = bounded_sample(holders, "doc_id", texts).select("text").toArrow()
    features, offsets, tags = [np.zeros((0, 18), dtype=np.float32)], [0], [np.zeros(0, dtype=np.int64)]
    for part, block in blocks(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())):
        x, lines, starts, ends = token_features(block)
        y = np.zeros(len(starts), dtype=np.int64)
        for text, begin in zip(rows["text"].to_pylist()[part], block.offsets):
            values = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
            for start, end in values + [span[1:] for span in pattern_spans(text) if span[0]]:
                first = np.searchsorted(ends, begin + len(text[:start].encode()), side="right")
                last = np.searchsorted(starts, begin + len(text[:end].encode()))
                y[first:last] = INSIDE
                y[first : min(first + 1, last)] = BEGIN
        for first, last in zip(lines[:-1], lines[1:]):
            for cut in range(first, last, LINE_TOKENS):
                stop = min(cut + LINE_TOKENS, last)
                if y[cut:stop].any() or cut % 8 == 0:
                    features.append(x[cut:stop])
                    tags.append(y[cut:stop])
                    offsets.append(offsets[-1] + stop - cut)
    truth = np.concatenate(tags)
    if not truth.any():
        model = chain_crf.fit(features[0], np.zeros(1, dtype=np.int64), truth[:0], 3)
        model.weights[0, OUTSIDE] = 1
        return model
    return chain_crf.fit(np.concatenate(features), np.array(offsets), truth, 3, steps=120)


def secret_spans(texts: pa.Array, model: chain_crf.ChainModel) -> list[list[Span]]:
    """The secrets of every text, by start and then kind; tagged ones only where no pattern has found any."""
    found: list[list[Span]] = []
    for part, block in blocks(texts):
        own: list[list[Span]] = [[] for _ in range(block.size)]
        for i in np.flatnonzero(_may_match(block)):
            own[i] = pattern_spans(texts[part.start + int(i)].as_py())
        features, lines, starts, ends = token_features(block)
        tags = chain_crf.viterbi(model, features, lines)
        for k in np.flatnonzero(tags == BEGIN):
            last = k
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            i = int(block.document_of(starts[k]))
            before = block.data[block.offsets[i] : starts[k]]
            start = int((~CONTINUATION[before]).sum())
            end = start + int((~CONTINUATION[block.data[starts[k] : ends[last]]]).sum())
            if not any(start < b and a < end for kind, a, b in own[i]):
                own[i].append((3, start, end))
        found += [sorted(spans, key=lambda span: (span[1], span[0])) for spans in own]
    return found


def find_secrets(documents: DataFrame, model: chain_crf.ChainModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (kind, start, end) in characters.

    A null or empty text has no secrets.
    """
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found] for found in secret_spans(batch["text"], model)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, secrets array<struct<kind:string,start:int,end:int>>"
    return map_batches(documents.select("doc_id", "text"), find, schema)


def redact(documents: DataFrame, model: chain_crf.ChainModel, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; all other columns stay as they are."""
    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, place = batch["text"].to_pylist(), batch.schema.get_field_index("text")
        for i, spans in enumerate(secret_spans(batch["text"], model)):
            pieces, done = [], 0
            for _, start, end in spans:
                if end > done:
                    pieces += [texts[i][done:start], mark] if start >= done else []
                    done = end
            if spans:
                texts[i] = "".join(pieces) + texts[i][done:]
        return batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return map_batches(documents, clean, documents.schema)
