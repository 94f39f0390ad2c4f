"""Personal data in texts: by fixed patterns, and by a conditional random field over the shapes of words.

The patterns find e-mail and network addresses, payment cards and
international phone numbers.  The field labels every word of a line as part
of a name, a postal address, a personal number or none of these, from the
word's shape, the shapes beside it and a few telling words nearby.  It is
trained from a small labelled table, and thus also finds what no pattern
describes: numbers with a slip in them, local phone numbers, names after a
form of address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import chain_crf
from .blocks import CONTINUATION, LOWER, Block, blocks, byte_class, counts
from .frames import map_batches
from .personal_examples import LINES

#: The kinds of spans, in the order in which they are listed at equal starts: patterns first, then labels.
PATTERNS = ("email", "ip", "card", "phone")
LABELS = ("person", "address", "number")
KINDS = PATTERNS + LABELS

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

DIGIT, UPPER, LOWERCASE, FOREIGN = (
    byte_class((0x30, 0x39)), byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x80, 0xFF))
)
WORD = DIGIT | UPPER | LOWERCASE | FOREIGN
WORD[list(b"@_+'.-")] = True
EDGE = np.zeros(256, dtype=bool)  # marks that end a word but do not belong to it
EDGE[list(b"'.-")] = True

#: Words that often stand near personal data, by what they announce.
TITLES = "mr mrs ms miss dr prof herr frau monsieur madame señor señora don doña".split()
NAME_WORDS = "name nombre nom signed contact".split()
STREET_WORDS = "street road lane avenue square drive rue boulevard calle plaza platz weg address adresse anschrift".split()
NUMBER_WORDS = (
    "card karte carte tarjeta account konto compte cuenta iban ssn security passport reisepass pasaporte "
    "phone tel telefon téléphone teléfono mobile fax call user follow"
).split()

WINDOW, HALO = 256, 32  # longest stretch of words labelled at once, and how far stretches see beyond their own words

Span = tuple[int, int, int]  # place in KINDS, start and end in characters


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        done = at + 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)
        done = min(done, at) if at >= 0 else done


def _is_card(digits: str) -> bool:
    """Whether there are 12 to 19 digits whose last one is the Luhn check digit of the others."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and non-overlapping for each kind; matches that fail a check are dropped."""
    digits = lambda match: NOT_DIGIT.sub("", match[0])
    is_byte = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found = [(0, start, end) for start, end in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(is_byte, m.groups()))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(digits(m))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def _word_hashes(words: Sequence[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    offsets = np.cumsum([0, *(len(word.encode()) for word in words)])
    return np.sort(Block(data, offsets).hashes(offsets[:-1], offsets[1:]))


_TELLING = [_word_hashes(words) for words in (TITLES, NAME_WORDS, STREET_WORDS, NUMBER_WORDS)]


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every word, the offsets of each line's words, and the words' starts and ends."""
    data = block.data
    starts, ends = block.runs(WORD)
    for _ in range(3):  # up to three marks at the end
        ends = ends - (EDGE[data[ends - 1]] & (ends - starts > 1))
    n = len(starts)
    lines = np.sort(np.concatenate([block.offsets, np.flatnonzero(data == 0x0A)]))
    offsets = np.searchsorted(starts, lines)
    line = np.repeat(np.arange(len(lines) - 1), np.diff(offsets))

    def beside(flags: np.ndarray, step: int) -> np.ndarray:
        """The flags of the words ``step`` places on (or back), within the line."""
        moved = np.zeros(n, dtype=bool)
        here, there = (slice(0, max(n - step, 0)), slice(step, n)) if step > 0 else (slice(-step, n), slice(0, max(n + step, 0)))
        moved[here] = flags[there] & (line[here] == line[there])
        return moved

    length = ends - starts
    digits, upper, lower = (counts(x[data], starts, ends) for x in (DIGIT, UPPER, LOWERCASE))
    handle = counts(data == 0x40, starts, ends) > 0
    letters = upper + lower
    number = (digits > 0) & (letters == 0)
    title = (upper == 1) & UPPER[data[starts]] & (digits == 0) & (length > 1)
    mixed = (digits > 0) & (letters > 0)
    hashes = block.hashes(starts, ends, LOWER[data])
    courtesy, name, street, owned = (np.isin(hashes, words) for words in _TELLING)
    street |= (length > 6) & (counts(FOREIGN[data], starts, ends) > 0) & np.isin(
        block.hashes(np.maximum(ends - 7, starts), ends, LOWER[data]), _word_hashes(["straße"])
    )
    gap_from = np.zeros(n, dtype=np.int64)
    gap_from[1:] = ends[:-1]
    gap_from = np.maximum(gap_from, starts - 4)
    in_gap = lambda marks: counts(np.isin(data, np.frombuffer(marks, dtype=np.uint8)), gap_from, starts) > 0
    last = np.zeros(n, dtype=bool)  # a full stop, or another end of a sentence, follows
    last[:-1] = EDGE[data[ends[:-1]]] if n else last[:-1]
    group = number & (digits <= 6)
    again = np.zeros(n, dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again |= beside(again, 1)
    columns = [
        np.ones(n), title, upper > 1, number, mixed, handle,
        number & (digits <= 2), number & (digits == 3), number & (digits == 4), number & (digits == 5),
        number & (digits >= 6) & (digits < 9), number & (digits >= 9) & (digits < 12),
        number & (digits >= 12) & (digits < 20), digits >= 20, mixed & (upper > 0) & (lower == 0) & (length < 35),
        mixed & (lower > 0) & (length > 15), number & (digits == 9) & (length == 11),
        courtesy, street, beside(courtesy, -1), title & beside(courtesy, -1), title & beside(title, -1) & beside(courtesy, -2),
        title & beside(name, -1) & in_gap(b":"), title & beside(street, 1), title & beside(street, -1),
        number & beside(street, -1), number & (beside(street, 1) | beside(street, 2)), street & (beside(number, 1) | beside(number, 2)),
        beside(owned, -1) & (digits > 0), (beside(owned, -2) | beside(owned, -3)) & (digits > 0),
        group & beside(group, -1) & ~in_gap(b",|.:"), group & beside(group, 1), title & beside(last, -1), in_gap(b",") & title,
        beside(in_gap(b":"), 1), in_gap(b",") & beside(in_gap(b","), 1), again,
    ]
    return np.stack(columns, axis=1).astype(np.float32), offsets, starts, ends


def read_marks(line: str) -> tuple[str, list[Span]]:
    """A line of the labelled table as plain text, and its marked spans."""
    text, spans = "", []
    for number, piece in enumerate(re.split(r"\[([pan]:[^\]]*)\]", line)):
        start = len(text)
        text += piece[2:] if number % 2 else piece
        if number % 2:
            spans.append((len(PATTERNS) + "pan".index(piece[0]), start, len(text)))
    return text, spans


def fit_tagger(lines: Sequence[str] = LINES) -> chain_crf.ChainModel:
    """Learn from a labelled table in the notation of ``personal_examples``; without lines, nothing is tagged."""
    texts, marks = zip(*map(read_marks, lines)) if lines else ((), ())
    features, offsets, truth = np.zeros((0, word_features(Block(np.zeros(0, np.uint8), np.zeros(1, np.int64)))[0].shape[1])), [0], []
    parts = [features]
    for text, spans in zip(texts, marks):
        (_, block), = blocks(pa.array([text]))
        x, _, starts, ends = word_features(block)
        labels = np.zeros(len(starts), dtype=np.int64)
        for kind, start, end in spans:
            first, last = len(text[:start].encode()), len(text[:end].encode())
            labels[(starts < last) & (ends > first)] = 1 + kind - len(PATTERNS)
        parts.append(x)
        truth.append(labels)
        offsets.append(offsets[-1] + len(labels))
    labels = np.concatenate([np.zeros(0, dtype=np.int64), *truth])
    model = chain_crf.fit(np.concatenate(parts), np.array(offsets), labels, 1 + len(LABELS), steps=400, penalty=1e-4)
    if not len(labels):
        model.weights[0, 0] = 1
    return model


def label_words(model: chain_crf.ChainModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The label of each word; long lines are decoded in overlapping stretches, side by side."""
    step = WINDOW - 2 * HALO
    lengths = np.diff(offsets)
    pieces = np.maximum(1, -(-(lengths - 2 * HALO) // step))
    line = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(line)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = offsets[line] + number * step
    last = np.minimum(first + WINDOW, offsets[line + 1])
    ends = np.cumsum(last - first)
    rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - (last - first)), last - first)
    found = chain_crf.viterbi(model, features[rows], np.concatenate([[0], ends]))
    own = rows >= np.repeat(first + np.where(number > 0, HALO, 0), last - first)
    labels = np.zeros(len(features), dtype=np.int8)
    labels[rows[own]] = found[own]  # where two stretches know a word, the later one has read further on
    return labels


def personal_spans(texts: pa.Array, model: chain_crf.ChainModel) -> list[list[Span]]:
    """The personal data of every text, by start and then kind; tagged ones only where no pattern has found any."""
    found: list[list[Span]] = []
    for part, block in blocks(texts):
        own: list[list[Span]] = [[] for _ in range(block.size)]
        digits = counts(DIGIT[block.data], block.offsets[:-1], block.offsets[1:])
        handles = counts(block.data == 0x40, block.offsets[:-1], block.offsets[1:])
        for i in np.flatnonzero((digits >= 4) | (handles > 0)):
            own[i] = pattern_spans(texts[part.start + int(i)].as_py())
        features, lines, starts, ends = word_features(block)
        labels = label_words(model, features, lines)
        opens = labels > 0
        alone = counts(DIGIT[block.data], starts, ends) >= 12  # a whole number, also beside another one
        opens[1:] &= (labels[1:] != labels[:-1]) | alone[1:] | np.isin(np.arange(1, len(labels)), lines)
        for first in np.flatnonzero(opens):
            last = first
            while last + 1 < len(labels) and labels[last + 1] == labels[first] and not opens[last + 1]:
                last += 1
            i = int(block.document_of(starts[first]))
            text = block.data[block.offsets[i] : ends[last]]
            end = int((~CONTINUATION[text]).sum())
            start = end - int((~CONTINUATION[block.data[starts[first] : ends[last]]]).sum())
            if not any(start < b and a < end for _, a, b in own[i]):
                own[i].append((len(PATTERNS) - 1 + int(labels[first]), start, end))
        found += [sorted(spans, key=lambda span: (span[1], span[0])) for spans in own]
    return found


def find_personal_data(documents: DataFrame, model: chain_crf.ChainModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``personal``, an array of (kind, start, end) in characters.

    A null or empty text has none.  Rows are read one by one, so null or
    repeated ids do no harm.
    """
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found] for found in personal_spans(batch["text"], model)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "personal"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, personal array<struct<kind:string,start:int,end:int>>"
    return map_batches(documents.select("doc_id", "text"), find, schema)
