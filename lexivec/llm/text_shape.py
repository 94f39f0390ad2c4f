"""Numbers that describe how a passage looks, whatever its language: the inputs of the quality models."""

from __future__ import annotations

import numpy as np

from .blocks import CONTINUATION, Block, byte_class, counts, repeats, totals

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = byte_class((0x41, 0x5A))
DIGITS = byte_class((0x30, 0x39))
MARKS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[list(b".?!")] = True

NAMES = (
    "words", "word_length", "symbols", "upper", "digits", "marks",
    "symbol_words", "upper_words", "bare_marks", "sentence_ends", "repeated_words",
)


def shape_features(block: Block, starts: np.ndarray, ends: np.ndarray, span_of_word: np.ndarray,
                   word_starts: np.ndarray, word_ends: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """One row of ``NAMES`` per span of bytes; every value lies between 0 and about 1, and is 0 without words."""
    n, data = len(starts), block.data
    chars = np.maximum(counts(~CONTINUATION[data], starts, ends), 1)
    share = lambda member: counts(member[data], starts, ends) / chars
    n_words = np.bincount(span_of_word, minlength=n)
    of_words = lambda flags: totals(flags, span_of_word, n) / np.maximum(n_words, 1)
    letters = counts(~CONTINUATION[data], word_starts, word_ends)
    marks = counts(MARKS[data], word_starts, word_ends)
    upper = counts(UPPER[data], word_starts, word_ends)
    _, earlier = repeats(word_hashes + span_of_word.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return np.stack([
        np.log1p(n_words) / 8,
        np.minimum(totals(letters, span_of_word, n) / np.maximum(n_words, 1) / 16, 2),
        share(SYMBOLS), share(UPPER), share(DIGITS), share(MARKS),
        of_words(counts(SYMBOLS[data], word_starts, word_ends) > 0),
        of_words(upper >= np.maximum(letters - marks, 2) * 0.6),
        of_words(marks == letters),
        of_words(SENTENCE_ENDS[data[word_ends - 1]]) if len(word_ends) else np.zeros(n),
        of_words(earlier),
    ], axis=1).astype(np.float32)
