"""Quality rules: keep documents that consist mostly of content lines.

Fixed counts reject documents that are too short or repeat themselves.  For
the rest, a linear-chain conditional random field labels each line as
content or boilerplate from its shape and its neighbours' labels, and the
share of words in content lines decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import chain_crf
from .blocks import CONTINUATION, Block, blocks, counts, covered, repeats, span_hashes, totals, windows
from .frames import bounded_sample, map_batches
from .text_shape import SYMBOLS, shape_features

TRAINING_DOCUMENTS = 2000
TRAINING_LINES = 16  # longest training sequence; longer documents give several
BOILERPLATE, CONTENT = 0, 1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_SCHEMA = ", ".join(f"{name} long" for name in MEASURES)


def _line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Features of the lines that hold a word, the offsets of each document's lines, words per line, and the words."""
    word_starts, word_ends = block.words()
    hashes = block.hashes(word_starts, word_ends)
    starts, ends = block.lines()
    keep = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[keep], ends[keep]
    line_of_word = np.searchsorted(starts, word_starts, side="right") - 1
    shape = shape_features(block, starts, ends, line_of_word, word_starts, word_ends, hashes)
    features = np.concatenate([np.ones((len(starts), 1), dtype=np.float32), shape], axis=1)
    offsets = np.searchsorted(starts, block.offsets)
    return features, offsets, np.bincount(line_of_word, minlength=len(starts)), (word_starts, word_ends, hashes, starts, ends)


def fit_line_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> chain_crf.ChainModel:
    """Learn line labels from documents marked good (``quality`` 1) or bad (0).

    At most ``limit`` labelled documents are used.  Each line starts from
    its document's mark: lines that also fill good documents come out as
    content, the others as boilerplate.  Without labelled documents, the
    model calls every line content.
    """
    marked = bounded_sample(labels.filter("quality is not null and doc_id is not null"), "doc_id", limit)
    marked = marked.select(F.col("doc_id").alias("marked_id"), "quality")
    texts = documents.select("doc_id", "text")  # other columns may share a name with the labels
    rows = texts.join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id")).select("text", "quality").limit(2 * limit).toArrow()
    features, offsets, truth = [np.zeros((0, 12), dtype=np.float32)], [0], []
    for part, block in blocks(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())):
        x, lines, _, _ = _line_features(block)
        quality = rows["quality"].to_numpy()[part]
        for first, last, good in zip(lines[:-1], lines[1:], quality):
            offsets += [len(truth) + min(cut, last - first)
                        for cut in range(TRAINING_LINES, last - first + TRAINING_LINES, TRAINING_LINES)]
            truth += [CONTENT if good else BOILERPLATE] * (last - first)
        features.append(x)
    model = chain_crf.fit(np.concatenate(features), np.array(offsets), np.array(truth, dtype=np.int64), 2)
    if not truth:
        model.weights[0, CONTENT] = 1
    return model


def measure(block: Block, model: chain_crf.ChainModel) -> list[np.ndarray]:
    """The columns ``MEASURES``, then the share of words in content lines (0 without words)."""
    features, offsets, line_words, (word_starts, word_ends, hashes, starts, ends) = _line_features(block)
    n = block.size
    document = block.document_of(word_starts)
    n_words = np.bincount(document, minlength=n)
    at = windows(document, 3)
    salt = document.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    again, _ = repeats(span_hashes(hashes, at, at + 3) + salt[at])
    repeated = covered(at[again], at[again] + 3, len(hashes))
    line_document = block.document_of(starts)
    _, same_line = repeats(block.hashes(starts, ends) + line_document.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    content = chain_crf.viterbi(model, features, offsets) == CONTENT
    return [
        n_words,
        totals(counts(~CONTINUATION[block.data], word_starts, word_ends), document, n),
        counts(SYMBOLS[block.data], block.offsets[:-1], block.offsets[1:]),
        totals(same_line, line_document, n),
        totals(repeated, document, n),
        totals(content * line_words, line_document, n) / np.maximum(n_words, 1),
    ]


def _columns(texts: pa.Array, model: chain_crf.ChainModel, min_words: int, max_repeat_percent: int,
             min_content: float) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    parts = [measure(block, model) for _, block in blocks(texts)]
    columns = [np.concatenate(values) for values in zip(*parts)]
    n_words, n_repeat = columns[0], columns[4]
    failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)
    return columns, failed, ~failed & (columns[5] >= min_content)


def rate_documents(documents: DataFrame, model: chain_crf.ChainModel, min_words: int = 50,
                   max_repeat_percent: int = 50, min_content: float = 0.5) -> DataFrame:
    """One row per document: its id, ``MEASURES``, ``base_failed``, ``content_share`` and ``kept``.

    A null text has no words and is rejected.  Rows are rated one by one, so
    null or repeated ids do no harm.
    """
    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns, failed, kept = _columns(batch["text"], model, min_words, max_repeat_percent, min_content)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *map(pa.array, columns[:5]), pa.array(failed), pa.array(columns[5]), pa.array(kept)],
            ["doc_id", *MEASURES, "base_failed", "content_share", "kept"],
        )

    id_type = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, {MEASURE_SCHEMA}, base_failed boolean, content_share double, kept boolean"
    return map_batches(documents.select("doc_id", "text"), rate, schema)


def keep_content(documents: DataFrame, model: chain_crf.ChainModel, min_words: int = 50,
                 max_repeat_percent: int = 50, min_content: float = 0.5) -> DataFrame:
    """The documents that ``rate_documents`` keeps, with all their columns."""
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_columns(batch["text"], model, min_words, max_repeat_percent, min_content)[2]))

    return map_batches(documents, keep, documents.schema)
