"""Vector compression: each part of a vector becomes the number of the nearest entry in a small codebook.

Codebooks are refined in rounds.  Every round compares all parts with the
entries, so most comparisons are ruled out beforehand: the distances from
each part to a few fixed pivots are computed once and stored, and by the
triangle inequality the difference between a part's and an entry's distance
to a pivot is a lower bound of their own distance.  Entries are tried in the
order of these bounds, with exact whole-number distances, until no bound can
beat the best one found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package, work_dir
from .frames import map_batches
from .whole_vectors import is_usable, to_integers

PIVOTS = 4


def _squares(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to rows (or to one point)."""
    return ((parts - points) ** 2).sum(axis=-1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each part, the squared distance to it, and how many distances were computed.

    ``to_pivots`` holds the distances from each part to each pivot.  Ties go
    to the entry listed first.
    """
    from_entries = np.sqrt(_squares(pivots[:, None], entries[None]).astype(np.float64))
    bounds = np.zeros((len(parts), len(entries)))
    for own, others in zip(to_pivots.T, from_entries):
        np.maximum(bounds, np.abs(own[:, None] - others), out=bounds)
    slack = 1e-9 * (1 + to_pivots.max(initial=0) + from_entries.max(initial=0))  # far above any rounding error
    order = np.argsort(bounds, axis=1, kind="stable")
    place, least = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    open_rows, computed = np.arange(len(parts)), 0
    for turn in range(len(entries)):
        entry = order[open_rows, turn]
        may_win = bounds[open_rows, entry] <= np.sqrt(least[open_rows].astype(np.float64)) + slack
        open_rows, entry = open_rows[may_win], entry[may_win]
        if not len(open_rows):
            break
        distance = _squares(parts[open_rows], entries[entry])
        computed += len(open_rows)
        best, at = least[open_rows], place[open_rows]
        better = (distance < best) | ((distance == best) & (entry < at))
        least[open_rows[better]], place[open_rows[better]] = distance[better], entry[better]
    return place, least, computed


def _read(batch: pa.RecordBatch, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' parts (part, row, component) and their distances to the pivots (part, row, pivot)."""
    def cube(name: str, kind: type) -> np.ndarray:
        values = np.frombuffer(b"".join(batch[name].to_pylist()), dtype=kind)
        return values.reshape(batch.num_rows, n_parts, -1).swapaxes(0, 1)

    return cube("parts", np.int32).astype(np.int64), cube("to_pivots", np.float64)


def compress_vectors(embeddings: DataFrame, scale: int = 4096, n_parts: int = 8, n_entries: int = 16,
                     rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (entry numbers) and ``error`` of each vector, and the codebooks.

    Components become ``floor(scale * x)``.  Vectors are cut into
    ``n_parts`` equal parts, each with its own codebook, which starts as the
    parts of the ``n_entries`` vectors with the smallest ids.  In each round,
    every entry moves to the mean (rounded down) of the parts nearest to it;
    an entry without any stays.  ``error`` is the sum of the squared
    distances to the final entries.  The codebooks hold these entries'
    components by part, entry and place.

    Vectors are left out if they are null or have a component that is null,
    not finite or beyond 32,768.  Shorter vectors count as ending in zeros,
    and so does a width that does not divide into the parts.  Null ids come
    last, and vectors that share an id are ordered by their components.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    folder = work_dir(spark, "vector-codes")
    rows = embeddings.filter(is_usable("embedding")).select("vec_id", "label", "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // n_parts)) * n_parts
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(n_entries).toArrow()
    seeds = to_integers(first["embedding"], scale, width) if first.num_rows else np.zeros((0, width), dtype=np.int64)
    entries = seeds.reshape(len(seeds), n_parts, width // n_parts).swapaxes(0, 1).copy()
    pivots = entries[:, :: max(1, len(seeds) // PIVOTS)][:, :PIVOTS].copy()

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_integers(batch["embedding"], scale, width)
        parts = vectors.reshape(len(vectors), n_parts, 1, -1)
        distances = np.sqrt(_squares(parts, pivots[None]).astype(np.float64))
        packed = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (vectors.astype(np.int32), distances)]
        return pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *packed], ["vec_id", "label", "parts", "to_pivots"])

    kinds = dict(rows.dtypes)
    ids = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    stored = materialize(map_batches(rows, measure, f"{ids}, parts binary, to_pivots binary"), f"{folder}/parts")
    for _ in range(rounds if len(seeds) else 0):
        entries = _move_entries(stored, entries, pivots)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        nearest = [nearest_entries(*part)[:2] for part in zip(*_read(batch, n_parts), pivots, entries)]
        codes, errors = (np.stack(columns, axis=1) for columns in zip(*nearest))
        arrays = [batch["vec_id"], batch["label"], pa.array(list(codes.astype(np.int32))), pa.array(errors.sum(axis=1))]
        return pa.RecordBatch.from_arrays(arrays, ["vec_id", "label", "code", "error"])

    return map_batches(stored, encode, f"{ids}, code array<int>, error long"), entries


def _move_entries(stored: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry at the mean of the parts nearest to it; every task sends one sum per entry and component."""
    n_parts, n_entries, width = entries.shape
    ship_package(stored.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            parts, to_pivots = _read(batch, n_parts)
            for part in range(n_parts if batch.num_rows else 0):
                place, _, _ = nearest_entries(parts[part], to_pivots[part], pivots[part], entries[part])
                np.add.at(sums[part, :, :width], place, parts[part])
                sums[part, :, width] += np.bincount(place, minlength=n_entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    cells = stored.mapInArrow(add_up, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(n_parts * n_entries * (width + 1), dtype=np.int64)
    sums[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    sums = sums.reshape(n_parts, n_entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), entries)
