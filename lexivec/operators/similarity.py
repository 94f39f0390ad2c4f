"""Exhaustive nearest-neighbour search between a probe table and a candidate table.

Every probe is compared with every candidate of its scope (the same shard,
or all candidates).  Two physical strategies give the same rows:

* **Few probes** (``few_probes=True``, for tables that a parameter of the
  caller bounds): the probe vectors are broadcast as one matrix per scope, and
  each candidate partition is scored with a NumPy matrix product inside
  ``mapInArrow``.  Each Arrow batch forwards only its local top-k per probe.
* **Blocked cogroup** for probe tables of any size: inside each scope, probes
  and candidates are cut into hash blocks of at most ``block`` rows, and
  every (probe block, candidate block) pair meets in one cogroup group,
  where a NumPy product scores it and only its local top-k per probe is
  kept.  A scope holding a third of all rows is thus spread over many
  tasks, and no table of all pairs is ever built.

Either way the final ranking is the library's exact tie order
(:func:`lexivec.operators.ranking.top_k`).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, shuffle_partitions
from .ranking import top_k

PROBE_BLOCK = 512
BLOCK_ROWS = 65536
LEAST_BLOCK_ROWS = 1024
SCORES_AT_ONCE = 1 << 20
TIE_MARGIN = 1e-6


def _probe_payload(rows, scope, keys, excl_cols, dim):
    """Group collected probe rows by scope into matrices and key lists."""
    groups: dict = {}
    for r in rows:
        s = tuple(r[c] for c in scope)
        groups.setdefault(s, []).append(r)
    payload = {}
    for s, rs in groups.items():
        mat = np.asarray([list(r["pvec"]) for r in rs], dtype=np.float64).reshape(len(rs), dim)
        norms = np.asarray([r["pnorm"] for r in rs], dtype=np.float64)
        payload[s] = {
            "mat": mat,
            "norm": norms,
            "keys": [tuple(r[c] for c in keys) for r in rs],
            "excl": [[r[c] for c in excl_cols] for r in rs],
        }
    return payload


def _scored_locally(p: DataFrame, c: DataFrame, scope, probe_keys, extra, candidate_keys, k, dim, score_col):
    spark = p.sparkSession
    ship_package(spark)
    excl_cols = [pc for pc, _ in getattr(p, "_lexivec_exclude", [])]
    rows = p.collect()
    payload = spark.sparkContext.broadcast(
        _probe_payload(rows, scope, [*probe_keys, *extra], excl_cols, dim)
    )
    exclude_cand = getattr(p, "_lexivec_exclude_cand", None)
    out_fields = (
        [p.schema[cn] for cn in scope]
        + [p.schema[cn] for cn in [*probe_keys, *extra]]
        + [c.schema[cn] for cn in candidate_keys]
        + [T.StructField(score_col, T.DoubleType())]
    )
    out_schema = T.StructType(out_fields)
    probe_out = [*probe_keys, *extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = payload.value
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields])
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            vec_col = batch.column("cvec")
            values = vec_col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            cmat = values.reshape(n, dim)
            cnorm = batch.column("cnorm").to_numpy(zero_copy_only=False).astype(np.float64)
            scope_vals = [batch.column(sc).to_pylist() for sc in scope]
            scope_keys = list(zip(*scope_vals)) if scope else [()] * n
            keys = [batch.column(name).to_pylist() for name in candidate_keys]
            excl_key = batch.column(exclude_cand).to_pylist() if exclude_cand else None
            by_scope: dict = {}
            for i, s in enumerate(scope_keys):
                by_scope.setdefault(s, []).append(i)
            cols: dict[str, list] = {f.name: [] for f in out_fields}
            for s, idx_list in by_scope.items():
                g = groups.get(s)
                if g is None:
                    continue
                idx = np.asarray(idx_list)
                cm, cn = cmat[idx], cnorm[idx]
                position = {excl_key[i]: j for j, i in enumerate(idx_list)} if excl_key is not None else None
                for start in range(0, len(g["keys"]), PROBE_BLOCK):
                    pm = g["mat"][start : start + PROBE_BLOCK]
                    pn = g["norm"][start : start + PROBE_BLOCK]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        sims = (pm @ cm.T) / np.outer(pn, cn)
                    zero = (pn[:, None] == 0) | (cn[None, :] == 0)
                    sims = np.where(zero, 0.0, sims)
                    if position is not None:
                        for r, ex in enumerate(g["excl"][start : start + PROBE_BLOCK]):
                            for v in ex:
                                j = position.get(v)
                                if j is not None:
                                    sims[r, j] = -np.inf
                    rr, cc = local_top(sims, k, lambda: key_ranks([[column[i] for i in idx_list] for column in keys]))
                    if rr.size == 0:
                        continue
                    for si, sc in enumerate(scope):
                        cols[sc].extend([s[si]] * rr.size)
                    for ki, kc in enumerate(probe_out):
                        cols[kc].extend(g["keys"][start + r][ki] for r in rr)
                    take = idx[cc]
                    for kc in candidate_keys:
                        cols[kc].extend(batch.column(kc).take(pa.array(take)).to_pylist())
                    cols[score_col].extend(sims[rr, cc].tolist())
            if cols[score_col]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[f.name], type=arrow_schema.field(f.name).type) for f in out_fields],
                    schema=arrow_schema,
                )

    return c.mapInArrow(run, out_schema)


def key_ranks(keys: Sequence[Sequence]) -> np.ndarray:
    """The place of each candidate in the order of its key columns."""
    order = sorted(range(len(keys[0])), key=lambda j: tuple(column[j] for column in keys))
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def local_top(sims: np.ndarray, k: int, ranks: Callable[[], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of each row's k best finite scores, plus near ties within the margin.

    Of scores equal to the k-th, only the k with the smallest keys are kept:
    a zero vector scores 0 with every candidate.
    """
    m = sims.shape[1]
    if m > k:
        kth = np.partition(sims, m - k, axis=1)[:, m - k]
        keep = (sims >= (kth - TIE_MARGIN)[:, None]) & np.isfinite(sims)
        crowded = np.flatnonzero((sims == kth[:, None]).sum(axis=1) > k)
        by_key = ranks() if crowded.size else None
        for row in crowded:
            tied = np.flatnonzero(sims[row] == kth[row])
            keep[row, tied[np.argsort(by_key[tied])[k:]]] = False
    else:
        keep = np.isfinite(sims)
    return np.nonzero(keep)


def block_counts(n_probes: Column, n_candidates: Column, block: int, tasks: int) -> tuple[Column, Column]:
    """Blocks of probes and of candidates of one scope.

    Vectors are sent once for every block of the other side, so blocks are
    large, but smaller ones keep all ``tasks`` busy where there are few rows.
    """
    probes = F.ceil(n_probes / block)
    spread = F.least(F.ceil(n_candidates / min(block, LEAST_BLOCK_ROWS)), F.ceil(F.lit(tasks) / probes))
    return probes.cast("int"), F.greatest(F.ceil(n_candidates / block), spread).cast("int")


def _unit_rows(vectors: pd.Series, norms: pd.Series, dim: int) -> np.ndarray:
    """The vectors at unit length, one a row; vectors of length zero stay zero."""
    rows = np.vstack(vectors.to_numpy()).astype(np.float64).reshape(len(vectors), dim)
    lengths = norms.to_numpy(dtype=np.float64)[:, None]
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths != 0)


def _common_codes(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the values of the two columns are equal."""
    codes, known = pd.factorize(right, use_na_sentinel=False)
    return pd.Index(known).get_indexer(left), codes


def _scored_in_blocks(p, c, scope, probe_keys, extra, candidate_keys, exclude, k, dim, score_col, block):
    """Score every (probe block, candidate block) pair of each scope in one cogroup group; keep local top-k."""
    ship_package(p.sparkSession)
    probe_blocks, candidate_blocks = block_counts(F.col("_np"), F.col("_nc"), block, shuffle_partitions(p.sparkSession))
    sizes = (
        p.groupBy(*scope).agg(F.count(F.lit(1)).alias("_np"))
        .join(c.groupBy(*scope).agg(F.count(F.lit(1)).alias("_nc")), scope)
        .select(*scope, probe_blocks.alias("_pb"), candidate_blocks.alias("_cb"))
    )
    # One row per scope (shards, or one), so the size table is broadcast.
    sizes = F.broadcast(sizes)
    probe_cols = [*probe_keys, *extra]
    pp = p.join(sizes, scope).select(
        *scope, *probe_cols, "pvec", "pnorm",
        F.pmod(F.xxhash64(*probe_keys), F.col("_pb")).cast("int").alias("_pblk"),
        F.explode(F.sequence(F.lit(0), F.col("_cb") - 1)).alias("_cblk"),
    )
    cc = c.join(sizes, scope).select(
        *scope, *candidate_keys, "cvec", "cnorm",
        F.pmod(F.xxhash64(*candidate_keys), F.col("_cb")).cast("int").alias("_cblk"),
        F.explode(F.sequence(F.lit(0), F.col("_pb") - 1)).alias("_pblk"),
    )
    cc = cc.select(*[F.col(name).alias(name) for name in cc.columns])  # probes may stem from the candidates
    out_schema = T.StructType(
        [p.schema[n] for n in [*scope, *probe_cols]]
        + [c.schema[n] for n in candidate_keys]
        + [T.StructField(score_col, T.DoubleType())]
    )

    def score(probes: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or found.empty:
            return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in out_schema.fields})
        pv, cv = _unit_rows(probes["pvec"], probes["pnorm"], dim), _unit_rows(found["cvec"], found["cnorm"], dim).T
        codes = [_common_codes(probes[own], found[other]) for own, other in exclude]

        @functools.cache
        def ranks() -> np.ndarray:
            return key_ranks([found[name].tolist() for name in candidate_keys])

        rows, places, scores = [], [], []
        step = max(SCORES_AT_ONCE // len(found), 1)
        for start in range(0, len(pv), step):
            sims = pv[start : start + step] @ cv
            for own, other in codes:
                sims[own[start : start + step, None] == other] = -np.inf
            rr, ci = local_top(sims, k, ranks)
            rows.append(rr + start)
            places.append(ci)
            scores.append(sims[rr, ci])
        rr, ci = np.concatenate(rows), np.concatenate(places)
        out = {n: probes[n].to_numpy()[rr] for n in [*scope, *probe_cols]}
        out |= {n: found[n].to_numpy()[ci] for n in candidate_keys}
        return pd.DataFrame(out | {score_col: np.concatenate(scores)})

    group = [*scope, "_pblk", "_cblk"]
    return (
        pp.groupBy(*group)
        .cogroup(cc.groupBy(*group))
        .applyInPandas(lambda a, b: score(a, b), out_schema)
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.StringType: pa.string(),
        T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(),
        T.ShortType: pa.int16(),
        T.ByteType: pa.int8(),
        T.BooleanType: pa.bool_(),
    }
    for cls, t in mapping.items():
        if isinstance(dt, cls):
            return t
    raise TypeError(f"unsupported key type {dt}")


def nearest(
    probes: DataFrame,
    candidates: DataFrame,
    probe_keys: Sequence[str],
    candidate_keys: Sequence[str],
    k: int,
    dim: int,
    scope: Sequence[str] = (),
    exclude: Sequence[tuple[str, str]] = (),
    few_probes: bool = False,
    block: int = BLOCK_ROWS,
    score_col: str = "score",
) -> DataFrame:
    """Top-k candidates per probe by cosine.

    ``probes``: scope columns, ``probe_keys``, ``pvec``, ``pnorm`` (plus any
    columns named in ``exclude``).  ``candidates``: scope columns,
    ``candidate_keys``, ``cvec``, ``cnorm``; every vector has width ``dim``.
    ``exclude`` lists (probe column, candidate column) pairs that must
    differ (the candidate column must be one candidate key).  Returns scope,
    probe keys, exclude columns, ``rank``, candidate keys and ``score_col``;
    ties go to the smaller candidate key.  With ``few_probes``, the probes
    are sent to every task; the caller must know a bound on their number.
    """
    scope = list(scope)
    extra = [pc for pc, _ in exclude if pc not in probe_keys and pc not in scope]
    p = probes.select(*scope, *probe_keys, *extra, "pvec", "pnorm")
    c = candidates.select(*scope, *candidate_keys, "cvec", "cnorm")
    if not scope:
        # One scope holding everything: a constant key keeps the same code path.
        p, c = p.withColumn("_scope", F.lit(0)), c.withColumn("_scope", F.lit(0))
        work_scope = ["_scope"]
    else:
        work_scope = scope
    cand_cols = {cc for _, cc in exclude}
    if len(cand_cols) > 1:
        raise ValueError("exclusions must all refer to one candidate column")
    if few_probes:
        p._lexivec_exclude = list(exclude)
        p._lexivec_exclude_cand = next(iter(cand_cols)) if cand_cols else None
        scored = _scored_locally(p, c, work_scope, probe_keys, extra, candidate_keys, k, dim, score_col)
    else:
        scored = _scored_in_blocks(p, c, work_scope, probe_keys, extra, candidate_keys, list(exclude), k, dim,
                                   score_col, block)
    ranked = top_k(scored, [*work_scope, *probe_keys], score_col, list(candidate_keys), k)
    return ranked.select(*scope, *probe_keys, *extra, F.col("rank").cast("int"), *candidate_keys, score_col)
