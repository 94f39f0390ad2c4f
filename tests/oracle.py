"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "chunk_records questions question_vectors word_pairs word_triplets shard_reports paper_files "
    "manifest_lines judged_questions documents benchmark conversations embeddings"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, tol_digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, tol_digits) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), tol_digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol_digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, tol_digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(left, right, digits=6, context=""):
    """Multiset equality after rounding floats to ``digits`` places."""
    a = sorted((_norm(r, digits) for r in left), key=repr)
    b = sorted((_norm(r, digits) for r in right), key=repr)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{context}: {len(a)} vs {len(b)} rows\nonly in Spark: {str(only_a)[:1500]}\nonly in SQL: {str(only_b)[:1500]}"
        )
