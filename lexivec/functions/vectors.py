"""Vector expressions on ``array<float>`` / ``array<double>`` columns.

Arithmetic is done in double.  When the vector width is known (chunk
vectors are validated to one width), dot products are written out as one
flat expression per element, which Spark compiles with whole-stage code
generation; otherwise higher-order functions handle any width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(vec: Column | str) -> Column:
    return _col(vec).cast("array<double>")


def _tree_sum(terms: list[Column]) -> Column:
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def dot(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Dot product in double; ``dim`` unrolls it for vectors of that width."""
    a, b = as_double(a), as_double(b)
    if dim:
        return _tree_sum([a[i] * b[i] for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(vec: Column | str, dim: int | None = None) -> Column:
    """Euclidean norm in double."""
    v = as_double(vec)
    if dim:
        return F.sqrt(_tree_sum([v[i] * v[i] for i in range(dim)]))
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vec: Column | str) -> Column:
    """Divide by the Euclidean norm; a zero (or empty) vector is returned unchanged."""
    v = as_double(vec)
    n = norm(v)
    return F.when(n > 0, F.transform(v, lambda x: x / n)).otherwise(v)


def cosine_from_parts(dot_product: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine given a dot product and both norms; 0.0 if either norm is 0."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(dot_product / (norm_a * norm_b))


def cosine(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Cosine similarity in double; 0.0 if either vector has norm 0.

    Vectors of different lengths are an error rather than being cut short.
    """
    a_, b_ = _col(a), _col(b)
    value = cosine_from_parts(dot(a_, b_, dim), norm(a_, dim), norm(b_, dim))
    if dim:
        return value
    return F.when(
        F.size(a_) == F.size(b_), value
    ).otherwise(F.raise_error(F.lit("cosine of vectors with different lengths")).cast("double"))


def vector_offset(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """Element-wise ``a - b + c`` in double."""
    ab = F.zip_with(as_double(a), as_double(b), lambda x, y: x - y)
    return F.zip_with(ab, as_double(c), lambda x, y: x + y)


def is_finite_vector(vec: Column | str) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(
        as_double(vec),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )


def unit_or_zero(vec: Column | str) -> Column:
    """Normalise to unit length in double, then store as float."""
    return l2_normalize(vec).cast("array<float>")
