"""Losses and metrics as aggregate-friendly Columns.

Each loss is a per-row Column; the caller takes ``avg`` or ``sum`` under any grouping, so
Spark aggregates it partially on each task before one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LN_FLOOR = 1e-15


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(actual, predicted) -> Column:
    d = _c(actual) - _c(predicted)
    return d * d


def safe_ln(p) -> Column:
    """ln(max(p, 1e-15)): a floor so 0·ln 0 never turns a loss into NaN or NULL."""
    return F.ln(F.greatest(_c(p), F.lit(LN_FLOOR)))


def binary_cross_entropy(y, p) -> Column:
    """−[y·ln p + (1 − y)·ln(1 − p)] for one output, with the floored ln."""
    y, p = _c(y), _c(p)
    return -(y * safe_ln(p) + (F.lit(1.0) - y) * safe_ln(F.lit(1.0) - p))


def array_squared_error_sum(y, p) -> Column:
    """Σ (y − p)² over the cells of two equal-length arrays."""
    return F.aggregate(F.zip_with(_c(y), _c(p), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def array_cross_entropy_sum(y, p) -> Column:
    """−Σ y·ln p over the cells of a one-hot row and a probability row."""
    terms = F.zip_with(_c(y), _c(p), lambda a, b: a * safe_ln(b))
    return -F.aggregate(terms, F.lit(0.0), lambda s, v: s + v)


def binarize(p) -> Column:
    """1 when strictly above 0.5 (so 0.5 gives 0); NaN gives 0."""
    p = _c(p)
    return F.when((p > F.lit(0.5)) & ~F.isnan(p), F.lit(1)).otherwise(F.lit(0))


def first_argmax(v) -> Column:
    """0-based position of the first largest element, ignoring NULL and NaN."""
    v = _c(v)
    usable = F.filter(v, lambda x: x.isNotNull() & ~F.isnan(x))
    m = F.array_max(usable)
    return F.when(m.isNotNull(), (F.array_position(v, m) - 1).cast("int"))
