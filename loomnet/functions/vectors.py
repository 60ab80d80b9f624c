"""Element-wise math on array columns, kept JVM-side as higher-order SQL functions.

Every function takes and returns Columns. Values are widened to double first. Spark's
ANSI mode raises on division by zero and gives NULL for ``ln`` of non-positive numbers,
and orders NaN above every number; the functions below give IEEE results instead, and
keep NULL elements NULL and NaN elements NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F



def _inf() -> Column:
    return F.lit(math.inf)


def _neg_inf() -> Column:
    return F.lit(-math.inf)


def _nan() -> Column:
    return F.lit(math.nan)


def _null() -> Column:
    return F.lit(None).cast("double")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(v) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double"))


def is_complete(v, length: int | None = None) -> Column:
    """Not null, no NULL or NaN element, and of ``length`` elements when given."""
    v = _c(v)
    ok = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    if length is not None:
        ok = ok & (F.size(v) == F.lit(length))
    return F.coalesce(ok, F.lit(False))


def map_elements(v, fn) -> Column:
    """A user cell function ``fn(Column) -> Column`` applied to every element."""
    return F.transform(_c(v), fn)


def map_pairs(a, b, fn) -> Column:
    """A user function of aligned cells; raises when the lengths differ (never pads)."""
    a, b = _c(a), _c(b)
    same = F.size(a) == F.size(b)
    return F.when(same, F.zip_with(a, b, fn)).otherwise(F.raise_error(F.lit("array lengths differ")))


def add_scalar(v, c: float) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double") + F.lit(float(c)))


def scale(v, k: float) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double") * F.lit(float(k)))


def ieee_div(x: Column, y: Column) -> Column:
    """x / y with IEEE results for a zero divisor: ±Infinity by the numerator's sign, NaN for 0/0."""
    x, y = x.cast("double"), y.cast("double")
    return (
        F.when(x.isNull() | y.isNull(), _null())
        .when(y != F.lit(0.0), x / y)
        .when(F.isnan(x), _nan())
        .when(x > F.lit(0.0), _inf())
        .when(x < F.lit(0.0), _neg_inf())
        .otherwise(_nan())
    )


def ieee_ln(x: Column) -> Column:
    """Natural log: −Infinity at 0, NaN below 0 or for NaN, NULL for NULL."""
    x = x.cast("double")
    return (
        F.when(x.isNull(), _null())
        .when(F.isnan(x), _nan())
        .when(x > F.lit(0.0), F.ln(x))
        .when(x == F.lit(0.0), _neg_inf())
        .otherwise(_nan())
    )


def ieee_sqrt(x: Column) -> Column:
    x = x.cast("double")
    return F.when(x.isNull(), _null()).when(F.isnan(x) | (x < F.lit(0.0)), _nan()).otherwise(F.sqrt(x))


def positive_part(x: Column) -> Column:
    """max(x, 0) keeping NULL and NaN."""
    x = x.cast("double")
    return F.when(x.isNull(), _null()).when(F.isnan(x), _nan()).when(x < F.lit(0.0), F.lit(0.0)).otherwise(x)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """lo if x < lo, hi if x > hi, else x; NaN and NULL pass through."""
    x = x.cast("double")
    return (
        F.when(x.isNull(), _null())
        .when(F.isnan(x), _nan())
        .when(x < F.lit(float(lo)), F.lit(float(lo)))
        .when(x > F.lit(float(hi)), F.lit(float(hi)))
        .otherwise(x)
    )


def clamp_by_magnitude(x: Column, lo: float, hi: float) -> Column:
    """Clip rule that tests |x| against the bounds, so −7 clipped to ±5 becomes +5."""
    x = x.cast("double")
    return F.when(F.abs(x) > F.lit(float(hi)), F.lit(float(hi))).when(
        F.abs(x) < F.lit(float(lo)), F.lit(float(lo))
    ).otherwise(x)


def dot(a, b) -> Column:
    """Σ a[i]·b[i] in double."""
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda s, v: s + v)


def total(v) -> Column:
    """Σ v[i] in double."""
    return F.aggregate(_c(v), F.lit(0.0), lambda s, x: s + x.cast("double"))


def sum_of_squares(v, skip_missing: bool = False) -> Column:
    v = _c(v)
    if skip_missing:
        v = F.filter(v, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def outer_flat(a, b) -> Column:
    """Row-major flattened outer product: out[i·len(b) + j] = a[i]·b[j]."""
    b = _c(b)
    return F.flatten(F.transform(_c(a), lambda x: F.transform(b, lambda y: x.cast("double") * y.cast("double"))))


def zeros_like(v) -> Column:
    return F.array_repeat(F.lit(0.0), F.size(_c(v)))


def ones_like(v) -> Column:
    return F.array_repeat(F.lit(1.0), F.size(_c(v)))


def row_max(v) -> Column:
    """Largest element ignoring NULL and NaN, as double; NULL when none."""
    return F.array_max(F.filter(as_double(v), lambda x: x.isNotNull() & ~F.isnan(x)))


def softmax(v) -> Column:
    """exp(x − max x) / Σ exp(x − max x) per row.

    The row maximum is bound once with ``array_repeat`` and the sum once in the finish
    lambda of ``aggregate``, so neither is recomputed per element.
    """
    v = as_double(v)
    e = F.zip_with(v, F.array_repeat(F.array_max(v), F.size(v)), lambda x, m: F.exp(x - m))
    return F.aggregate(e, F.lit(0.0), lambda s, x: s + x, lambda s: F.transform(e, lambda x: x / s))
