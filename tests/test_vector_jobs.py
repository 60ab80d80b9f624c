"""Element-wise embedding jobs against plain Python over the same rows, element by element,
on the small tables and on the tables with null and NaN elements."""

import math
import os

import pyarrow.parquet as pq
import pytest

from loomnet.plans import vectors


def _embeddings(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist()
    return {r["vec_id"]: r["embedding"] for r in rows}


def _same(got, want):
    if want is None or got is None:
        return got is None and want is None
    if math.isnan(want) or math.isnan(got):
        return math.isnan(want) and math.isnan(got)
    if math.isinf(want) or math.isinf(got):
        return got == want
    return abs(got - want) <= 1e-12 * max(1.0, abs(want))


def _check(rows, key, column, expected):
    got = {r[key]: r[column] for r in rows}
    assert set(got) == set(expected)
    for k, want in expected.items():
        assert len(got[k]) == len(want), (k, column)
        assert all(_same(g, w) for g, w in zip(got[k], want)), (k, column, got[k], want)


def _each(v, fn):
    return [None if x is None else fn(x) for x in v]


def _ln(x):
    return math.nan if math.isnan(x) or x < 0 else (-math.inf if x == 0 else math.log(x))


def _sqrt(x):
    return math.nan if math.isnan(x) or x < 0 else math.sqrt(x)


def _pos(x):
    return x if math.isnan(x) else max(x, 0.0)


def _sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x))


def _complete(emb):
    return {k: v for k, v in emb.items()
            if v is not None and len(v) == vectors.DIM and all(x is not None and not math.isnan(x) for x in v)}


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_powers_and_column_math(spark, data_dir):
    emb = {k: v for k, v in _embeddings(data_dir).items() if v is not None}
    rows = vectors.vector_power(spark, data_dir).collect()
    _check(rows, "vec_id", "squared", {k: _each(v, lambda x: x * x) for k, v in emb.items()})
    _check(rows, "vec_id", "cubed", {k: _each(v, lambda x: x * x * x) for k, v in emb.items()})
    _check(rows, "vec_id", "root", {k: _each(v, _sqrt) for k, v in emb.items()})
    rows = vectors.column_math(spark, data_dir).collect()
    _check(rows, "vec_id", "exp_v", {k: _each(v, math.exp) for k, v in emb.items()})
    _check(rows, "vec_id", "ln_v", {k: _each(v, _ln) for k, v in emb.items()})
    _check(rows, "vec_id", "pos_v", {k: _each(v, _pos) for k, v in emb.items()})


def test_activations_and_derivatives(spark, data_dir):
    emb = {k: v for k, v in _embeddings(data_dir).items() if v is not None}
    forms = {
        "linear": (lambda x: x, lambda x: 1.0),
        "relu": (lambda x: max(x, 0.0) if not math.isnan(x) else x, lambda x: 0.0 if x < 0 else 1.0),
        "leaky_relu": (lambda x: 0.01 * x if x < 0 else x, lambda x: 0.01 if x < 0 else 1.0),
        "sigmoid": (_sigmoid, lambda x: _sigmoid(x) * (1.0 - _sigmoid(x))),
    }
    rows = vectors.embedding_activations(spark, data_dir).collect()
    for fn, (value, derivative) in forms.items():
        part = [r for r in rows if r["fn"] == fn]
        finite = {k: v for k, v in emb.items() if all(x is None or not math.isnan(x) for x in v)}
        part = [r for r in part if r["vec_id"] in finite]
        _check(part, "vec_id", "value", {k: _each(v, value) for k, v in finite.items()})
        _check(part, "vec_id", "derivative", {k: _each(v, derivative) for k, v in finite.items()})


def test_normalize_divide_and_argmax(spark, data_dir):
    emb = _embeddings(data_dir)
    complete = _complete(emb)
    unit = {}
    for k, v in complete.items():
        norm = math.sqrt(sum(x * x for x in v))
        unit[k] = [x / norm if norm else math.nan for x in v]
    _check(vectors.normalize_rows(spark, data_dir).collect(), "vec_id", "unit", unit)
    mean = [sum(v[i] for v in complete.values()) / len(complete) for i in range(vectors.DIM)]

    def ieee(a, b):
        if b == 0:
            return math.nan if a == 0 else math.copysign(math.inf, a) * math.copysign(1.0, b)
        return a / b

    quotient = {k: [ieee(x, m) for x, m in zip(v, mean)] for k, v in complete.items()}
    got = {r["vec_id"]: r["quotient"] for r in vectors.vector_divide(spark, data_dir).collect()}
    assert set(got) == set(quotient)
    for k, want in quotient.items():
        assert all(_same(g, w) or abs(g - w) <= 1e-9 * abs(w) for g, w in zip(got[k], want)), k
    argmax = {}
    for k, v in emb.items():
        usable = [(x, i) for i, x in enumerate(v or []) if x is not None and not math.isnan(x)]
        argmax[k] = None if not usable else min(i for x, i in usable if x == max(u for u, _ in usable))
    got = {r["vec_id"]: r["argmax"] for r in vectors.embedding_argmax(spark, data_dir).collect()}
    assert got == argmax
