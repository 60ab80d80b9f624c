"""Convolution and dense digit jobs against a shift-and-add convolution and loop pooling,
written here independently of the library's kernels, over every distinct 28 × 28 image."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomnet.operators.params import load_params
from loomnet.plans import digits


@pytest.fixture(scope="module")
def data(spark, sf001):
    imgs = digits.well_formed(digits.distinct_images(spark, sf001)).filter(
        (F.col("height") == 28) & (F.col("width") == 28)).select("shard", "row_id", "pixels").collect()
    table = spark.read.parquet(f"{sf001}/model_params.parquet")
    x = {(r["shard"], r["row_id"]): np.array(r["pixels"], dtype=float).reshape(28, 28) / 255.0 for r in imgs}
    return x, load_params(table, "digit_conv"), load_params(table, "digit_dense")


def _conv(x, w, b):
    z = np.repeat(b[:, None, None], 24, axis=1).repeat(24, axis=2).astype(float)
    for u in range(5):
        for v in range(5):
            z += w[:, 0, u, v][:, None, None] * x[None, u:u + 24, v:v + 24]
    return z


def test_conv_forward_and_input_gradient(spark, sf001, data):
    x, conv, _ = data
    w, b = conv[(0, "w")], conv[(0, "b")]
    maps = {(r["shard"], r["row_id"]): r["maps"] for r in digits.conv2d_forward(spark, sf001).collect()}
    grads = {(r["shard"], r["row_id"]): r["grad"] for r in digits.conv2d_input_gradient(spark, sf001).collect()}
    assert set(maps) == set(grads) == set(x)
    for key, img in x.items():
        z = _conv(img, w, b)
        assert np.allclose(maps[key], np.maximum(z, 0).ravel(), rtol=1e-10, atol=1e-12)
        g = (z >= 0).astype(float)
        dx = np.zeros((28, 28))
        for f in range(w.shape[0]):
            for u in range(5):
                for v in range(5):
                    dx[u:u + 24, v:v + 24] += g[f] * w[f, 0, u, v]
        assert np.allclose(grads[key], dx.ravel(), rtol=1e-10, atol=1e-12)


def test_conv_parameter_gradients(spark, sf001, data):
    x, conv, _ = data
    w, b = conv[(0, "w")], conv[(0, "b")]
    gw, gb = np.zeros(w.shape), np.zeros(b.shape)
    for img in x.values():
        g = (_conv(img, w, b) >= 0).astype(float)
        gb += g.sum(axis=(1, 2))
        for u in range(5):
            for v in range(5):
                gw[:, 0, u, v] += (g * img[None, u:u + 24, v:v + 24]).sum(axis=(1, 2))
    got = {r["name"]: r for r in digits.conv2d_gradients(spark, sf001).collect()}
    assert got["w"]["shape"] == [8, 1, 5, 5] and got["b"]["shape"] == [8]
    assert np.allclose(got["w"]["values"], (gw / len(x)).ravel(), rtol=1e-10, atol=1e-12)
    assert np.allclose(got["b"]["values"], gb / len(x), rtol=1e-10, atol=1e-12)


def test_image_weight_product(spark, sf001, data):
    x, _, dense = data
    got = {(r["shard"], r["row_id"]): r["z"] for r in digits.image_weight_product(spark, sf001).collect()}
    assert set(got) == set(x)
    for key, img in x.items():
        assert np.allclose(got[key], img.ravel() @ dense[(0, "w")], rtol=1e-10, atol=1e-12)


def test_conv_model_evaluation(spark, sf001, data):
    x, conv, _ = data
    labels = {(r["shard"], r["row_id"]): r["label"] for r in digits.samples(spark, sf001).collect()}
    per_split = {}
    for key, img in x.items():
        if key not in labels:
            continue
        a = np.maximum(_conv(img, conv[(0, "w")], conv[(0, "b")]), 0)
        pooled = np.array([[[a[f, 2 * i:2 * i + 4, 2 * j:2 * j + 4].max() for j in range(11)] for i in range(11)]
                           for f in range(8)])
        h = np.maximum(pooled.ravel() @ conv[(3, "w")] + conv[(3, "b")], 0)
        z = h @ conv[(4, "w")] + conv[(4, "b")]
        p = np.exp(z - z.max())
        p /= p.sum()
        split = digits_split(key[0])
        n, ln_sum, hits = per_split.get(split, (0, 0.0, 0))
        per_split[split] = (n + 1, ln_sum + np.log(max(p[labels[key]], 1e-15)), hits + int(p.argmax() == labels[key]))
    got = {r["split"]: r for r in digits.conv_model_evaluation(spark, sf001).collect()}
    assert set(got) == set(per_split)
    for split, (n, ln_sum, hits) in per_split.items():
        assert got[split]["samples"] == n
        assert got[split]["loss"] == pytest.approx(-ln_sum / (n * 10), rel=1e-9)
        assert got[split]["accuracy"] == pytest.approx(hits / n, abs=1e-12)


def digits_split(shard):
    return "train" if shard.startswith("train-") else ("test" if shard.startswith("t10k-") else None)
