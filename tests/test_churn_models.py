"""Weighted training, tuning, importance, refresh, resumed runs and old pooling rules against plain NumPy."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from loomnet.functions.objectives import  Loss, Metric
from loomnet.operators import layers as LY
from loomnet.operators import matrices as M
from loomnet.operators import registry
from loomnet.operators.pipeline import FeatureEncoder
from loomnet.plans import churn, churn_models, digits
from loomnet.session import work_dir
from loomnet.sources import csv_files, csv_text


def forward(x, p):
    a1 = x @ p[0, "w"] + p[0, "b"]
    h1 = np.where(a1 < 0, 0.01 * a1, a1)
    a2 = h1 @ p[1, "w"] + p[1, "b"]
    h2 = np.where(a2 < 0, 0.01 * a2, a2)
    return a1, h1, a2, h2, 1 / (1 + np.exp(-(h2 @ p[2, "w"] + p[2, "b"])[:, 0]))


def loss(p, y, weight):
    return -np.mean(weight * y * np.log(np.maximum(p, 1e-15)) + (1 - y) * np.log(np.maximum(1 - p, 1e-15)))


def steps(x, y, params, weight, rate, n_steps):
    """Full-batch Adam written out; the outputs before every update and the last parameters."""
    m, v, seen = {k: 0.0 for k in params}, {k: 0.0 for k in params}, []
    for t in range(1, n_steps + 1):
        a1, h1, a2, h2, p = forward(x, params)
        seen.append(p)
        d3 = (((1 - y) * p - weight * y * (1 - p)) / len(y))[:, None]
        d2 = d3 @ params[2, "w"].T * np.where(a2 < 0, 0.01, 1)
        d1 = d2 @ params[1, "w"].T * np.where(a1 < 0, 0.01, 1)
        grads = {(2, "w"): h2.T @ d3, (2, "b"): d3.sum(0), (1, "w"): h1.T @ d2, (1, "b"): d2.sum(0), (0, "w"): x.T @ d1, (0, "b"): d1.sum(0)}
        for k, g in grads.items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
        params = {k: w - rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-7) for k, w in params.items()}
    return seen, params


@pytest.fixture(scope="module")
def customers(spark, sf001):
    rows = churn.churn_features(spark, sf001).orderBy("row_number").collect()
    split = lambda s: [r for r in rows if r.split == s]
    arrays = {s: (np.array([r.features for r in split(s)]), np.array([r.label for r in split(s)]), np.array([r.row_number for r in split(s)])) for s in ("train", "test")}
    return arrays, churn.saved_params(spark, sf001)


def test_weighted_training_follows_numpy(spark, sf001, customers):
    (x, y, _), start = customers[0]["train"], customers[1]
    out = work_dir(spark, "weighted")
    got = churn_models.churn_weighted_training(spark, sf001, output_dir=out).orderBy("epoch").collect()
    seen, last = steps(x, y, start, 10, 0.05, 50)
    for r, p in zip(got, seen, strict=True):
        hit = p > 0.5
        want = (loss(p, y, 10), y[hit].mean() if hit.any() else None, hit[y == 1].mean())
        assert (r.loss, r.precision, r.recall) == pytest.approx(want, abs=1e-9)
    for r in spark.read.parquet(f"{out}/params").collect():
        assert np.allclose(r["values"], last[r["layer"], r["name"]].ravel(), atol=1e-9)
    assert spark.read.csv(f"{out}/history", header=True).columns == ["epoch", "loss", "precision", "recall"]


def test_importance_and_tuning_follow_numpy(spark, sf001, customers):
    arrays, start = customers
    (x, y, key), (tx, ty, _) = arrays["train"], arrays["test"]
    trained = steps(x, y, start, 10, 0.05, 50)[1]
    got = {r.attribute: r for r in churn_models.churn_feature_importance(spark, sf001).collect()}
    assert len(got) == 10
    for name, places in churn_models.ATTRIBUTES.items():
        changed = tx.copy()
        changed[:, places] = 0
        assert got[name].base_loss == pytest.approx(loss(forward(tx, trained)[4], ty, 10), rel=1e-7)
        assert got[name].loss == pytest.approx(loss(forward(changed, trained)[4], ty, 10), rel=1e-7)
    found = churn_models.tune_churn_network(spark, sf001, rates=(0.01, 0.2)).orderBy("learning_rate").collect()
    want = []
    for rate in (0.01, 0.2):
        p = np.zeros(len(y))
        for fold in range(5):
            own = key % 5 == fold
            p[own] = forward(x[own], steps(x[~own], y[~own], start, 1, rate, 50)[1])[4]
        want.append((rate, len(y), loss(p, y, 1), np.mean((p > 0.5) == y)))
    for r, w in zip(found, want, strict=True):
        assert tuple(r)[:4] == pytest.approx(w, rel=1e-5) and r.chosen == (w[2] == min(x[2] for x in want))


class Absolute(Loss):
    """A user loss: |y − p|."""

    def terms(self, p, y):
        return np.abs(y - p)

    def gradient(self, p, y):
        return np.sign(p - y)


class Largest(Metric):
    """A user metric: the number of outputs above one tenth."""

    name = "above"

    def counts(self, p, y):
        return [(p > 0.1).sum()]

    def result(self, counts):
        return float(counts[0])


def test_last_window_wins_a_shared_maximum(spark, sf001):
    pool = LY.MaxPool(2, 1)
    x = np.array([[1, 2, 3, 3], [2, 3, 4, 3], [5, 6, 7, 3]], float)[None, None]
    d = np.array([[1, 2, 3], [7, 1, 2]], float)[None, None]
    assert pool.route(x, d, last_wins=True)[0, 0].tolist() == [[0, 0, 0, 0], [0, 1, 3, 0], [0, 7, 2, 0]]
    params = digits._params(spark, sf001, "digit_conv")
    w, b = params[0, "w"], params[0, "b"]
    want = {"w": np.zeros(w.shape), "b": np.zeros(b.shape)}
    images = spark.read.parquet(f"{sf001}/digit_images.parquet").filter(F.size("pixels") == 784).dropDuplicates(["shard", "row_id"]).collect()
    for r in images:
        x = np.array(r.pixels, float).reshape(28, 28) / 255
        windows = np.lib.stride_tricks.sliding_window_view(x, (5, 5))
        maps = np.maximum(np.einsum("ijuv,fuv->fij", windows, w[:, 0]) + b[:, None, None], 0)
        for f, a in enumerate(maps):
            places = np.zeros(a.shape)
            best = np.lib.stride_tricks.sliding_window_view(a, (2, 2)).reshape(23, 23, 4).argmax(axis=2)
            i, j = np.indices((23, 23))
            places[i + best // 2, j + best % 2] = 1
            want["w"][f, 0] += np.einsum("ij,ijuv->uv", places, windows)
            want["b"][f] += places.sum()
    got = {r.name: r for r in digits.conv_pool_gradients(spark, sf001).collect()}
    for name, g in want.items():
        assert got[name].shape == list(g.shape) and np.allclose(got[name]["values"], g.ravel(), rtol=1e-9)


def test_refresh_publishes_the_better_model(spark, sf001):
    out = work_dir(spark, "registry")
    assert registry.live_version(spark, out) is None
    rows = {r.model: r for r in churn_models.refresh_churn_model(spark, sf001, epochs=10, registry_dir=out).collect()}
    assert set(rows) == {"saved", "new"} and rows["saved"].n_test == rows["new"].n_test > 0
    better = min(rows.values(), key=lambda r: (r.loss, r.model == "new")).model
    assert [m for m, r in rows.items() if r.published] == [better]
    live = registry.live_version(spark, out)
    assert live.endswith(f"/{better}") and registry.version_params(spark, live).count() == 6
    # a version whose publishing stopped half-way changes nothing
    registry.save_version(spark, f"{out}/versions/half/new", churn.saved_params(spark, sf001), churn.ChurnEncoding.load(spark, f"{live}/encoding"))
    assert registry.live_version(spark, out) == live


def test_delimited_files_keep_every_value(spark):
    # Made-up customers with text that is hard to store.
    names = ["plain", "", None, " spaces ", 'a "quote"', "semi;colon", "two\nlines", "Łódź", '"', "name", "\\N", "a\rb", "#"]
    rows = [(i, n, v) for i, (n, v) in enumerate(zip(names, [1.5, None, float("inf"), float("-inf"), 0.1, -0.0, 1e-300, 1e300, 3.0, 7.0, 2.0, 2.0, 1.0], strict=True))]
    folder, out = work_dir(spark, "files"), work_dir(spark, "loaded")
    spark.createDataFrame(rows, "id long, name string, value double").repartition(3).write.csv(
        folder, sep=";", header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    spark.createDataFrame([("id;name;value",), ("id;name;value",), ("77;few",), ("x;bad id;1",), ("78;bad value;one",), ("79;many;1;2",), ("80;fine;2",)], "line string").coalesce(1).write.mode("append").text(folder)
    got = csv_files.load_delimited(spark, folder, "id long, name string, value double", sep=";", output_dir=out).collect()
    assert sorted(map(tuple, got)) == sorted([*rows, (80, "fine", 2.0)])
    bad = {r.reason for r in csv_files.rejected(spark, out).collect()}
    assert bad == {"expected 3 fields", "id is no bigint", "value is no double"}
    assert csv_files.rejected(spark, out).filter("file is null or record is null").count() == 0
    assert csv_files.rejected(spark, out).count() == 5


def test_text_after_a_closing_quote_is_kept(spark):
    lines = ['"Bo" Lee,2', '"a,b",""', '"x""y",z', ',"last"']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(csv_text.csv_fields(F.col("line"))).collect()
    assert [r[0] for r in got] == [['"Bo" Lee', "2"], ["a,b", ""], ['x"y', "z"], ["", "last"]]


def test_saved_feature_pipeline_scores_a_new_table(spark):
    rows = [(1.0, "Rome", "b"), (2.0, "Oslo", "a"), (4.0, "Rome", "a")]
    df = spark.createDataFrame(rows, "age double, city string, plan string")
    folder = work_dir(spark, "pipeline")
    Pipeline(stages=[FeatureEncoder(columns=["age", "city", "plan"], oneHot=["city"], labels=["plan"])]).fit(df).save(folder)
    new = spark.createDataFrame([(3.0, "Oslo", "b"), (1.0, "Bern", "a")], df.schema)
    raw = np.array([[1, 0, 1, 1], [2, 1, 0, 0], [4, 0, 1, 0]], float)
    want = (np.array([[3, 1, 0, 1], [1, -1, 0, 0]]) - raw.mean(0)) / raw.std(0, ddof=1)
    assert np.allclose([r.features for r in PipelineModel.load(folder).transform(new).collect()], want)


def test_row_blocks_hold_the_ranked_rows(spark):
    x = np.random.default_rng(4).normal(size=(600, 300))
    df = spark.createDataFrame([(i * 7, v.tolist()) for i, v in enumerate(x)], "k long, v array<double>")
    blocks = M.row_blocks(df, "k", "v", 300)
    got = M.matmul_blocks(M.transpose_blocks(blocks), blocks, (300, 300)).toPandas()
    assert len(got) == 90_000 and np.allclose(got.sort_values(["i", "j"])["v"], (x.T @ x).ravel())
