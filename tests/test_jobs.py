"""Jobs on the sf0.01 tables: laws that hold whatever the data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomnet.plans import churn, digits, lines, vectors
from loomnet.streaming import scoring


def test_softmax_rows_sum_to_one(spark, sf01):
    sums = vectors.softmax_rows(spark, sf01).select(F.aggregate("s", F.lit(0.0), lambda a, x: a + x).alias("t"))
    assert all(abs(r["t"] - 1) < 1e-9 for r in sums.collect())


def test_centered_columns_sum_to_zero(spark, sf01):
    rows = vectors.center_vectors(spark, sf01).collect()
    total = np.sum([r["centered"] for r in rows], axis=0)
    assert np.allclose(total, 0, atol=1e-9)


def test_score_digit_probabilities(spark, sf01):
    rows = digits.score_digit_images(spark, sf01).collect()
    assert rows and all(abs(sum(r["probabilities"]) - 1) < 1e-9 for r in rows)
    assert all(r["probabilities"][r["predicted"]] == r["confidence"] for r in rows)


def test_maxpool_gradient_counts_windows(spark, sf01):
    rows = digits.maxpool_gradient(spark, sf01).collect()
    assert rows and all(sum(r["grad"]) == 169 for r in rows)


def test_churn_predictions_agree_with_evaluation(spark, sf01):
    ev = {r["split"]: r for r in churn.churn_model_evaluation(spark, sf01).collect()}
    pred = churn.churn_predictions(spark, sf01).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in pred} == {k: v["samples"] for k, v in ev.items()}


def test_stream_scores_each_request_once(spark, sf01):
    out = scoring.score_request_stream(spark, sf01)
    assert out.count() == out.select("request_id").distinct().count() > 0
    parsed = churn.parse_score_records(spark, sf01)
    good = parsed.filter(F.col("valid") & F.col("gender").isin("Male", "Female")).count()
    assert out.count() == good


def test_synthetic_line_is_exact(spark, sf01):
    rows = lines.synthetic_line_dataset(spark, sf01, seed=3).collect()
    w, b = rows[0]["weight"], rows[0]["bias"]
    assert 0 <= w < 1 and 0 <= b < 1
    assert all(abs(r["y"] - (b + w * r["x"])) < 1e-6 for r in rows)


def test_export_round_trip(spark, sf01):
    back = lines.export_points_csv(spark, sf01)
    src = spark.read.parquet(f"{sf01}/points.parquet").select("x", "y")
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0


def test_init_params_laws(spark, sf01):
    a = {(r["layer"], r["name"]): r["values"] for r in digits.init_uniform_params(spark, sf01, seed=5).collect()}
    b = {(r["layer"], r["name"]): r["values"] for r in digits.init_uniform_params(spark, sf01, seed=5).collect()}
    assert a == b
    for (layer, name), vals in a.items():
        if name == "w":
            assert all(0.001 <= v < 1.001 for v in vals)
        else:
            assert all(v == 0 for v in vals)
    he = {(r["layer"], r["name"]): r for r in digits.init_he_params(spark, sf01, seed=5).collect()}
    w = np.array(he[(3, "w")]["values"])
    assert np.var(w) == pytest.approx(2 / 968, rel=0.1)


def _saved(spark, data_dir, model_id, names=("w", "b")):
    from loomnet.operators.params import load_params

    return load_params(spark.read.parquet(f"{data_dir}/model_params.parquet"), model_id, names)


def test_dense_gradients_match_direct_formulas(spark, sf001):
    got = {(r["layer"], r["name"]): np.array(r["values"]) for r in digits.dense_gradients(spark, sf001).collect()}
    p = _saved(spark, sf001, "digit_dense")
    rows = digits.samples(spark, sf001).filter("split = 'train'").select("pixels", "label").collect()
    x = np.array([r["pixels"] for r in rows], dtype=float) / 255.0
    y = np.eye(10)[[r["label"] for r in rows]]
    z0 = x @ p[(0, "w")] + p[(0, "b")]
    h = np.maximum(z0, 0)
    z1 = h @ p[(1, "w")] + p[(1, "b")]
    e = np.exp(z1 - z1.max(axis=1, keepdims=True))
    prob = e / e.sum(axis=1, keepdims=True)
    d1 = prob - y
    d0 = (d1 @ p[(1, "w")].T) * (z0 >= 0)
    n = len(x)
    want = {(1, "w"): h.T @ d1 / n, (1, "b"): d1.sum(0) / n, (0, "w"): x.T @ d0 / n, (0, "b"): d0.sum(0) / n}
    for k, v in want.items():
        assert np.allclose(got[k], v.ravel(), atol=1e-12)


def test_resume_step_matches_direct_adam(spark, sf001):
    new = {(r["layer"], r["name"]): np.array(r["values"]) for r in churn.resume_churn_training(spark, sf001).collect()}
    state = _saved(spark, sf001, "churn_dense", ("w", "b", "mw", "vw", "mb", "vb"))
    rows = churn.churn_features(spark, sf001).filter("split = 'train'").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([[r["label"]] for r in rows])
    W = {k: state[k] for k in state if k[1] in ("w", "b")}

    def lrelu(z):
        return np.where(z >= 0, z, 0.01 * z)

    z0 = x @ W[(0, "w")] + W[(0, "b")]
    a1 = lrelu(z0)
    z1 = a1 @ W[(1, "w")] + W[(1, "b")]
    a2 = lrelu(z1)
    prob = 1 / (1 + np.exp(-(a2 @ W[(2, "w")] + W[(2, "b")])))
    d2 = prob - y
    d1 = (d2 @ W[(2, "w")].T) * np.where(z1 >= 0, 1, 0.01)
    d0 = (d1 @ W[(1, "w")].T) * np.where(z0 >= 0, 1, 0.01)
    sums = {(2, "w"): a2.T @ d2, (2, "b"): d2.sum(0), (1, "w"): a1.T @ d1, (1, "b"): d1.sum(0),
            (0, "w"): x.T @ d0, (0, "b"): d0.sum(0)}
    n = len(x)
    for (layer, name), s in sums.items():
        g = np.clip(s, -5, 5) / n
        m = 0.9 * state[(layer, "m" + name)] + 0.1 * g
        v = 0.999 * state[(layer, "v" + name)] + 0.001 * g * g
        w = W[(layer, name)] - 0.002 * (m / (1 - 0.9 ** 100)) / (np.sqrt(v / (1 - 0.999 ** 100)) + 1e-7)
        assert np.allclose(new[(layer, name)], w.ravel(), atol=1e-12)
        assert np.allclose(new[(layer, "m" + name)], m.ravel(), atol=1e-12)


def test_digit_evaluation_matches_direct_scoring(spark, sf001):
    """Accuracy, matches and cross-entropy per split against NumPy scoring of the distinct,
    well-formed, labelled samples with the saved dense weights."""
    p = _saved(spark, sf001, "digit_dense")
    rows = digits.samples(spark, sf001).filter("height = 28 AND width = 28").select("split", "pixels", "label").collect()
    want = {}
    for split in {r["split"] for r in rows}:
        part = [r for r in rows if r["split"] == split]
        x = np.array([r["pixels"] for r in part], dtype=float) / 255.0
        labels = np.array([r["label"] for r in part])
        z1 = np.maximum(x @ p[(0, "w")] + p[(0, "b")], 0) @ p[(1, "w")] + p[(1, "b")]
        e = np.exp(z1 - z1.max(axis=1, keepdims=True))
        prob = e / e.sum(axis=1, keepdims=True)
        hits = int((prob.argmax(axis=1) == labels).sum())
        ce = -np.log(np.maximum(prob[np.arange(len(part)), labels], 1e-15)).sum() / (len(part) * 10)
        want[split] = (len(part), hits, ce)
    acc = {r["split"]: r for r in digits.digit_accuracy(spark, sf001).collect()}
    matches = {r["split"]: r for r in digits.digit_matches(spark, sf001).collect()}
    ce = {r["split"]: r for r in digits.digit_cross_entropy(spark, sf001).collect()}
    assert set(acc) == set(matches) == set(ce) == set(want)
    for split, (n, hits, loss) in want.items():
        assert acc[split]["samples"] == matches[split]["samples"] == ce[split]["samples"] == n
        assert matches[split]["matches"] == hits
        assert acc[split]["accuracy"] == pytest.approx(hits / n, abs=1e-12)
        assert ce[split]["loss"] == pytest.approx(loss, rel=1e-9)
    scored = digits.score_digit_images(spark, sf001)
    assert scored.count() == scored.select("shard", "row_id").distinct().count()


def test_maxpool_forward_once_per_image(spark, sf01):
    pooled = digits.maxpool_forward(spark, sf01)
    distinct = digits._square_images(digits.distinct_images(spark, sf01)).count()
    rows = pooled.collect()
    assert len(rows) == distinct == len({(r["shard"], r["row_id"]) for r in rows})
    assert all(r["side"] == 13 and len(r["pooled"]) == 169 for r in rows)


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = scoring.score_request_stream(spark, sf001, output_dir=out)
    n = first.count()
    again = scoring.score_request_stream(spark, sf001, output_dir=out)
    assert n > 0 and again.count() == n == again.select("request_id").distinct().count()
    raw = spark.read.parquet(f"{sf001}/score_requests.parquet").select("request_id").distinct().count()
    quarantined = spark.read.parquet(f"{out}/quarantine").select("request_id").distinct().count()
    assert n + quarantined == raw


def _churn_by_numpy(spark, data_dir):
    """Direct NumPy forward pass of the saved churn network over the prepared features."""
    W = _saved(spark, data_dir, "churn_dense")
    rows = churn.churn_features(spark, data_dir).collect()

    def lrelu(z):
        return np.where(z >= 0, z, 0.01 * z)

    out = {}
    for r in rows:
        x = np.array(r["features"])
        a1 = lrelu(x @ W[(0, "w")] + W[(0, "b")])
        a2 = lrelu(a1 @ W[(1, "w")] + W[(1, "b")])
        p = float(1 / (1 + np.exp(-(a2 @ W[(2, "w")] + W[(2, "b")])))[0])
        out[r["row_number"]] = (r["split"], r["label"], a1, a2, p)
    return out


def test_churn_scoring_jobs_match_numpy(spark, sf001):
    ref = _churn_by_numpy(spark, sf001)
    pred = {r["row_number"]: r for r in churn.churn_predictions(spark, sf001).collect()}
    assert set(pred) == set(ref)
    for k, (split, y, a1, a2, p) in ref.items():
        assert pred[k]["split"] == split and pred[k]["probability"] == pytest.approx(p, rel=1e-12)
        assert pred[k]["predicted"] == (1 if p > 0.5 else 0)
    layers = {(r["row_number"], r["layer"]): r["activation"] for r in churn.churn_layer_activations(spark, sf001).collect()}
    assert len(layers) == 3 * len(ref)
    for k, (_, _, a1, a2, p) in ref.items():
        assert np.allclose(layers[(k, 0)], a1, rtol=1e-12) and np.allclose(layers[(k, 1)], a2, rtol=1e-12)
        assert layers[(k, 2)] == pytest.approx([p], rel=1e-12)
    ev = {r["split"]: r for r in churn.churn_model_evaluation(spark, sf001).collect()}
    prec = {r["split"]: r for r in churn.churn_precision(spark, sf001).collect()}
    for split in {v[0] for v in ref.values()}:
        part = [v for v in ref.values() if v[0] == split]
        ys = np.array([v[1] for v in part])
        ps = np.array([v[4] for v in part])
        predicted = (ps > 0.5).astype(float)
        loss = -np.mean(ys * np.log(np.maximum(ps, 1e-15)) + (1 - ys) * np.log(np.maximum(1 - ps, 1e-15)))
        assert ev[split]["samples"] == len(part)
        assert ev[split]["loss"] == pytest.approx(loss, rel=1e-9)
        assert ev[split]["accuracy"] == pytest.approx(np.mean(predicted == ys), abs=1e-12)
        hits, total = int(((predicted == 1) & (ys == 1)).sum()), int((predicted == 1).sum())
        assert (prec[split]["matches"], prec[split]["total"]) == (hits, total)
        assert prec[split]["precision"] == (pytest.approx(hits / total, abs=1e-12) if total else None)
    frozen = churn.churn_frozen_epochs(spark, sf001).collect()
    train = sorted((k, v) for k, v in ref.items() if v[0] == "train")
    batch_losses = []
    for b in range(0, len(train), 64):
        ys = np.array([v[1] for _, v in train[b:b + 64]])
        ps = np.array([v[4] for _, v in train[b:b + 64]])
        batch_losses.append(-np.mean(ys * np.log(np.maximum(ps, 1e-15)) + (1 - ys) * np.log(np.maximum(1 - ps, 1e-15))))
    accuracy = np.mean([(v[4] > 0.5) == (v[1] == 1.0) for _, v in train])
    assert sorted(r["epoch"] for r in frozen) == [0, 1, 2]
    for r in frozen:
        assert r["loss"] == pytest.approx(np.mean(batch_losses), rel=1e-9)
        assert r["accuracy"] == pytest.approx(accuracy, abs=1e-12)
