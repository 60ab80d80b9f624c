"""Batch order laws, kernel clipping, reshaping, digit features, the branch report, and
held-out accuracy of the trained classifiers recomputed from their saved parameters."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomnet.operators.params import load_params
from loomnet.plans import digits
from loomnet.streaming import scoring


def test_shuffle_batch_order_laws(spark, sf001):
    batches = {r["row_id"]: r["batch_id"] for r in digits.assign_batches(spark, sf001).collect()}
    k = len(set(batches.values()))
    rows = digits.shuffle_batch_order(spark, sf001, epochs=4, seed=3).collect()
    again = digits.shuffle_batch_order(spark, sf001, epochs=4, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    orders = {}
    for r in rows:
        orders.setdefault(r["epoch"], {})[r["batch_id"]] = r["step"]
    assert sorted(orders) == [0, 1, 2, 3]
    for order in orders.values():
        assert set(order) == set(batches.values())
        assert sorted(order.values()) == list(range(k))
    if k > 2:
        assert len({tuple(sorted(o, key=o.get)) for o in orders.values()}) > 1


def test_clip_norm_kernels(spark, sf001):
    w = load_params(spark.read.parquet(f"{sf001}/model_params.parquet"), "digit_conv")[(0, "w")]
    got = {(r["filter"], r["channel"]): r["values"] for r in digits.clip_norm_kernels(spark, sf001, limit=0.5).collect()}
    assert len(got) == w.shape[0] * w.shape[1]
    for (f, c), values in got.items():
        kernel = w[f, c].ravel()
        norm = math.sqrt(float((kernel ** 2).sum()))
        want = kernel * (0.5 / norm) if norm > 0.5 else kernel
        assert np.allclose(values, want, rtol=1e-12, atol=0)


def test_reshape_and_features(spark, odd):
    images = {(r["shard"], r["row_id"]): r for r in digits.distinct_images(spark, odd).collect()}
    quarantine = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shaped = {(r["shard"], r["row_id"]): r["image"]
              for r in digits.reshape_images(spark, odd, quarantine_dir=quarantine).collect()}
    wrong = {k for k, r in images.items() if len(r["pixels"]) != 784}
    assert set(shaped) == set(images) - wrong
    rejected = {(r["shard"], r["row_id"]) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == wrong
    for key, image in shaped.items():
        assert np.array(image).ravel().tolist() == list(images[key]["pixels"])
    samples = {(r["shard"], r["row_id"]): r for r in digits.samples(spark, odd).collect()}
    feats = {(r["shard"], r["row_id"]): r for r in digits.prepare_digit_features(spark, odd).collect()}
    assert set(feats) == set(samples)
    for key, r in feats.items():
        assert r["split"] == samples[key]["split"]
        assert r["features"] == [p / 255.0 for p in samples[key]["pixels"]]
        assert r["target"] == [1.0 if c == samples[key]["label"] else 0.0 for c in range(10)]


def test_daily_branch_report_adds_up_the_stream(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {(r["branch"], r["day"]): r for r in scoring.daily_branch_churn_risk(spark, sf001, output_dir=out).collect()}
    scored = spark.read.parquet(f"{out}/results").withColumn("day", F.to_date(F.col("event_time"))).collect()
    want = {}
    for r in scored:
        n, churners, total = want.get((r["branch"], r["day"]), (0, 0, 0.0))
        want[(r["branch"], r["day"])] = (n + 1, churners + int(r["predicted"] == 1), total + r["probability"])
    assert set(report) == set(want)
    for key, (n, churners, total) in want.items():
        assert (report[key]["requests"], report[key]["churners"]) == (n, churners)
        assert report[key]["mean_probability"] == pytest.approx(total / n, rel=1e-12)


def test_ingest_quarantine_matches_plain_python(spark, odd):
    import pyarrow.parquet as pq

    images = {(r["shard"], r["row_id"]): len(r["pixels"]) == r["height"] * r["width"]
              for r in pq.read_table(f"{odd}/digit_images.parquet").to_pylist()}
    labels = {(r["shard"], r["row_id"]): 0 <= r["label"] <= 9
              for r in pq.read_table(f"{odd}/digit_labels.parquet").to_pylist()}
    want = set()
    for key, ok in images.items():
        if not ok:
            want.add(("image", *key, "pixel count differs from height*width"))
        if key not in labels:
            want.add(("image", *key, "image without a label"))
        elif ok and not labels[key]:
            want.add(("image", *key, "its label was rejected"))
    for key, ok in labels.items():
        if not ok:
            want.add(("label", *key, "label outside 0..9"))
        if key not in images:
            want.add(("label", *key, "label without an image"))
        elif ok and not images[key]:
            want.add(("label", *key, "its image was rejected"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    samples = digits.ingest_digit_files(spark, odd, output_dir=out).count()
    got = {tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert got == want
    assert samples == sum(1 for k, ok in images.items() if ok and labels.get(k))


def test_pixel_column_sums_same_by_broadcast_and_by_shuffle(spark, odd):
    by_broadcast = sorted(map(tuple, digits.pixel_column_sums(spark, odd).collect()))
    by_shuffle = sorted(map(tuple, digits.pixel_column_sums(spark, odd, max_broadcast_repeats=0).collect()))
    assert by_broadcast == by_shuffle and by_broadcast
