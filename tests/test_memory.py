"""Large inputs: what a task holds at once stays small, and work is dealt over all tasks."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from loomnet.operators.arrowcols import binary_to_matrix, matrix_to_binary, matrix_to_list
from loomnet.operators.scoring import _score_fn
from loomnet.plans import churn, digits


def peak_mb(work) -> float:
    """Most memory that ``work`` takes at once, on top of what is there."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def made_up_images(n):
    pixels = np.random.default_rng(0).integers(0, 256, (n, digits.PIXELS)).astype(np.int32)
    return pa.record_batch([pa.array(["train-0"] * n), pa.array(np.arange(n)), matrix_to_list(pixels, pa.int32())], names=["shard", "row_id", "pixels"])


def conv_params(network):
    return {k: np.random.default_rng(1).normal(size=s) for k, s in network.param_shapes().items()}


def test_input_gradient_needs_little_memory():
    network = digits.conv_digit_network()
    conv, params = network.layers[0], conv_params(network)
    p = {name: params[0, name] for name in "wb"}
    maps, cache = conv.forward(np.ones((64, 1, 28, 28)), p)
    assert peak_mb(lambda: conv.backward(cache, maps, p)) < 40


def test_feature_maps_leave_in_small_batches():
    run = digits._conv_fn(SimpleNamespace(value=conv_params(digits.conv_digit_network())), "forward")
    sizes = []
    assert peak_mb(lambda: sizes.extend(out.num_rows for out in run([made_up_images(1000)]))) < 60
    assert sum(sizes) == 1000 and max(sizes) <= digits.MAP_CHUNK


def test_scoring_needs_little_memory_for_a_large_batch():
    network = digits.dense_digit_network()
    schema = pa.schema([("row_id", pa.int64()), ("p", pa.list_(pa.float64()))])
    run = _score_fn(SimpleNamespace(value=conv_params(network)), network, "pixels", digits.PIXELS, ["row_id"], 255.0, False, schema)
    batch, rows = made_up_images(10_000), []
    assert peak_mb(lambda: rows.extend(out.num_rows for out in run([batch]))) < 20
    assert sum(rows) == 10_000


def test_numbered_customers_lie_in_several_files(spark, sf001):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        assert len(churn.split_rows(spark, sf001).inputFiles()) > 1
    finally:
        spark.conf.set(merge, before)


def test_partitions_follow_the_number_of_images(spark, monkeypatch):
    monkeypatch.setattr(digits, "IMAGES_PER_PARTITION", 10)
    images = spark.range(300).selectExpr("concat('train-', id % 2) shard", "id % 200 row_id", "array(1) pixels")
    once = digits.one_of_each(images)
    assert once.count() == 200 and once.rdd.getNumPartitions() == 30


def test_stored_samples_keep_their_values():
    small, wide = np.array([[0.0, 255.0], [7.0, 1.0]]), np.array([[0.5, -3.0]])
    stored = pa.concat_arrays([matrix_to_binary(small), matrix_to_binary(wide)])
    assert [len(v) for v in stored.to_pylist()] == [2, 2, 8]
    assert (binary_to_matrix(stored, 2) == np.r_[small, wide]).all()
