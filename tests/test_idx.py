"""IDX decoding: exact round trips of files the test writes, broken files, count checks."""

import gzip
import os
import struct
import tempfile

import numpy as np
import pytest

from loomnet.sources import idx


def _image_file(pixels: np.ndarray, magic: int = idx.IMAGE_MAGIC) -> bytes:
    n, h, w = pixels.shape
    return gzip.compress(struct.pack(">iiii", magic, n, h, w) + pixels.astype(np.uint8).tobytes())


def _label_file(labels: np.ndarray, magic: int = idx.LABEL_MAGIC) -> bytes:
    return gzip.compress(struct.pack(">ii", magic, len(labels)) + labels.astype(np.int8).tobytes())


def _write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def files():
    """Made-up digit files: two parts of one shard, one other shard, and broken files."""
    rng = np.random.default_rng(3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    imgs, labs = os.path.join(root, "images"), os.path.join(root, "labels")
    os.makedirs(imgs)
    os.makedirs(labs)
    data = {
        ("train-00000", 0): (rng.integers(0, 256, (5, 4, 3)), np.array([0, 9, 3, 12, -3])),
        ("train-00000", 1): (rng.integers(0, 256, (2, 4, 3)), np.array([1, 2])),
        ("t10k-00000", 0): (np.zeros((3, 4, 3), dtype=int), np.array([7, 7, 7])),
    }
    data[("train-00000", 0)][0][0] = 255
    for (shard, part), (p, lab) in data.items():
        stem = f"{shard}-part{part:05d}"
        _write(imgs, f"{stem}-images-idx3-ubyte.gz", _image_file(p))
        _write(labs, f"{stem}-labels-idx1-ubyte.gz", _label_file(lab))
    broken = os.path.join(root, "broken")
    os.makedirs(broken)
    _write(broken, "bad-magic-images-idx3-ubyte.gz", _image_file(np.zeros((1, 2, 2)), magic=2049))
    _write(broken, "short-images-idx3-ubyte.gz", _image_file(np.zeros((2, 2, 2)))[:-9])
    _write(broken, "plain-images-idx3-ubyte", struct.pack(">iiii", idx.IMAGE_MAGIC, 1, 2, 2) + bytes([1, 2, 3]))
    _write(broken, "unzipped-images-idx3-ubyte", struct.pack(">iiii", idx.IMAGE_MAGIC, 1, 1, 2) + bytes([4, 250]))
    return root, imgs, labs, broken, data


def test_images_and_labels_round_trip(spark, files):
    _, imgs, labs, _, data = files
    got = {(r["shard"], r["row_id"]): r for r in idx.read_idx_images(spark, imgs).collect()}
    lab = {(r["shard"], r["row_id"]): r["label"] for r in idx.read_idx_labels(spark, labs).collect()}
    want = {}
    for (shard, part), (p, labels) in data.items():
        for i in range(len(p)):
            want[(shard, part * idx.PART_STRIDE + i)] = (p[i].ravel().tolist(), int(labels[i]))
    assert set(got) == set(want) == set(lab)
    for key, (pixels, label) in want.items():
        assert got[key]["pixels"] == pixels and got[key]["error"] is None
        assert (got[key]["height"], got[key]["width"]) == (4, 3)
        assert lab[key] == label


def test_broken_files_give_error_rows(spark, files):
    _, _, _, broken, _ = files
    rows = idx.read_idx_images(spark, broken).collect()
    errors = {os.path.basename(r["file"]): r["error"] for r in rows if r["error"] is not None}
    assert "magic number 2049" in errors["bad-magic-images-idx3-ubyte.gz"]
    assert "cannot decompress" in errors["short-images-idx3-ubyte.gz"]
    assert "body holds 3 bytes" in errors["plain-images-idx3-ubyte"]
    good = [r for r in rows if r["error"] is None]
    assert [(r["shard"], r["pixels"]) for r in good] == [("unzipped", [4, 250])]


def test_ingest_keeps_clean_pairs_and_checks_counts(spark, files):
    root, imgs, labs, _, data = files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    samples = {(r["shard"], r["row_id"]): r for r in idx.ingest_idx(spark, imgs, labs, out).collect()}
    assert len(samples) == 10 - 2  # the labels 12 and -3 are outside 0..9
    assert samples[("train-00000", idx.PART_STRIDE + 1)]["label"] == 2
    assert samples[("t10k-00000", 0)]["split"] == "test"
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r["reason"] for r in quarantine} == {"label outside 0..9", "its label was rejected"}
    mixed = os.path.join(root, "mixed")  # the good pairs and one pair with unreadable images
    os.makedirs(mixed)
    for folder in (imgs, labs):
        for name in os.listdir(folder):
            with open(os.path.join(folder, name), "rb") as src:
                _write(mixed, name, src.read())
    _write(mixed, "train-00009-images-idx3-ubyte.gz", _image_file(np.zeros((1, 2, 2)), magic=7))
    _write(mixed, "train-00009-labels-idx1-ubyte.gz", _label_file(np.array([1])))
    again = idx.ingest_idx(spark, f"{mixed}/*images*", f"{mixed}/*labels*", f"{out}/mixed")
    assert {(r["shard"], r["row_id"]) for r in again.collect()} == set(samples)
    bad = {r["kind"]: r["error"] for r in spark.read.parquet(f"{out}/mixed/bad_files").collect()}
    assert bad == {"images": "magic number 7, expected 2051", "labels": "its partner cannot be read"}
    extra = os.path.join(root, "labels_extra")
    os.makedirs(extra)
    for name in os.listdir(labs):
        with open(os.path.join(labs, name), "rb") as src:
            _write(extra, name, src.read())
    _write(extra, "t10k-00000-part00000-labels-idx1-ubyte.gz", _label_file(np.array([1, 2])))
    os.makedirs(alone := os.path.join(root, "alone"))  # labels without images
    _write(alone, "train-00008-labels-idx1-ubyte.gz", _label_file(np.array([1])))
    rest = idx.ingest_idx(spark, imgs, f"{root}/{{labels_extra,alone}}/*", f"{out}/extra")
    assert {(r["shard"], r["row_id"]) for r in rest.collect()} == {k for k in samples if k[0] != "t10k-00000"}
    bad = {(r["kind"], r["pair"]): r["error"] for r in spark.read.parquet(f"{out}/extra/bad_files").collect()}
    unequal = "the pair holds 3 images and 2 labels"
    assert bad == {("images", "t10k-00000-part00000"): unequal, ("labels", "t10k-00000-part00000"): unequal,
                   ("labels", "train-00008"): "its partner is missing"}
