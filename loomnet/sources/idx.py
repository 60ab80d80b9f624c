"""Gzipped IDX files of digit images and labels, decoded on executors.

An IDX file starts with a big-endian header: the magic number 2051 for images or 2049
for labels, the item count and, for images, the row and column counts. The body follows
with one unsigned byte per pixel, or one signed byte per label. ``binaryFile`` reads each
file as one row and an Arrow map decompresses and decodes it into one row per item, so
files are the unit of parallelism: a large shard should come as several part files.

File names give the shard and the part: ``<shard>[-part<k>]-images-idx3-ubyte[.gz]`` and
``<shard>[-part<k>]-labels-idx1-ubyte[.gz]``. An item's ``row_id`` is k·2³² plus its
position in the file, so images and labels pair up by (shard, row_id) and ids stay in
file order. Files with a bad header, a body of the wrong length or broken compression
give one row with an ``error`` and no item; ``ingest_files`` sets them aside. The files can
also come as a table of names and contents (``ingest_idx_table``).
"""

from __future__ import annotations

import gzip
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators.arrowcols import chunks, matrix_to_list
from loomnet.session import spread, work_dir
from loomnet.sources.tables import read_table

# Magic numbers of the two IDX file kinds: unsigned-byte images of rank 3, labels of rank 1.
IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049

NAME = re.compile(r"^(?P<shard>.+?)(?:-part(?P<part>\d+))?-(?:images-idx3|labels-idx1)-ubyte(?:\.gz)?$")
PAIR = r"regexp_replace(substring_index(file, '/', -1), '-(images-idx3|labels-idx1)-ubyte([.]gz)?$', '')"
PART_STRIDE = 1 << 32
ROWS_PER_BATCH = 4096

IMAGE_SCHEMA = ("file string, shard string, row_id long, height int, width int, pixels array<int>, "
                "error string")
LABEL_SCHEMA = "file string, shard string, row_id long, label int, error string"


def shard_and_part(path: str) -> tuple[str, int]:
    """(shard, part) from a file path; a name outside the pattern is its own shard."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    m = NAME.match(name)
    if not m:
        return name, 0
    return m.group("shard"), int(m.group("part") or 0)


def _error_batch(images: bool, path: str, shard: str, message: str) -> pa.RecordBatch:
    cols = {"file": pa.array([path]), "shard": pa.array([shard]), "row_id": pa.array([None], pa.int64())}
    if images:
        cols.update(height=pa.array([None], pa.int32()), width=pa.array([None], pa.int32()),
                    pixels=pa.array([None], pa.list_(pa.int32())))
    else:
        cols["label"] = pa.array([None], pa.int32())
    cols["error"] = pa.array([message])
    return pa.RecordBatch.from_pydict(cols)


def decode_file(images: bool, path: str, raw: bytes):
    """Record batches of one IDX file's items, or one error row."""
    shard, part = shard_and_part(path)
    try:
        data = gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw
    except (OSError, EOFError, zlib.error) as exc:
        yield _error_batch(images, path, shard, f"cannot decompress: {exc}")
        return
    header = 16 if images else 8
    if len(data) < header:
        yield _error_batch(images, path, shard, f"header needs {header} bytes, file holds {len(data)}")
        return
    magic, count = struct.unpack(">ii", data[:8])
    expected = IMAGE_MAGIC if images else LABEL_MAGIC
    if magic != expected:
        yield _error_batch(images, path, shard, f"magic number {magic}, expected {expected}")
        return
    height, width = struct.unpack(">ii", data[8:16]) if images else (1, 1)
    if count < 0 or height <= 0 or width <= 0:
        yield _error_batch(images, path, shard, f"bad sizes: count {count}, rows {height}, columns {width}")
        return
    size = height * width
    body = memoryview(data)[header:]
    if len(body) != count * size:
        yield _error_batch(images, path, shard, f"body holds {len(body)} bytes, header promises {count * size}")
        return
    for a, b in chunks(count, ROWS_PER_BATCH):
        n = b - a
        ids = pa.array(np.arange(a, b, dtype=np.int64) + part * PART_STRIDE)
        cols = {"file": pa.array([path] * n), "shard": pa.array([shard] * n), "row_id": ids}
        if images:
            pix = np.frombuffer(body, np.uint8, count=n * size, offset=a * size).reshape(n, size)
            cols.update(height=pa.array(np.full(n, height, np.int32)), width=pa.array(np.full(n, width, np.int32)),
                        pixels=matrix_to_list(pix.astype(np.int32), pa.int32()))
        else:
            cols["label"] = pa.array(np.frombuffer(body, np.int8, count=n, offset=a).astype(np.int32))
        cols["error"] = pa.nulls(n, pa.string())
        yield pa.RecordBatch.from_pydict(cols)


def _decoder(images: bool):
    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                yield from decode_file(images, path, contents[i].as_py())

    return run


def _read(spark: SparkSession, path: str, images: bool) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_decoder(images), IMAGE_SCHEMA if images else LABEL_SCHEMA)


def read_idx_images(spark: SparkSession, path: str) -> DataFrame:
    """Every image of the IDX image files at ``path`` (a file, folder or glob), plus one
    error row per unreadable file."""
    return _read(spark, path, True)


def read_idx_labels(spark: SparkSession, path: str) -> DataFrame:
    """Every label (a signed byte) of the IDX label files at ``path``, plus error rows."""
    return _read(spark, path, False)


def ingest_idx(spark: SparkSession, images_path: str, labels_path: str, output_dir: str) -> DataFrame:
    """Decode image and label files into the clean labelled sample table; see ``ingest_files``."""
    read = spark.read.format("binaryFile")
    images, labels = (
        read.load(path).select(F.lit(kind).alias("kind"), "path", "content") for kind, path in (("images", images_path), ("labels", labels_path)))
    return ingest_files(spark, images.unionByName(labels), output_dir)


def ingest_idx_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode the files in the table ``idx_files`` (file_name, content), whose names tell images
    from labels, into the clean labelled sample table; see ``ingest_files``."""
    name = F.col("file_name")
    kind = F.when(name.contains("-images-idx3-ubyte"), "images").when(name.contains("-labels-idx1-ubyte"), "labels").otherwise("unknown")
    files = read_table(spark, data_dir, "idx_files").select(kind.alias("kind"), name.alias("path"), "content")
    return ingest_files(spark, files, output_dir or work_dir(spark, "digit_idx"))


def ingest_files(spark: SparkSession, files: DataFrame, output_dir: str) -> DataFrame:
    """Decode files (kind, path, content) into the clean labelled sample table.

    Files are decoded once. An image file and a label file pair up by name, and their items by
    position, so neither can be used alone: unreadable files go to ``bad_files`` together with
    their partner, and so do files without a partner and pairs that hold different numbers of
    images and labels, each with a reason. The rest follows the table ingestion: ragged images,
    labels outside 0..9 and unpaired rows are quarantined, and the samples are written and read
    back.
    """
    from loomnet.plans.digits import write_samples

    decoded = {}
    for kind in ("images", "labels"):
        raw = spread(files.filter(F.col("kind") == kind).select("path", "content"))
        items = raw.mapInArrow(_decoder(kind == "images"), IMAGE_SCHEMA if kind == "images" else LABEL_SCHEMA)
        items.withColumn("pair", F.expr(PAIR)).write.mode("overwrite").parquet(f"{output_dir}/decoded/{kind}")
        decoded[kind] = spark.read.parquet(f"{output_dir}/decoded/{kind}")
    found = decoded["images"].select("file", "row_id", "error").unionByName(decoded["labels"].select("file", "row_id", "error")).groupBy("file").agg(
        F.count("row_id").alias("items"), F.max("error").alias("error"))
    listed = files.select("kind", F.col("path").alias("file")).withColumn("pair", F.expr(PAIR)).join(found, "file", "left").withColumn(
        "error", F.when(F.col("kind") == "unknown", "its name tells neither images nor labels").otherwise(F.col("error")))

    def items_of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.coalesce("items", F.lit(0))))  # null without such a file

    pairs = listed.groupBy("pair").agg(items_of("images").alias("images"), items_of("labels").alias("labels"), F.count("error").alias("broken"))
    reason = F.when(F.col("images").isNull() | F.col("labels").isNull(), "its partner is missing").when(
        F.col("broken") > 0, "its partner cannot be read").when(
        F.col("images") != F.col("labels"), F.format_string("the pair holds %d images and %d labels", "images", "labels"))
    listed.join(pairs, "pair").select("kind", "file", "pair", F.coalesce("error", reason).alias("error")).filter(
        "error is not null").write.mode("overwrite").parquet(f"{output_dir}/bad_files")
    bad = spark.read.parquet(f"{output_dir}/bad_files").select("pair").distinct()
    images, labels = (rows.join(bad, "pair", "left_anti").drop("file", "pair", "error") for rows in decoded.values())
    return write_samples(spark, images, labels, output_dir)
