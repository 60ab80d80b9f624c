"""Jobs on decoded digit images (digit_images) and their labels (digit_labels).

Images are (shard, row_id, height, width, pixels ARRAY<INT>); a row is well formed when
it holds exactly height·width pixels. Shards named ``train-…`` are training data and
``t10k-…`` test data. Repeated rows (a re-ingested file) count once everywhere.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.functions import vectors as V
from loomnet.operators import layers as LY
from loomnet.operators import positions
from loomnet.operators.arrowcols import chunks, list_to_matrix, matrix_to_list
from loomnet.operators.params import load_params, params_frame
from loomnet.session import work_dir
from loomnet.sources.tables import read_table

SIDE = 28
PIXELS = SIDE * SIDE
CHUNK = 512
#: Feature maps take six times the memory of their image, so fewer images are computed and returned at a time.
MAP_CHUNK = 64
IMAGES_PER_PARTITION = 32_768

KEY_SCHEMA = [T.StructField("shard", T.StringType()), T.StructField("row_id", T.LongType())]


def split_of(shard) -> F.Column:
    s = F.col(shard) if isinstance(shard, str) else shard
    return F.when(s.startswith("train-"), "train").when(s.startswith("t10k-"), "test")


def one_of_each(images: DataFrame) -> DataFrame:
    """Images without repeated rows, some ten thousand to a partition.

    Dropping copies sorts whole rows. Image files are far smaller than their pixels in memory, so
    rows are first dealt out by key, over partitions that follow the number of images and not of bytes.
    """
    least = int(images.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, math.ceil(images.count() / IMAGES_PER_PARTITION))
    return images.repartition(parts, "shard", "row_id").dropDuplicates(["shard", "row_id"])


def distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_of_each(read_table(spark, data_dir, "digit_images"))


def once_per_image(per_image: DataFrame) -> DataFrame:
    """Keep one row per (shard, row_id) of results computed on every image row.

    Repeated image rows are exact copies, so their results are equal too. Computing first
    and dropping copies afterwards shuffles the small result rows instead of the pixels,
    and the image table is scanned once without a shuffle of its own.
    """
    return per_image.dropDuplicates(["shard", "row_id"])


def well_formed(df: DataFrame) -> DataFrame:
    return df.filter(F.size("pixels") == F.col("height") * F.col("width"))


def labelled_samples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid images joined to valid labels: the clean sample table (not yet written)."""
    imgs = well_formed(one_of_each(images))
    labs = labels.dropDuplicates(["shard", "row_id"]).filter(F.col("label").between(0, 9))
    joined = imgs.join(labs.select("shard", "row_id", "label"), ["shard", "row_id"], "inner")
    return joined.select(
        "shard", "row_id", split_of("shard").alias("split"), "height", "width", "pixels", "label"
    )


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_samples(read_table(spark, data_dir, "digit_images"), read_table(spark, data_dir, "digit_labels"))


def rejected_records(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Quarantine rows: (kind, shard, row_id, reason) for every rejected image or label.

    Only keys and a well-formed flag of each image are needed, so they are taken before
    repeated rows are dropped and no pixels are shuffled.
    """
    ok = (F.size("pixels") == F.col("height") * F.col("width")).alias("_ok")
    imgs = images.select("shard", "row_id", ok).dropDuplicates(["shard", "row_id"])
    labs = labels.dropDuplicates(["shard", "row_id"])
    ragged = imgs.filter(~F.col("_ok")).select(
        F.lit("image").alias("kind"), "shard", "row_id", F.lit("pixel count differs from height*width").alias("reason")
    )
    bad_label = labs.filter(~F.col("label").between(0, 9)).select(
        F.lit("label").alias("kind"), "shard", "row_id", F.lit("label outside 0..9").alias("reason")
    )
    no_label = imgs.join(labs, ["shard", "row_id"], "left_anti").select(
        F.lit("image").alias("kind"), "shard", "row_id", F.lit("image without a label").alias("reason")
    )
    no_image = labs.join(imgs, ["shard", "row_id"], "left_anti").select(
        F.lit("label").alias("kind"), "shard", "row_id", F.lit("label without an image").alias("reason")
    )
    good_imgs = imgs.filter(F.col("_ok")).select("shard", "row_id")
    good_labs = labs.filter(F.col("label").between(0, 9)).select("shard", "row_id")
    lost_image = good_imgs.join(good_labs, ["shard", "row_id"], "left_anti").join(
        labs.select("shard", "row_id"), ["shard", "row_id"], "left_semi"
    ).select(F.lit("image").alias("kind"), "shard", "row_id", F.lit("its label was rejected").alias("reason"))
    lost_label = good_labs.join(good_imgs, ["shard", "row_id"], "left_anti").join(
        imgs.select("shard", "row_id"), ["shard", "row_id"], "left_semi"
    ).select(F.lit("label").alias("kind"), "shard", "row_id", F.lit("its image was rejected").alias("reason"))
    return ragged.unionByName(bad_label).unionByName(no_label).unionByName(no_image).unionByName(
        lost_image).unionByName(lost_label)


def ingest_digit_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean labelled sample table and the quarantine as Parquet, then read it back.

    Writes overwrite their folder, so a rerun after a stop leaves exactly one copy. After
    rejection every shard must hold as many images as labels; the job fails otherwise.
    """
    out = output_dir or work_dir(spark, "digit_samples")
    images = read_table(spark, data_dir, "digit_images")
    labels = read_table(spark, data_dir, "digit_labels")
    return write_samples(spark, images, labels, out)


def write_samples(spark: SparkSession, images: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """Write the clean labelled samples of (images, labels) and their quarantine under
    ``out``, check every shard pairs up, and return the samples read back."""
    clean = labelled_samples(images, labels)
    clean.write.mode("overwrite").parquet(f"{out}/samples")
    rejected_records(images, labels).write.mode("overwrite").parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/samples")
    per_shard = written.groupBy("shard").agg(
        F.count(F.lit(1)).alias("images"), F.count("label").alias("labels"),
        F.countDistinct("row_id").alias("ids"),
    )
    mismatched = per_shard.filter((F.col("images") != F.col("labels")) | (F.col("images") != F.col("ids"))).count()
    if mismatched:
        raise RuntimeError(f"{mismatched} shards have unmatched images and labels after rejection")
    return written


def threshold_pixels(spark: SparkSession, data_dir: str, threshold: int = 128, fn=None) -> DataFrame:
    """A user cell function on every pixel (by default 1 at or above the threshold, else 0)."""
    cell = fn or (lambda p: F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)))
    return distinct_images(spark, data_dir).select("shard", "row_id", V.map_elements("pixels", cell).alias("binary"))


def image_ink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and maximum of each image's pixels."""
    ink = F.aggregate("pixels", F.lit(0).cast("long"), lambda s, p: s + p.cast("long"))
    return once_per_image(read_table(spark, data_dir, "digit_images").select(
        "shard", "row_id", ink.alias("ink"), F.array_max("pixels").alias("peak")
    ))


def pixel_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all pixels, number of pixel values and number of distinct images."""
    ink = F.aggregate("pixels", F.lit(0).cast("long"), lambda s, p: s + p.cast("long"))
    per_image = once_per_image(read_table(spark, data_dir, "digit_images").select(
        "shard", "row_id", ink.alias("ink"), F.size("pixels").cast("long").alias("n")
    ))
    return per_image.agg(
        F.sum("ink").alias("total"), F.sum("n").alias("cells"), F.count(F.lit(1)).alias("images"),
    )


def shard_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: distinct images, pixel-length range, ragged rows and declared size."""
    per_image = once_per_image(read_table(spark, data_dir, "digit_images").select(
        "shard", "row_id", "height", "width", F.size("pixels").alias("n")
    ))
    n = F.col("n")
    return per_image.groupBy("shard").agg(
        F.count(F.lit(1)).alias("images"), F.min(n).alias("min_len"), F.max(n).alias("max_len"),
        F.sum(F.when(n != F.col("height") * F.col("width"), 1).otherwise(0)).cast("long").alias("ragged"),
        F.max("height").alias("height"), F.max("width").alias("width"),
    )


def image_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells (k, k) of each well-formed image."""
    d = F.least("height", "width")
    diag = F.when(
        d > 0, F.transform(F.sequence(F.lit(0), d - 1), lambda k: F.col("pixels")[k * F.col("width") + k])
    ).otherwise(F.array().cast("array<int>"))
    images = well_formed(read_table(spark, data_dir, "digit_images"))
    return once_per_image(images.select("shard", "row_id", diag.alias("diagonal")))


def reshape_images(
    spark: SparkSession, data_dir: str, shape: tuple[int, int, int] = (1, SIDE, SIDE), quarantine_dir: str | None = None
) -> DataFrame:
    """Regroup each flat pixel row into a C × H × W nested array; wrong sizes are quarantined."""
    c, h, w = shape
    imgs = distinct_images(spark, data_dir)
    fits = F.size("pixels") == F.lit(c * h * w)
    qdir = quarantine_dir or work_dir(spark, "reshape_quarantine")
    imgs.filter(~fits).select(
        "shard", "row_id", F.lit(f"pixel count is not {c * h * w}").alias("reason")
    ).write.mode("overwrite").parquet(qdir)
    nested = F.transform(
        F.sequence(F.lit(0), F.lit(c - 1)),
        lambda ci: F.transform(
            F.sequence(F.lit(0), F.lit(h - 1)),
            lambda hi: F.slice("pixels", (ci * F.lit(h) + hi) * F.lit(w) + 1, F.lit(w)),
        ),
    )
    return imgs.filter(fits).select("shard", "row_id", nested.alias("image"))


def _pixel_sums(batches):
    """Per task: integer pixel totals and row counts by (split, image size, copy count)."""
    acc: dict = {}
    for batch in batches:
        keys = list(zip(batch.column("split").to_pylist(), batch.column("n").to_pylist(),
                        batch.column("copies").to_pylist()))
        arr = batch.column("pixels")
        offsets = arr.offsets.to_numpy()
        values = arr.values.to_numpy(zero_copy_only=False)
        groups: dict = {}
        for i, key in enumerate(keys):
            groups.setdefault(key, []).append(i)
        for key, rows in groups.items():
            mat = np.stack([values[offsets[i]:offsets[i + 1]] for i in rows]).astype(np.int64)
            tot, cnt = acc.get(key, (np.zeros(key[1], dtype=np.int64), 0))
            acc[key] = (tot + mat.sum(axis=0), cnt + len(rows))
    for (split, n, copies), (tot, cnt) in acc.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([split] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, copies, np.int64)),
             pa.array(tot), pa.array(np.full(n, cnt, np.int64))],
            names=["split", "pos", "copies", "total", "images"],
        )


MAX_BROADCAST_REPEATS = 5_000_000


def pixel_column_sums(spark: SparkSession, data_dir: str, max_broadcast_repeats: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Per split and pixel position, the total over distinct well-formed images.

    Repeated image rows are exact copies. Only their keys are shuffled, to count the copies
    of each image; when the repeated keys fit the broadcast bound they are broadcast and
    every row carries its copy count c. Each task sums its rows with NumPy by (split, c)
    and emits one partial row per position; after the global sum, the totals for c are
    divided by c, exactly, since they add c identical images. With more repeated keys than
    the bound, rows are de-duplicated by a shuffle first. Either way the final shuffle moves
    tasks × positions rows, not images × positions.
    """
    rows = well_formed(read_table(spark, data_dir, "digit_images")).select(
        "shard", "row_id", split_of("shard").alias("split"), F.size("pixels").alias("n"), "pixels"
    ).filter(F.col("split").isNotNull())
    repeated = rows.groupBy("shard", "row_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    if repeated.count() <= max_broadcast_repeats:
        counted = rows.join(F.broadcast(repeated), ["shard", "row_id"], "left").withColumn(
            "copies", F.coalesce(F.col("copies"), F.lit(1)).cast("long"))
    else:
        counted = rows.dropDuplicates(["shard", "row_id"]).withColumn("copies", F.lit(1).cast("long"))
    schema = "split string, pos int, copies long, total long, images long"
    partial = counted.select("split", "n", "copies", "pixels").mapInArrow(_pixel_sums, schema)
    by_copies = partial.groupBy("split", "pos", "copies").agg(
        F.sum("total").alias("total"), F.sum("images").alias("images"))
    exact = by_copies.select(
        "split", "pos", F.expr("total div copies").alias("total"), F.expr("images div copies").alias("images"))
    return exact.groupBy("split", "pos").agg(F.sum("total").alias("total"), F.sum("images").alias("images"))


def _square_images(df: DataFrame) -> DataFrame:
    """Well-formed images of as many pixels as the networks take, whatever sides they declare."""
    return well_formed(df).filter(F.size("pixels") == PIXELS)


def _conv_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct images of exactly 784 pixels, which the convolution reads as 28 × 28."""
    return distinct_images(spark, data_dir).filter(F.size("pixels") == PIXELS)


def _by_size(batch: pa.RecordBatch):
    """(height, width, rows) for each image size in a batch."""
    height, width = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("height", "width"))
    for h, w in np.unique(np.stack([height, width]), axis=1).T.tolist():
        yield h, w, batch.filter(pa.array((height == h) & (width == w)))


def _pool_fn(k: int, s: int, padding: bool, gradient: bool):
    pool = LY.MaxPool(k, s, padding)

    def run(batches):
        for h, w, rows in (part for batch in batches if batch.num_rows for part in _by_size(batch)):
            n = rows.num_rows
            _, oh, ow = pool.out_shape((1, h, w))
            fits = oh > 0 and ow > 0  # an image smaller than a window has no windows
            x = list_to_matrix(rows.column("pixels"), h * w).reshape(n, 1, h, w)
            if gradient:
                out = pool.route(x, np.ones((n, 1, oh, ow))) if fits else np.zeros(x.shape)
                extra, names = [], ["shard", "row_id", "grad"]
            else:
                out = pool.forward(x)[0] if fits else np.zeros((n, 0))
                extra, names = [pa.array(np.full(n, oh if fits else 0, np.int32))], ["shard", "row_id", "side", "pooled"]
            cells = matrix_to_list(out.reshape(n, -1).astype(np.int32), pa.int32()) if out.size else pa.array([[]] * n, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column("shard"), rows.column("row_id"), *extra, cells], names=names)

    return run


def maxpool_forward(spark: SparkSession, data_dir: str, k: int = 4, s: int = 2, padding: bool = False) -> DataFrame:
    """Window maxima of every well-formed image of any size, once per image."""
    imgs = well_formed(read_table(spark, data_dir, "digit_images")).select("shard", "row_id", "height", "width", "pixels")
    pooled = imgs.mapInArrow(_pool_fn(k, s, padding, False), "shard string, row_id long, side int, pooled array<int>")
    return once_per_image(pooled)


def maxpool_gradient(spark: SparkSession, data_dir: str, k: int = 4, s: int = 2, padding: bool = False) -> DataFrame:
    """An incoming gradient of one per pooled cell routed to each window's first maximum."""
    imgs = well_formed(distinct_images(spark, data_dir)).select("shard", "row_id", "height", "width", "pixels")
    return imgs.mapInArrow(_pool_fn(k, s, padding, True), "shard string, row_id long, grad array<int>")


def _params(spark: SparkSession, data_dir: str, model_id: str) -> dict:
    return load_params(read_table(spark, data_dir, "model_params"), model_id)


def dense_digit_network() -> LY.Network:
    """784 → 50 ReLU → 10 softmax, cross-entropy."""
    return LY.Network([LY.Dense(50, "relu"), LY.Dense(10, "softmax")], loss="ce", input_shape=(PIXELS,))


def conv_digit_network() -> LY.Network:
    """8 filters 5 × 5 ReLU → max pool 4 × 4 stride 2 → flatten → 64 ReLU → 10 softmax."""
    return LY.Network(
        [LY.Conv2D(8, (5, 5), 1, "relu"), LY.MaxPool(4, 2, False), LY.Flatten(), LY.Dense(64, "relu"),
         LY.Dense(10, "softmax")],
        loss="ce", input_shape=(1, SIDE, SIDE),
    )


def _scored(df: DataFrame, network, params, passthrough) -> DataFrame:
    from loomnet.operators.scoring import score

    return score(df, network, params, "pixels", PIXELS, passthrough, scale=255.0)


def score_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, predicted class and confidence for every well-formed image."""
    from loomnet.functions.losses import first_argmax

    scored = _scored_images(spark, data_dir, "digit_dense")
    return scored.select(
        "shard", "row_id", first_argmax("probabilities").alias("predicted"),
        F.array_max("probabilities").alias("confidence"), "probabilities",
    )


def _scored_images(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """(shard, row_id, probabilities) of every well-formed 28 × 28 image, once per image."""
    net = dense_digit_network() if model_id == "digit_dense" else conv_digit_network()
    imgs = _square_images(read_table(spark, data_dir, "digit_images")).select("shard", "row_id", "pixels")
    return once_per_image(_scored(imgs, net, _params(spark, data_dir, model_id), ["shard", "row_id"]))


def _scored_samples(spark: SparkSession, data_dir: str, model_id: str = "digit_dense") -> DataFrame:
    from loomnet.functions.losses import first_argmax, safe_ln

    labels = read_table(spark, data_dir, "digit_labels").dropDuplicates(["shard", "row_id"]).filter(
        F.col("label").between(0, 9)).select("shard", "row_id", "label")
    scored = _scored_images(spark, data_dir, model_id).join(labels, ["shard", "row_id"])
    return scored.select(
        split_of("shard").alias("split"), "label", first_argmax("probabilities").alias("predicted"),
        safe_ln(F.col("probabilities")[F.col("label")]).alias("ln_p"),
    )


def digit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: samples and the share whose predicted class equals the label."""
    s = _scored_samples(spark, data_dir)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
    )


def digit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: samples and rows whose one-hot prediction equals the one-hot label."""
    s = _scored_samples(spark, data_dir)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("predicted") == F.col("label")).alias("matches")
    )


def digit_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: cross-entropy −Σ y·ln p / (rows·10), divided by the class count as well."""
    s = _scored_samples(spark, data_dir)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), (-F.sum("ln_p") / (F.count(F.lit(1)) * F.lit(10.0))).alias("loss")
    )


def conv_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: loss (divisor rows·10) and accuracy of the saved convolutional model."""
    s = _scored_samples(spark, data_dir, "digit_conv")
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"),
        (-F.sum("ln_p") / (F.count(F.lit(1)) * F.lit(10.0))).alias("loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )


def image_weight_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled image matrix times the saved first dense weight matrix (784 × 50), no bias."""
    w = _params(spark, data_dir, "digit_dense")[(0, "w")]
    net = LY.Network([LY.Dense(w.shape[1], "linear")], input_shape=(PIXELS,))
    params = {(0, "w"): w, (0, "b"): np.zeros(w.shape[1])}
    imgs = _square_images(distinct_images(spark, data_dir)).select("shard", "row_id", "pixels")
    return _scored(imgs, net, params, ["shard", "row_id"]).withColumnRenamed("probabilities", "z")


def _conv_fn(params_bc, mode: str):
    conv = LY.Conv2D(8, (5, 5), 1, "relu")

    def run(batches):
        p = params_bc.value
        lp = {"w": p[(0, "w")], "b": p[(0, "b")]}
        for batch in batches:
            for a, b in chunks(batch.num_rows, MAP_CHUNK):
                rows = batch.slice(a, b - a)
                x = list_to_matrix(rows.column("pixels"), PIXELS).reshape(-1, 1, SIDE, SIDE) / 255.0
                out, cache = conv.forward(x, lp)
                if mode != "forward":
                    _, out = conv.backward(cache, (cache[1] >= 0).astype(np.float64), lp, need_dx=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("shard"), rows.column("row_id"), matrix_to_list(out.reshape(b - a, -1))],
                    names=["shard", "row_id", "maps" if mode == "forward" else "grad"],
                )

    return run


def conv2d_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """ReLU feature maps (8 × 24 × 24) of the saved convolution layer for every image."""
    bc = spark.sparkContext.broadcast(_params(spark, data_dir, "digit_conv"))
    imgs = _conv_images(spark, data_dir).select("shard", "row_id", "pixels")
    return imgs.mapInArrow(_conv_fn(bc, "forward"), "shard string, row_id long, maps array<double>")


def conv2d_input_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of each image's summed ReLU maps with respect to its pixels."""
    bc = spark.sparkContext.broadcast(_params(spark, data_dir, "digit_conv"))
    imgs = _conv_images(spark, data_dir).select("shard", "row_id", "pixels")
    return imgs.mapInArrow(_conv_fn(bc, "input_grad"), "shard string, row_id long, grad array<double>")


def conv2d_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over images of ∂Σ relu(z)/∂w and ∂/∂b for the saved convolution layer."""
    from loomnet.operators.gradients import gradient_rows, mean_gradients

    params = _params(spark, data_dir, "digit_conv")
    bc = spark.sparkContext.broadcast(params)
    conv = LY.Conv2D(8, (5, 5), 1, "relu")

    def grads(batch):
        p = bc.value
        lp = {"w": p[(0, "w")], "b": p[(0, "b")]}
        n = batch.num_rows
        x = list_to_matrix(batch.column("pixels"), PIXELS).reshape(n, 1, SIDE, SIDE) / 255.0
        out = {(0, "w"): np.zeros(lp["w"].shape), (0, "b"): np.zeros(lp["b"].shape), (-1, "_n"): np.array([n])}
        for a, b in chunks(n, CHUNK):
            _, cache = conv.forward(x[a:b], lp)
            g, _ = conv.backward(cache, (cache[1] >= 0).astype(np.float64), lp, need_dx=False)
            out[(0, "w")] += g["w"]
            out[(0, "b")] += g["b"]
        return out

    imgs = _conv_images(spark, data_dir).select("pixels")
    shapes = {(0, "w"): params[(0, "w")].shape, (0, "b"): params[(0, "b")].shape}
    return mean_gradients(gradient_rows(imgs, grads), shapes).select("name", "shape", "values")


def conv_pool_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradients of the saved filters behind 2 × 2 pooling, by the rules that older results were made with.

    Each pooled cell sends a one to its window's first maximum, of windows that share it the last
    one counts, and neither the activation's derivative nor the number of images plays a part.
    """
    from loomnet.operators.gradients import gradient_rows, sum_tensors

    params = _params(spark, data_dir, "digit_conv")
    bc = spark.sparkContext.broadcast({name: params[(0, name)] for name in "wb"})
    conv, pool = LY.Conv2D(8, (5, 5), 1, "relu"), LY.MaxPool(2, 1)

    def grads(batch):
        total = {(0, name): np.zeros(v.shape) for name, v in bc.value.items()}
        x = list_to_matrix(batch.column("pixels"), PIXELS).reshape(-1, 1, SIDE, SIDE) / 255.0
        for a, b in chunks(len(x), CHUNK):
            maps, cache = conv.forward(x[a:b], bc.value)
            for name, g in conv.backward(cache, pool.route(maps, 1.0, last_wins=True), bc.value, need_dx=False)[0].items():
                total[0, name] += g
        return total

    sums = sum_tensors(gradient_rows(_conv_images(spark, data_dir).select("pixels"), grads))
    found = {k: sums.get(k, np.zeros(params[k].size)).reshape(params[k].shape) for k in ((0, "w"), (0, "b"))}
    return params_frame(spark, found).select("name", "shape", "values")


def dense_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch mean gradients of the saved dense model's cross-entropy on the train rows."""
    from loomnet.operators.gradients import gradient_rows, mean_gradients

    params = _params(spark, data_dir, "digit_dense")
    bc = spark.sparkContext.broadcast(params)
    net = dense_digit_network()

    def grads(batch):
        p = bc.value
        n = batch.num_rows
        x = list_to_matrix(batch.column("pixels"), PIXELS) / 255.0
        y = np.eye(10)[np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=np.int64)]
        out = {k: np.zeros(v.shape) for k, v in p.items()}
        out[(-1, "_n")] = np.array([n])
        for a, b in chunks(n, CHUNK):
            g, _ = net.gradients(x[a:b], y[a:b], p)
            for k, v in g.items():
                out[k] += v
        return out

    rows = _square_images(samples(spark, data_dir)).filter(F.col("split") == "train").select("pixels", "label")
    shapes = {k: v.shape for k, v in params.items()}
    return mean_gradients(gradient_rows(rows, grads), shapes)


def prepare_digit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels scaled to [0, 1] and labels one-hot over the ten classes."""
    s = samples(spark, data_dir)
    target = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.when(i == F.col("label"), 1.0).otherwise(0.0))
    return s.select(
        "shard", "row_id", "split", F.transform("pixels", lambda p: p / F.lit(255.0)).alias("features"),
        target.alias("target"),
    )


def _train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, row_id and label of the clean training samples; no pixels leave the scan."""
    images = well_formed(read_table(spark, data_dir, "digit_images")).select("shard", "row_id").distinct()
    labels = read_table(spark, data_dir, "digit_labels").dropDuplicates(["shard", "row_id"]).filter(F.col("label").between(0, 9))
    return images.join(labels, ["shard", "row_id"]).filter(split_of("shard") == "train").select("shard", "row_id", "label")


def assign_batches(spark: SparkSession, data_dir: str, size: int = 128) -> DataFrame:
    """Consecutive batches of ``size`` training samples in row_id order."""
    rows = _train_samples(spark, data_dir).select("shard", "row_id")
    return positions.assign_batches(rows, "row_id", size).select("shard", "row_id", "batch_id")


def shuffle_batch_order(spark: SparkSession, data_dir: str, epochs: int = 15, seed: int = 7, size: int = 128) -> DataFrame:
    """Per epoch, a seeded order of the batches: step = rank of hash(seed, epoch, batch)."""
    batches = assign_batches(spark, data_dir, size).select("batch_id").distinct()
    grid = batches.select("batch_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = grid.withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col("batch_id")))
    ranked = positions.dense_positions(keyed, "_h", ["epoch"], pos_col="step", tiebreak=("batch_id",))
    return ranked.select("epoch", "batch_id", "step")


def take_samples(spark: SparkSession, data_dir: str, n: int = 60000) -> DataFrame:
    """The first ``n`` training samples in row_id order."""
    rows = _train_samples(spark, data_dir).select("shard", "row_id", "label")
    return positions.take_first(rows, "row_id", n)


def clip_norm_kernels(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """Each (filter, channel) 5 × 5 kernel of the saved convolution weights, rescaled to
    norm ≤ limit. One row holds the filter bank; a JVM ``transform`` slices its kernels."""
    from loomnet.operators.params import latest_params

    w = latest_params(read_table(spark, data_dir, "model_params"), "digit_conv").filter(
        (F.col("layer") == 0) & (F.col("name") == "w")
    )
    ksize = F.col("shape")[2] * F.col("shape")[3]
    nk = F.col("shape")[0] * F.col("shape")[1]

    def kernel(k):
        vals = F.slice("values", k * ksize + 1, ksize)
        norm = F.sqrt(F.aggregate(vals, F.lit(0.0), lambda s, v: s + v * v))
        factor = F.when(norm > F.lit(float(limit)), F.lit(float(limit)) / norm).otherwise(F.lit(1.0))
        return F.struct(
            (k / F.col("shape")[1]).cast("int").alias("filter"), (k % F.col("shape")[1]).cast("int").alias("channel"),
            F.transform(vals, lambda v: v * factor).alias("values"),
        )

    return w.select(F.inline(F.transform(F.sequence(F.lit(0), nk - 1), kernel)))


def init_uniform_params(spark: SparkSession, data_dir: str, model_id: str = "churn_dense", seed: int = 42) -> DataFrame:
    """Seeded uniform starting weights in [0.001, 1.001) and zero biases, shaped as a checkpoint."""
    from loomnet.operators.params import checkpoint_shapes, init_params

    return init_params(checkpoint_shapes(read_table(spark, data_dir, "model_params"), model_id), seed, "uniform")


def init_he_params(spark: SparkSession, data_dir: str, model_id: str = "digit_conv", seed: int = 42) -> DataFrame:
    """Seeded He-normal starting weights and zero biases, shaped as a checkpoint."""
    from loomnet.operators.params import checkpoint_shapes, init_params

    return init_params(checkpoint_shapes(read_table(spark, data_dir, "model_params"), model_id), seed, "he")


_DISTINCT_IMAGES = "(SELECT DISTINCT * FROM digit_images)"
_SAMPLES = f"""(
  SELECT i.shard, i.row_id, CASE WHEN i.shard LIKE 'train-%' THEN 'train' WHEN i.shard LIKE 't10k-%' THEN 'test' END AS split,
         i.height, i.width, i.pixels, l.label
  FROM {_DISTINCT_IMAGES} i JOIN (SELECT DISTINCT * FROM digit_labels) l USING (shard, row_id)
  WHERE len(i.pixels) = i.height * i.width AND l.label BETWEEN 0 AND 9
)"""

IMAGE_INK_SQL = f"""
SELECT shard, row_id, list_sum(list_transform(pixels, lambda p: p::BIGINT))::BIGINT AS ink, list_max(pixels) AS peak
FROM {_DISTINCT_IMAGES}
"""
PIXEL_TOTAL_SQL = f"""
SELECT sum(list_sum(list_transform(pixels, lambda p: p::BIGINT)))::BIGINT AS total, sum(len(pixels))::BIGINT AS cells,
       count(*) AS images FROM {_DISTINCT_IMAGES}
"""
SHARD_SHAPES_SQL = f"""
SELECT shard, count(*) AS images, min(len(pixels))::INTEGER AS min_len, max(len(pixels))::INTEGER AS max_len,
       count(*) FILTER (WHERE len(pixels) <> height * width) AS ragged, max(height) AS height, max(width) AS width
FROM {_DISTINCT_IMAGES} GROUP BY shard
"""
PIXEL_COLUMN_SUMS_SQL = f"""
SELECT CASE WHEN shard LIKE 'train-%' THEN 'train' ELSE 'test' END AS split, (t.i)::INTEGER AS pos,
       sum(pixels[t.i + 1])::BIGINT AS total, count(*) AS images
FROM {_DISTINCT_IMAGES}, range(784) t(i)
WHERE len(pixels) = height * width AND (shard LIKE 'train-%' OR shard LIKE 't10k-%')
GROUP BY ALL
"""
THRESHOLD_PIXELS_SQL = f"""
SELECT shard, row_id, list_transform(pixels, lambda p: CASE WHEN p >= 128 THEN 1 ELSE 0 END) AS binary
FROM {_DISTINCT_IMAGES}
"""
IMAGE_DIAGONAL_SQL = f"""
SELECT shard, row_id, list_transform(range(least(height, width)), lambda k: pixels[k * width + k + 1]) AS diagonal
FROM {_DISTINCT_IMAGES} WHERE len(pixels) = height * width
"""
ASSIGN_BATCHES_SQL = f"""
SELECT shard, row_id, (row_number() OVER (ORDER BY row_id) - 1) // 128 AS batch_id FROM {_SAMPLES} WHERE split = 'train'
"""
TAKE_SAMPLES_SQL = f"""
SELECT shard, row_id, label FROM {_SAMPLES} WHERE split = 'train' ORDER BY row_id LIMIT 60000
"""
DIGIT_INGEST_SQL = f"SELECT * FROM {_SAMPLES}"
