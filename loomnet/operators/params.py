"""Parameter tables: saved checkpoints, seeded initializers, and driver-side copies.

A parameter table has one row per (layer, name) with ``shape`` and row-major ``values``;
``name`` is w or b, or an Adam moment mw, vw, mb, vb. Checkpoints add ``model_id`` and
``epoch``. Parameters are bounded by the model, not by the data, so a copy may live on
the driver and be broadcast to tasks; ``load_params`` checks that bound.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.session import collect_bounded

MAX_PARAM_VALUES = 50_000_000
PARAM_SCHEMA = T.StructType([
    T.StructField("layer", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def latest_params(model_params: DataFrame, model_id: str) -> DataFrame:
    """Rows of one model at its largest epoch; repeated copies count once."""
    rows = model_params.filter(F.col("model_id") == model_id).dropDuplicates(["epoch", "layer", "name"])
    last = rows.groupBy().agg(F.max("epoch").alias("_last"))
    return rows.join(F.broadcast(last), F.col("epoch") == F.col("_last")).drop("_last")


def load_params(model_params: DataFrame, model_id: str, names=("w", "b")) -> dict[tuple[int, str], np.ndarray]:
    """Driver copy {(layer, name): array shaped as stored} of one checkpoint."""
    df = latest_params(model_params, model_id).filter(F.col("name").isin(list(names)))
    rows = collect_bounded(df.select("layer", "name", "shape", "values"), 10_000, f"parameters of {model_id}")
    total = sum(len(r["values"]) for r in rows)
    if total > MAX_PARAM_VALUES:
        raise ValueError(f"{model_id}: {total} parameter values exceed the broadcast bound")
    out = {}
    for r in rows:
        out[(int(r["layer"]), r["name"])] = np.asarray(r["values"], dtype=np.float64).reshape(list(r["shape"]))
    if not out:
        raise ValueError(f"no parameters for model {model_id}")
    return out


def params_frame(spark: SparkSession, params: dict[tuple[int, str], np.ndarray]) -> DataFrame:
    """A parameter table from a driver copy (bounded by the model)."""
    rows = [
        (int(layer), name, [int(s) for s in arr.shape], [float(v) for v in np.ravel(arr)])
        for (layer, name), arr in sorted(params.items())
    ]
    return spark.createDataFrame(rows, PARAM_SCHEMA)


def _unit_uniform(seed: int, layer, index, salt: int):
    """A uniform value in (0, 1) from a hash of (seed, layer, index, salt).

    The same on any cluster and partitioning, unlike ``rand(seed)``.
    """
    h = F.xxhash64(F.lit(int(seed)), layer, index, F.lit(int(salt)))
    bits = F.shiftright(h, 11)  # top 53 bits, signed
    return (F.pmod(bits, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def init_params(shapes: DataFrame, seed: int, method: str = "uniform") -> DataFrame:
    """Seeded starting parameters for the (layer, name, shape) rows of ``shapes``.

    ``uniform``: weights uniform in [0.001, 1.001). ``he``: weights
    (N(0, 1) + 0.001)·sqrt(2 / fan_in), normal draws by Box–Muller. Biases are 0. Values are
    generated inside each row by a JVM ``transform`` over the positions.
    """
    size = F.aggregate(F.col("shape"), F.lit(1).cast("long"), lambda acc, d: acc * d)
    idx = F.sequence(F.lit(0).cast("long"), size - 1)
    layer = F.col("layer")
    if method == "uniform":
        draw = lambda i: _unit_uniform(seed, layer, i, 0) + F.lit(0.001)
    elif method == "he":
        fan = F.when(F.size("shape") == 4, F.col("shape")[1] * F.col("shape")[2] * F.col("shape")[3]).otherwise(
            F.col("shape")[0]
        )
        scale = F.sqrt(F.lit(2.0) / fan.cast("double"))

        def draw(i):
            u1 = _unit_uniform(seed, layer, i, 1)
            u2 = _unit_uniform(seed, layer, i, 2)
            z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
            return (z + F.lit(0.001)) * scale
    else:
        raise ValueError(f"unknown initializer {method}")
    values = F.when(
        F.col("name") == "w", F.transform(F.when(F.size("shape") > 0, idx), draw)
    ).otherwise(F.transform(F.when(F.size("shape") > 0, idx), lambda i: F.lit(0.0)))
    return shapes.select("layer", "name", "shape", values.alias("values"))


def checkpoint_shapes(model_params: DataFrame, model_id: str) -> DataFrame:
    """(layer, name, shape) of the w and b rows of a checkpoint's last epoch."""
    return latest_params(model_params, model_id).filter(F.col("name").isin("w", "b")).select("layer", "name", "shape")
