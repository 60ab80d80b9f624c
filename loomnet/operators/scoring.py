"""Forward pass of a network over a DataFrame, as an Arrow batch function.

Parameters are bounded by the model, so they travel once per executor as a broadcast
variable; samples never leave their partition. Scoring is a narrow map with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loomnet.operators.arrowcols import chunks, list_to_matrix, matrix_to_list
from loomnet.session import spread

CHUNK = 512


def _features(batch, col, width, scale):
    x = list_to_matrix(batch.column(col), width)
    return x / scale if scale != 1.0 else x


def _score_fn(bc, network, features, width, passthrough, scale, activations, schema):
    """Scores some hundred rows at a time, however many arrive together."""

    def run(batches):
        p = bc.value
        for batch in batches:
            for a, b in chunks(batch.num_rows, CHUNK):
                rows = batch.slice(a, b - a)
                x = _features(rows, features, width, scale)
                outs = network.forward(x, p, keep=True)[2] if activations else [network.forward(x, p)]
                arrays = [matrix_to_list(o.reshape(b - a, -1)) for o in outs]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in passthrough] + arrays, schema=schema)

    return run


def score(
    df: DataFrame, network, params: dict, features: str, width: int, passthrough: list[str],
    out: str = "probabilities", scale: float = 1.0, activations: bool = False,
) -> DataFrame:
    """Append the network output (or, with ``activations``, every layer's output) per row."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(params)
    fields = [df.schema[c] for c in passthrough]
    if activations:
        extra = [T.StructField(f"{out}_{i}", T.ArrayType(T.DoubleType())) for i in range(len(network.layers))]
    else:
        extra = [T.StructField(out, T.ArrayType(T.DoubleType()))]
    schema = T.StructType(fields + extra)

    run = _score_fn(bc, network, features, width, passthrough, scale, activations,
                    pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema]))
    return spread(df.select(*passthrough, features)).mapInArrow(run, schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)
