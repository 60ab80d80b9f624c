"""Matrix operators over row tables (key, values array), cell tables (i, j, v) and block tables (r, c, block)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.functions import vectors as V
from loomnet.operators.arrowcols import list_to_matrix, matrix_to_list
from loomnet.operators.positions import dense_positions
from loomnet.session import collect_bounded

BLOCK = 256
HELD_BLOCKS = 64
BLOCKS = "r long, c long, block binary"


def mean_vector(df: DataFrame, col: str, length: int, out: str = "m") -> DataFrame:
    """One row: the position-wise mean of a fixed-length array column, in double.

    One partial aggregate of ``length`` averages; no explode, one tiny shuffle.
    """
    return df.agg(F.array(*[F.avg(F.col(col)[i].cast("double")) for i in range(length)]).alias(out))


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a mean, a norm, statistics) to every row.

    The row is computed by its own small aggregate job, checked to be a single row, and
    added as literals, so the main scan stays a narrow projection.
    """
    rows = collect_bounded(one_row, 1, "one-row table")
    if not rows:
        raise ValueError("the one-row table is empty")
    row = rows[0]
    cols = []
    for field in one_row.schema.fields:
        value = row[field.name]
        if isinstance(value, (list, tuple)):
            lit = F.array(*[F.lit(v) for v in value]) if value else F.array()
        else:
            lit = F.lit(value)
        cols.append(lit.cast(field.dataType).alias(field.name))
    return df.select("*", *cols)


def _gram_partials(col: str, length: int):
    def run(batches):
        acc = np.zeros((length, length))
        for batch in batches:
            arr = batch.column(col)
            if len(arr) == 0:
                continue
            x = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            acc += x.T @ x
        i, j = np.meshgrid(np.arange(length), np.arange(length), indexing="ij")
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(acc.ravel())],
            names=["i", "j", "v"],
        )

    return run


def gram(df: DataFrame, col: str, length: int) -> DataFrame:
    """XᵀX of the matrix whose rows are ``col`` (all of ``length``), as cells (i, j, v).

    Each task multiplies its own rows once with NumPy and emits length² partial cells;
    a partial-then-final sum adds them. The shuffle is tasks × length² cells, never rows.
    """
    schema = T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType()),
    ])
    partials = df.select(col).mapInArrow(_gram_partials(col, length), schema)
    return partials.groupBy("i", "j").agg(F.sum("v").alias("v"))


def to_cells(df: DataFrame, key: str, col: str, length: int) -> DataFrame:
    """Rows ranked by ``key`` → cells (r, c, v) with r the dense 0-based rank."""
    ranked = dense_positions(df.select(key, col), key, pos_col="_r")
    return ranked.select(F.col("_r").alias("r"), F.posexplode(F.col(col)).alias("c", "v")).select(
        "r", F.col("c").cast("long").alias("c"), F.col("v").cast("double").alias("v")
    )


def transpose_cells(df: DataFrame, key: str, col: str, length: int) -> DataFrame:
    """Cells of Xᵀ: (i, j, v) with i the column and j the row rank of X."""
    cells = to_cells(df, key, col, length)
    return cells.select(F.col("c").alias("i"), F.col("r").alias("j"), "v")


def flatten_cells(df: DataFrame, key: str, col: str, length: int) -> DataFrame:
    """X flattened row-major as (idx, v), idx = r·length + c."""
    cells = to_cells(df, key, col, length)
    return cells.select((F.col("r") * F.lit(length) + F.col("c")).alias("idx"), "v")


def clip_global_norm(df: DataFrame, col: str, limit: float, out: str = "clipped") -> DataFrame:
    """Rescale every array of the table when the table's overall L2 norm exceeds ``limit``.

    The norm is one global aggregate over non-missing elements; its single row is
    broadcast back. Clipping is not linear, so it is applied to the whole, never to parts.
    """
    norm = df.agg(F.sqrt(F.sum(V.sum_of_squares(col, skip_missing=True))).alias("_norm"))
    factor = F.when(F.col("_norm") > F.lit(float(limit)), F.lit(float(limit)) / F.col("_norm")).otherwise(F.lit(1.0))
    joined = with_row(df, norm)
    return joined.withColumn(out, F.transform(F.col(col), lambda x: x.cast("double") * factor)).drop("_norm")


def _square(rows: np.ndarray) -> bytes:
    """A block padded with zeros to ``BLOCK`` columns, row-major."""
    out = np.zeros((len(rows), BLOCK))
    out[:, : rows.shape[1]] = rows
    return out.tobytes()


def cell_blocks(cells: DataFrame) -> DataFrame:
    """Cells (first column, second column, v) → blocks (r, c, block) of BLOCK × BLOCK values.

    Absent cells are zero. Repeated cells add up.
    """
    i, j, v = (F.col(c) for c in cells.columns)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        block = np.zeros((BLOCK, BLOCK))
        np.add.at(block, (table["i"].to_numpy(), table["j"].to_numpy()), table["v"].to_numpy())
        return pa.table({"r": [key[0].as_py()], "c": [key[1].as_py()], "block": [block.tobytes()]})

    placed = cells.select((i / BLOCK).cast("long").alias("r"), (j / BLOCK).cast("long").alias("c"), (i % BLOCK).cast("int").alias("i"),
                          (j % BLOCK).cast("int").alias("j"), v.cast("double").alias("v"))
    return placed.groupBy("r", "c").applyInArrow(pack, BLOCKS)


def row_blocks(df: DataFrame, key: str, col: str, length: int) -> DataFrame:
    """The matrix whose rows are ``col``, ranked by ``key``, → blocks (r, c, block). Whole rows are moved, not cells."""
    ranked = dense_positions(df.select(key, col), key, pos_col="_r")

    def pack(block: tuple, table: pa.Table) -> pa.Table:
        rows = np.zeros((BLOCK, length))
        rows[table["_r"].to_numpy() % BLOCK] = list_to_matrix(table["_v"], length)
        parts = [(block[0].as_py(), c, _square(rows[:, c * BLOCK : (c + 1) * BLOCK])) for c in range(-(-length // BLOCK))]
        return pa.table({name: [p[k] for p in parts] for k, name in enumerate(("r", "c", "block"))})

    return ranked.select(F.floor(F.col("_r") / BLOCK).alias("_b"), "_r", F.col(col).alias("_v")).groupBy("_b").applyInArrow(pack, BLOCKS)


def transpose_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of the transposed matrix."""

    def flip(batches):
        for batch in batches:
            turned = [np.frombuffer(b.as_buffer()).reshape(BLOCK, BLOCK).T.tobytes() for b in batch["block"]]
            yield pa.RecordBatch.from_arrays([batch["c"], batch["r"], pa.array(turned, pa.binary())], names=["r", "c", "block"])

    return blocks.mapInArrow(flip, BLOCKS)


def matmul_blocks(a: DataFrame, b: DataFrame, shape: tuple[int, int] | None = None, salts: int = 1) -> DataFrame:
    """A·B for two large matrices in blocks → cells (i, j, v).

    Blocks meet by a join on the inner block number. Each task adds its products up per result block, a
    row at a time goes into the final sum, and only that result is taken apart into cells: all of
    ``shape`` if given, else those that aren't zero. If the inner size has few blocks, ``salts`` copies of
    B let as many tasks share one of them.
    """
    salt = F.pmod(F.xxhash64("r"), F.lit(salts)).alias("salt")
    left = a.select(F.col("r").alias("i"), F.col("c").alias("k"), F.col("block").alias("a"), salt)
    right = b.select(F.col("r").alias("k"), F.col("c").alias("j"), F.col("block").alias("b"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))

    def rows_of(sums):
        keys = [(i * BLOCK + r, j) for i, j in sums for r in range(BLOCK)]
        values = np.concatenate(list(sums.values()))
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()), matrix_to_list(values)], names=["i", "j", "v"])

    def multiply(batches):
        sums: dict = {}
        for batch in batches:
            for i, j, x, y in zip(batch["i"].to_pylist(), batch["j"].to_pylist(), batch["a"], batch["b"], strict=True):
                product = np.frombuffer(x.as_buffer()).reshape(BLOCK, BLOCK) @ np.frombuffer(y.as_buffer()).reshape(BLOCK, BLOCK)
                sums[i, j] = sums[i, j] + product if (i, j) in sums else product
                if len(sums) == HELD_BLOCKS:
                    yield rows_of(sums)
                    sums = {}
        if sums:
            yield rows_of(sums)

    products = left.join(right, ["k", "salt"]).select("i", "j", "a", "b").mapInArrow(multiply, "i long, j long, v array<double>")
    summed = products.groupBy("i", "j").agg(Summarizer.sum(array_to_vector("v")).alias("v"))
    cells = summed.select("i", F.col("j").alias("at"), F.posexplode(vector_to_array("v"))).select("i", (F.col("at") * BLOCK + F.col("pos")).alias("j"), F.col("col").alias("v"))
    return cells.filter(F.col("v") != 0 if shape is None else (F.col("i") < shape[0]) & (F.col("j") < shape[1]))
