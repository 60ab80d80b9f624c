"""Vector and matrix jobs over the embeddings table (vec_id, embedding ARRAY<FLOAT>)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions import activations as A
from loomnet.functions import losses as L
from loomnet.functions import vectors as V
from loomnet.operators import matrices as M
from loomnet.session import materialize
from loomnet.sources.tables import read_table

DIM = 64

_COMPLETE_SQL = """
complete AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x::DOUBLE)))
), mean_rows AS (
  SELECT i, avg(embedding[i + 1]::DOUBLE) AS m FROM complete, range(64) t(i) GROUP BY i
), mean AS (SELECT list(m ORDER BY i) AS m FROM mean_rows)
"""

CENTERED_SQL = "WITH " + _COMPLETE_SQL + """
SELECT vec_id, list_transform(list_zip(embedding, m), lambda p: p[1]::DOUBLE - p[2]) AS centered FROM complete, mean
"""
HADAMARD_SQL = "WITH " + _COMPLETE_SQL + """
SELECT vec_id, list_transform(list_zip(embedding, m), lambda p: p[1]::DOUBLE * p[2]) AS product FROM complete, mean
"""
ABS_DIFF_SQL = "WITH " + _COMPLETE_SQL + """
SELECT vec_id, list_transform(list_zip(embedding, m), lambda p: abs(p[1]::DOUBLE - p[2])) AS diff FROM complete, mean
"""
DOT_MEAN_SQL = "WITH " + _COMPLETE_SQL + """
SELECT vec_id, list_sum(list_transform(list_zip(embedding, m), lambda p: p[1]::DOUBLE * p[2])) AS dot FROM complete, mean
"""
GRAM_SQL = "WITH " + _COMPLETE_SQL + """
SELECT a.i::INTEGER AS i, b.i::INTEGER AS j, sum(embedding[a.i + 1]::DOUBLE * embedding[b.i + 1]::DOUBLE) AS v
FROM complete, range(64) a(i), range(64) b(i) GROUP BY a.i, b.i
"""
TRANSPOSE_SQL = "WITH " + _COMPLETE_SQL + """
, ranked AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS r, embedding FROM complete)
SELECT c AS i, r AS j, embedding[c + 1]::DOUBLE AS v FROM ranked, range(64) t(c)
"""
FLATTEN_SQL = "WITH " + _COMPLETE_SQL + """
, ranked AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS r, embedding FROM complete)
SELECT r * 64 + c AS idx, embedding[c + 1]::DOUBLE AS v FROM ranked, range(64) t(c)
"""
VECTOR_ADD_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE + 0.5) AS result FROM embeddings
"""
VECTOR_SCALE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE * -2.0) AS result FROM embeddings
"""
ZEROS_LIKE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: 0.0::DOUBLE) AS zeros, list_transform(embedding, lambda x: 1.0::DOUBLE) AS ones
FROM embeddings WHERE embedding IS NOT NULL
"""
CLIP_RANGE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: CASE WHEN x IS NULL THEN NULL WHEN isnan(x::DOUBLE) THEN x::DOUBLE
  WHEN x::DOUBLE < -0.1 THEN -0.1 WHEN x::DOUBLE > 0.1 THEN 0.1 ELSE x::DOUBLE END) AS clipped
FROM embeddings WHERE embedding IS NOT NULL
"""
OUTER_SQL = """
SELECT vec_id, flatten(list_transform(embedding, lambda a: list_transform(embedding, lambda b: a::DOUBLE * b::DOUBLE))) AS outer
FROM embeddings
WHERE embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL))
"""
EMBEDDING_MAX_SQL = """
WITH cells AS (
  SELECT vec_id, unnest(embedding)::DOUBLE AS x FROM embeddings WHERE embedding IS NOT NULL
), ok AS (SELECT * FROM cells WHERE x IS NOT NULL AND NOT isnan(x))
SELECT (SELECT max(x) FROM ok) AS max_value, (SELECT min(vec_id) FROM ok WHERE x = (SELECT max(x) FROM ok)) AS vec_id
"""
CLIP_NORM_SQL = """
WITH cells AS (
  SELECT unnest(embedding)::DOUBLE AS x FROM embeddings WHERE embedding IS NOT NULL
), n AS (SELECT sqrt(sum(x * x)) AS norm FROM cells WHERE x IS NOT NULL AND NOT isnan(x))
SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE * CASE WHEN norm > 10 THEN 10 / norm ELSE 1.0 END) AS clipped
FROM embeddings, n WHERE embedding IS NOT NULL
"""


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings that are present, 64 long, and free of NULL and NaN."""
    return _embeddings(spark, data_dir).filter(V.is_complete("embedding", DIM))


def _with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete_rows(spark, data_dir)
    return M.with_row(rows, M.mean_vector(rows, "embedding", DIM))


def center_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete embedding minus the mean embedding."""
    return _with_mean(spark, data_dir).select(
        "vec_id", V.map_pairs("embedding", "m", lambda a, b: a.cast("double") - b).alias("centered")
    )


def hadamard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise product of each complete embedding with the mean embedding."""
    return _with_mean(spark, data_dir).select(
        "vec_id", V.map_pairs("embedding", "m", lambda a, b: a.cast("double") * b).alias("product")
    )


def abs_diff_to_mean(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """A user pair function (by default |a − b|) of each embedding and the mean."""
    pair = fn or (lambda a, b: F.abs(a.cast("double") - b))
    return _with_mean(spark, data_dir).select("vec_id", V.map_pairs("embedding", "m", pair).alias("diff"))


def vector_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise quotient by the mean embedding, IEEE for zero divisors."""
    return _with_mean(spark, data_dir).select(
        "vec_id", V.map_pairs("embedding", "m", V.ieee_div).alias("quotient")
    )


def dot_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product of each complete embedding with the mean embedding."""
    return _with_mean(spark, data_dir).select("vec_id", V.dot("embedding", "m").alias("dot"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX of the complete embeddings as a 64 × 64 cell table."""
    return M.gram(complete_rows(spark, data_dir), "embedding", DIM)


def gram_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX of the complete embeddings through the general product of two matrices in blocks.

    Same result as ``gram_matrix``; this path holds neither side whole anywhere, so it
    also serves products whose inner and outer sizes are both large.
    """
    x = materialize(M.row_blocks(complete_rows(spark, data_dir), "vec_id", "embedding", DIM), "embedding_blocks")
    product = M.matmul_blocks(M.transpose_blocks(x), x, (DIM, DIM))
    return product.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "v")


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transpose of the complete-embedding matrix (rows ranked by vec_id) as cells."""
    return M.transpose_cells(complete_rows(spark, data_dir), "vec_id", "embedding", DIM)


def flatten_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-embedding matrix flattened row-major as (idx, v)."""
    return M.flatten_cells(complete_rows(spark, data_dir), "vec_id", "embedding", DIM)


def vector_add(spark: SparkSession, data_dir: str, c: float = 0.5) -> DataFrame:
    """Add a scalar to every element."""
    return _embeddings(spark, data_dir).select("vec_id", V.add_scalar("embedding", c).alias("result"))


def vector_scale(spark: SparkSession, data_dir: str, k: float = -2.0) -> DataFrame:
    """Multiply every element by a scalar."""
    return _embeddings(spark, data_dir).select("vec_id", V.scale("embedding", k).alias("result"))


def _present(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embeddings(spark, data_dir).filter(F.col("embedding").isNotNull())


def vector_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square, cube and square root of every element."""
    e = V.as_double("embedding")
    return _present(spark, data_dir).select(
        "vec_id",
        F.transform(e, lambda x: x * x).alias("squared"),
        F.transform(e, lambda x: x * x * x).alias("cubed"),
        F.transform(e, V.ieee_sqrt).alias("root"),
    )


def column_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """e^x, ln x (IEEE) and max(x, 0) of every element."""
    e = V.as_double("embedding")
    return _present(spark, data_dir).select(
        "vec_id",
        F.transform(e, F.exp).alias("exp_v"),
        F.transform(e, V.ieee_ln).alias("ln_v"),
        F.transform(e, V.positive_part).alias("pos_v"),
    )


def clip_range(spark: SparkSession, data_dir: str, lo: float = -0.1, hi: float = 0.1) -> DataFrame:
    """Clamp every element into [lo, hi]."""
    return _present(spark, data_dir).select(
        "vec_id", F.transform("embedding", lambda x: V.clamp(x, lo, hi)).alias("clipped")
    )


def clip_norm(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Rescale the whole table when its overall L2 norm exceeds ``limit``."""
    return M.clip_global_norm(_present(spark, data_dir), "embedding", limit).select("vec_id", "clipped")


def zeros_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrays of zeros and of ones shaped like each embedding."""
    return _present(spark, data_dir).select(
        "vec_id", V.zeros_like("embedding").alias("zeros"), V.ones_like("embedding").alias("ones")
    )


def outer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's outer product with itself, flattened row-major."""
    rows = _present(spark, data_dir).filter(F.forall("embedding", lambda x: x.isNotNull()))
    return rows.select("vec_id", V.outer_flat("embedding", "embedding").alias("outer"))


def diagonal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The square matrix with each complete embedding on its main diagonal and 0 elsewhere."""
    rows = _present(spark, data_dir).filter(F.forall("embedding", lambda x: x.isNotNull()))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    line = lambda x, i: F.concat(zeros(i), F.array(x), zeros(F.size("embedding") - i - 1))
    return rows.select("vec_id", F.transform(V.as_double("embedding"), line).alias("matrix"))


def normalize_rows(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """A user row function (by default v / ‖v‖, NaN for a zero vector) on each embedding."""
    def unit(v):
        e = V.as_double(v)
        norm = F.sqrt(V.sum_of_squares(e))
        return F.aggregate(e, norm, lambda s, x: s, lambda s: F.transform(e, lambda x: V.ieee_div(x, s)))

    row_fn = fn or unit
    rows = _present(spark, data_dir).filter(V.is_complete("embedding"))
    return rows.select("vec_id", row_fn(F.col("embedding")).alias("unit"))


def softmax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax of each embedding, shifted by its maximum, with the diagonal derivative."""
    rows = _present(spark, data_dir).filter(V.is_complete("embedding")).select("vec_id", V.softmax("embedding").alias("s"))
    return rows.select("vec_id", "s", F.transform("s", lambda x: x * (F.lit(1.0) - x)).alias("derivative"))


def embedding_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element-wise activation and its derivative for every embedding."""
    rows = _present(spark, data_dir).select("vec_id", V.as_double("embedding").alias("e"))
    forms = A.column_forms()
    entries = [
        F.struct(F.lit(name).alias("fn"), F.transform("e", f).alias("value"), F.transform("e", d).alias("derivative"))
        for name, (f, d) in forms.items()
    ]
    return rows.select("vec_id", F.inline(F.array(*entries)))


def embedding_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each embedding's first largest element (NULL and NaN ignored)."""
    return _embeddings(spark, data_dir).select("vec_id", L.first_argmax(V.as_double("embedding")).alias("argmax"))


def embedding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest element of the whole table and the smallest vec_id holding it.

    One aggregate: ``min_by`` over (−row max, vec_id) picks the row, so no second pass.
    """
    rows = _present(spark, data_dir).select("vec_id", V.row_max("embedding").alias("mx")).filter(
        F.col("mx").isNotNull()
    )
    best = rows.agg(
        F.max("mx").alias("max_value"),
        F.min_by(F.col("vec_id"), F.struct((-F.col("mx")).alias("neg"), F.col("vec_id").alias("id"))).alias("vec_id"),
    )
    return best
