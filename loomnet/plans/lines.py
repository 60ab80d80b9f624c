"""Jobs on straight-line data: the lineitem regression and the per-series point fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators import linefit, positions
from loomnet.sources.tables import read_table

LINEITEM_LINE_CURVE_SQL = """
WITH RECURSIVE d AS (
  SELECT l_quantity / 50.0 AS x, 0.7 * (l_quantity / 50.0) + 0.3 + (l_discount - 0.05) AS y FROM lineitem
), s(epoch, w, b, loss) AS (
  SELECT -1, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT s.epoch + 1,
         s.w - avg((s.w * d.x + s.b - d.y) * d.x),
         s.b - avg(s.w * d.x + s.b - d.y),
         avg((s.w * d.x + s.b - d.y) * (s.w * d.x + s.b - d.y))
  FROM s, d WHERE s.epoch < 19 GROUP BY s.epoch, s.w, s.b
)
SELECT epoch::INTEGER AS epoch, w, b, loss FROM s WHERE epoch >= 0
"""

SERIES_GD_CURVE_SQL = """
WITH RECURSIVE raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points),
d AS (SELECT * FROM raw WHERE NOT isnan(x) AND y IS NOT NULL), s(series, epoch, w, b, loss) AS (
  SELECT DISTINCT series, -1, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE FROM d
  UNION ALL
  SELECT s.series, s.epoch + 1,
         s.w - avg((s.w * d.x + s.b - d.y) * d.x),
         s.b - avg(s.w * d.x + s.b - d.y),
         avg((s.w * d.x + s.b - d.y) * (s.w * d.x + s.b - d.y))
  FROM s JOIN d ON s.series = d.series WHERE s.epoch < 19 GROUP BY s.series, s.epoch, s.w, s.b
)
SELECT series, epoch::INTEGER AS epoch, w, b, loss FROM s WHERE epoch >= 0
"""

SERIES_GD_CLIPPED_CURVE_SQL = """
WITH RECURSIVE raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points),
d AS (SELECT * FROM raw WHERE NOT isnan(x) AND y IS NOT NULL), s(series, epoch, w, b, loss) AS (
  SELECT DISTINCT series, -1, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE FROM d
  UNION ALL
  SELECT s.series, s.epoch + 1,
         s.w - least(greatest(sum((s.w * d.x + s.b - d.y) * d.x), -5.0), 5.0) / count(*),
         s.b - least(greatest(sum(s.w * d.x + s.b - d.y), -5.0), 5.0) / count(*),
         avg((s.w * d.x + s.b - d.y) * (s.w * d.x + s.b - d.y))
  FROM s JOIN d ON s.series = d.series WHERE s.epoch < 19 GROUP BY s.series, s.epoch, s.w, s.b
)
SELECT series, epoch::INTEGER AS epoch, w, b, loss FROM s WHERE epoch >= 0
"""

SERIES_ADAM_CURVE_SQL = """
WITH RECURSIVE raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points),
d AS (SELECT * FROM raw WHERE NOT isnan(x) AND y IS NOT NULL), s(series, epoch, w, b, mw, vw, mb, vb, loss) AS (
  SELECT DISTINCT series, -1, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE,
         NULL::DOUBLE FROM d
  UNION ALL
  SELECT s.series, s.epoch + 1,
    s.w - 0.1 * ((0.9 * s.mw + 0.1 * avg((s.w * d.x + s.b - d.y) * d.x)) / (1 - pow(0.9, s.epoch + 2)))
        / (sqrt((0.999 * s.vw + 0.001 * avg((s.w * d.x + s.b - d.y) * d.x) * avg((s.w * d.x + s.b - d.y) * d.x)) / (1 - pow(0.999, s.epoch + 2))) + 1e-7),
    s.b - 0.1 * ((0.9 * s.mb + 0.1 * avg(s.w * d.x + s.b - d.y)) / (1 - pow(0.9, s.epoch + 2)))
        / (sqrt((0.999 * s.vb + 0.001 * avg(s.w * d.x + s.b - d.y) * avg(s.w * d.x + s.b - d.y)) / (1 - pow(0.999, s.epoch + 2))) + 1e-7),
    0.9 * s.mw + 0.1 * avg((s.w * d.x + s.b - d.y) * d.x),
    0.999 * s.vw + 0.001 * avg((s.w * d.x + s.b - d.y) * d.x) * avg((s.w * d.x + s.b - d.y) * d.x),
    0.9 * s.mb + 0.1 * avg(s.w * d.x + s.b - d.y),
    0.999 * s.vb + 0.001 * avg(s.w * d.x + s.b - d.y) * avg(s.w * d.x + s.b - d.y),
    avg((s.w * d.x + s.b - d.y) * (s.w * d.x + s.b - d.y))
  FROM s JOIN d ON s.series = d.series WHERE s.epoch < 49
  GROUP BY s.series, s.epoch, s.w, s.b, s.mw, s.vw, s.mb, s.vb
)
SELECT series, epoch::INTEGER AS epoch, w, b, loss FROM s WHERE epoch >= 0
"""

SERIES_LOSS_SURFACE_SQL = """
WITH raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points),
d AS (SELECT * FROM raw WHERE NOT isnan(x) AND y IS NOT NULL), g AS (
  SELECT a.k / 100.0 AS w, c.k / 100.0 AS b FROM range(100) a(k), range(100) c(k)
)
SELECT series, w, b, avg((w * x + b - y) * (w * x + b - y)) AS loss FROM d, g GROUP BY series, w, b
"""

SAVED_LINE_MSE_SQL = """
WITH p AS (
  SELECT max(CASE WHEN name = 'w' THEN "values"[1] END) AS w, max(CASE WHEN name = 'b' THEN "values"[1] END) AS b
  FROM model_params WHERE model_id = 'line' AND layer = 0
    AND epoch = (SELECT max(epoch) FROM model_params WHERE model_id = 'line')
), raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points)
SELECT series, count(*) AS n, avg(pow(p.w * x + p.b - y, 2)) AS mse
FROM raw, p WHERE NOT isnan(x) AND y IS NOT NULL GROUP BY series
"""

SAVED_LINE_MAE_SQL = """
WITH p AS (
  SELECT max(CASE WHEN name = 'w' THEN "values"[1] END) AS w, max(CASE WHEN name = 'b' THEN "values"[1] END) AS b
  FROM model_params WHERE model_id = 'line' AND layer = 0
    AND epoch = (SELECT max(epoch) FROM model_params WHERE model_id = 'line')
), raw AS MATERIALIZED (SELECT series, x::DOUBLE AS x, y::DOUBLE AS y FROM points)
SELECT series, count(*) AS n, avg(abs(y - (p.w * x + p.b))) AS mae
FROM raw, p WHERE NOT isnan(x) AND y IS NOT NULL GROUP BY series
"""

SERIES_HOLDOUT_SQL = """
SELECT point_id, series,
  CASE WHEN row_number() OVER (PARTITION BY series ORDER BY point_id) - 1
            >= count(*) OVER (PARTITION BY series) - floor(count(*) OVER (PARTITION BY series) * 0.2)
       THEN 'test' ELSE 'train' END AS split
FROM points
"""

POINTS_BLOCK_SQL = """
SELECT pos, series, x FROM (
  SELECT row_number() OVER (ORDER BY point_id) - 1 AS pos, series, x FROM points
) WHERE pos >= 1000 AND pos < 2000
"""


def lineitem_xy(lineitem: DataFrame) -> DataFrame:
    """The constructed regression target on lineitem: y = 0.7·x + 0.3 + (discount − 0.05)."""
    x = F.col("l_quantity").cast("double") / F.lit(50.0)
    y = F.lit(0.7) * x + F.lit(0.3) + (F.col("l_discount").cast("double") - F.lit(0.05))
    return lineitem.select(x.alias("x"), y.alias("y"))


def fit_line_lineitem(spark: SparkSession, data_dir: str, steps: int = 20, rate: float = 1.0) -> DataFrame:
    """Learning curve of 20 full-batch gradient steps fitting a line to lineitem."""
    xy = lineitem_xy(read_table(spark, data_dir, "lineitem"))
    moments = linefit.line_moments(xy, "x", "y")
    return linefit.gd_curve(moments, steps=steps, rate=rate)


def usable_points(points: DataFrame) -> DataFrame:
    """Points whose x is a number and whose y is present."""
    return points.filter(~F.isnan("x") & F.col("y").isNotNull())


def _series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = usable_points(read_table(spark, data_dir, "points").select("series", "x", "y"))
    return linefit.line_moments(pts, "x", "y", ["series"])


def line_gd_series(spark: SparkSession, data_dir: str, steps: int = 20, rate: float = 1.0) -> DataFrame:
    """Per-series full-batch gradient-descent learning curve."""
    return linefit.gd_curve(_series_moments(spark, data_dir), steps, rate, group_cols=["series"])


def line_gd_clipped(
    spark: SparkSession, data_dir: str, steps: int = 20, rate: float = 1.0, clip: float = 5.0
) -> DataFrame:
    """Per-series gradient descent with each summed gradient clamped before averaging."""
    return linefit.gd_curve(_series_moments(spark, data_dir), steps, rate, clip_sum=clip, group_cols=["series"])


def line_adam_series(
    spark: SparkSession, data_dir: str, steps: int = 50, rate: float = 0.1,
    b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7,
) -> DataFrame:
    """Per-series full-batch Adam learning curve."""
    return linefit.adam_curve(_series_moments(spark, data_dir), steps, rate, b1, b2, eps, group_cols=["series"])


def loss_surface_points(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-series mean squared error over a 100 × 100 grid of (w, b) in {0, 0.01, …, 0.99}.

    The surface is also written as CSV ``w,b,l`` per series, to ``output_dir`` or a fresh folder
    under the shared checkpoint folder.
    """
    from loomnet.session import materialize, work_dir

    moments = materialize(_series_moments(spark, data_dir), "series_moments")  # the points are read once
    surface = linefit.loss_surface(moments, 100, 100, ["series"])
    # dealing out the series before their grids are made moves a row of each instead of 10,000
    dealt = linefit.loss_surface(moments.repartition(4 * spark.sparkContext.defaultParallelism, "series"), 100, 100, ["series"])
    (dealt.select("series", "w", "b", F.col("loss").alias("l"))
     .write.mode("overwrite").partitionBy("series").option("header", True).csv(output_dir or work_dir(spark, "loss_surface")))
    return surface


def saved_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row (w, b) of the saved 'line' model at its last epoch."""
    from loomnet.operators.params import latest_params

    p = latest_params(read_table(spark, data_dir, "model_params"), "line").filter(F.col("layer") == 0)
    return p.groupBy().agg(
        F.max(F.when(F.col("name") == "w", F.col("values")[0])).alias("w"),
        F.max(F.when(F.col("name") == "b", F.col("values")[0])).alias("b"),
    )


def _scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = usable_points(read_table(spark, data_dir, "points").select("series", "x", "y"))
    from loomnet.operators.matrices import with_row

    joined = with_row(pts, saved_line(spark, data_dir))
    return joined.select(
        "series", F.col("y").cast("double").alias("y"),
        (F.col("w") * F.col("x").cast("double") + F.col("b")).alias("p"),
    )


def line_model_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the saved line model on each series."""
    from loomnet.functions.losses import squared_error

    s = _scored_points(spark, data_dir)
    return s.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.avg(squared_error("y", "p")).alias("mse"))


def line_model_mae(spark: SparkSession, data_dir: str, loss=None) -> DataFrame:
    """A user loss (by default mean absolute error) of the saved line model per series.

    ``loss`` is a function of (actual, predicted) Columns giving a per-row Column; its
    mean is taken as an ordinary aggregate, so it partial-aggregates like any other.
    """
    user_loss = loss or (lambda y, p: F.abs(y - p))
    s = _scored_points(spark, data_dir)
    return s.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"), F.avg(user_loss(F.col("y"), F.col("p"))).alias("mae")
    )


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Mark the last fifth of each series, in point_id order, as 'test'."""
    pts = read_table(spark, data_dir, "points").select("point_id", "series")
    return positions.holdout_split(pts, "point_id", ["series"], fraction).select("point_id", "series", "split")


def points_block(
    spark: SparkSession, data_dir: str, rows: tuple[int, int] = (1000, 2000), columns: tuple[int, int] = (1, 3)
) -> DataFrame:
    """A block of rows (in point_id order) and columns (by position) of the points table."""
    pts = read_table(spark, data_dir, "points").select("point_id", "series", "x", "y", "recorded_at")
    return positions.slice_block(pts, "point_id", rows, columns)


def synthetic_line_dataset(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded, noise-free stand-in for points: x uniform in [0, 1) per point_id and
    y = bias + weight·x on one line whose weight and bias are drawn once from the seed.

    Draws are hashes of (seed, point_id), so they are the same on any cluster.
    """
    from loomnet.operators.params import _unit_uniform

    ids = read_table(spark, data_dir, "points").select("point_id")
    weight = _unit_uniform(seed, F.lit(-1), F.lit(0), 11) - F.lit(0.5 / float(1 << 53))
    bias = _unit_uniform(seed, F.lit(-1), F.lit(1), 11) - F.lit(0.5 / float(1 << 53))
    # 24 bits fit a FLOAT exactly, so no draw is rounded up to 1
    x = (F.floor(_unit_uniform(seed, F.lit(0), F.col("point_id"), 12) * F.lit(1 << 24)) / F.lit(float(1 << 24))).cast("float")
    return ids.select(
        "point_id", x.alias("x"), (bias + weight * x.cast("double")).cast("float").alias("y"),
        weight.alias("weight"), bias.alias("bias"),
    )


def export_points_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite a folder with x,y CSV text (header, unquoted, NaN as NaN, null as empty),
    then read it back with its header as FLOAT columns."""
    from loomnet.session import work_dir

    out = output_dir or work_dir(spark, "points_csv")
    pts = read_table(spark, data_dir, "points").select("x", "y")
    pts.write.mode("overwrite").option("header", True).option("nullValue", "").option("nanValue", "NaN").csv(out)
    return spark.read.schema("x float, y float").option("header", True).option("nanValue", "NaN").csv(out)
