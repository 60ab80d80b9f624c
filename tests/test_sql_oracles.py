"""Each query that has a SQL statement of its result agrees with DuckDB running that SQL
over the same Parquet tables, on the small tables and on the tables with odd rows
(nulls, repeated rows, repeated keys, ragged images)."""

import pytest

from loomnet.plans import churn, digits, lines, vectors
from tests.oracle import assert_same_rows, duck

TABLES = ["lineitem", "points", "model_params", "embeddings", "digit_images", "digit_labels",
          "churn_records", "churn_lines", "score_requests"]

CASES = {
    "fit_line_lineitem": (lines.fit_line_lineitem, lines.LINEITEM_LINE_CURVE_SQL),
    "line_gd_series": (lines.line_gd_series, lines.SERIES_GD_CURVE_SQL),
    "line_adam_series": (lines.line_adam_series, lines.SERIES_ADAM_CURVE_SQL),
    "line_gd_clipped": (lines.line_gd_clipped, lines.SERIES_GD_CLIPPED_CURVE_SQL),
    "loss_surface_points": (lines.loss_surface_points, lines.SERIES_LOSS_SURFACE_SQL),
    "line_model_mse": (lines.line_model_mse, lines.SAVED_LINE_MSE_SQL),
    "line_model_mae": (lines.line_model_mae, lines.SAVED_LINE_MAE_SQL),
    "holdout_split": (lines.holdout_split, lines.SERIES_HOLDOUT_SQL),
    "points_block": (lines.points_block, lines.POINTS_BLOCK_SQL),
    "center_vectors": (vectors.center_vectors, vectors.CENTERED_SQL),
    "hadamard": (vectors.hadamard, vectors.HADAMARD_SQL),
    "abs_diff_to_mean": (vectors.abs_diff_to_mean, vectors.ABS_DIFF_SQL),
    "dot_with_mean": (vectors.dot_with_mean, vectors.DOT_MEAN_SQL),
    "gram_matrix": (vectors.gram_matrix, vectors.GRAM_SQL),
    "gram_matrix_cells": (vectors.gram_matrix_cells, vectors.GRAM_SQL),
    "transpose_matrix": (vectors.transpose_matrix, vectors.TRANSPOSE_SQL),
    "flatten_matrix": (vectors.flatten_matrix, vectors.FLATTEN_SQL),
    "vector_add": (vectors.vector_add, vectors.VECTOR_ADD_SQL),
    "vector_scale": (vectors.vector_scale, vectors.VECTOR_SCALE_SQL),
    "zeros_like": (vectors.zeros_like, vectors.ZEROS_LIKE_SQL),
    "clip_range": (vectors.clip_range, vectors.CLIP_RANGE_SQL),
    "outer_product": (vectors.outer_product, vectors.OUTER_SQL),
    "embedding_max": (vectors.embedding_max, vectors.EMBEDDING_MAX_SQL),
    "clip_norm": (vectors.clip_norm, vectors.CLIP_NORM_SQL),
    "ingest_digit_files": (digits.ingest_digit_files, digits.DIGIT_INGEST_SQL),
    "image_ink": (digits.image_ink, digits.IMAGE_INK_SQL),
    "pixel_total": (digits.pixel_total, digits.PIXEL_TOTAL_SQL),
    "shard_shapes": (digits.shard_shapes, digits.SHARD_SHAPES_SQL),
    "pixel_column_sums": (digits.pixel_column_sums, digits.PIXEL_COLUMN_SUMS_SQL),
    "threshold_pixels": (digits.threshold_pixels, digits.THRESHOLD_PIXELS_SQL),
    "image_diagonal": (digits.image_diagonal, digits.IMAGE_DIAGONAL_SQL),
    "assign_batches": (digits.assign_batches, digits.ASSIGN_BATCHES_SQL),
    "take_samples": (digits.take_samples, digits.TAKE_SAMPLES_SQL),
    "churn_scaler_fit": (churn.churn_scaler_fit, churn.CHURN_SCALER_FIT_SQL),
    "churn_features": (churn.churn_features, churn.CHURN_FEATURES_SQL),
    "churn_class_index": (churn.churn_class_index, churn.CHURN_CLASS_INDEX_SQL),
    "churn_one_hot": (churn.churn_one_hot, churn.CHURN_ONE_HOT_SQL),
    "churn_label_encode": (churn.churn_label_encode, churn.CHURN_LABEL_ENCODE_SQL),
    "churn_feature_columns": (churn.churn_feature_columns, churn.CHURN_FEATURE_COLUMNS_SQL),
}


def _is_array(series):
    return len(series) > 0 and hasattr(series.iloc[0], "__len__") and not isinstance(series.iloc[0], str)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    query, sql = CASES[name]
    got = query(spark, data_dir).toPandas()
    want = duck(sql, data_dir, TABLES)
    keys = [c for c in got.columns if got[c].dtype.kind in "iuOb" and not _is_array(got[c])]
    rest = [c for c in got.columns if c not in keys and not _is_array(got[c])]
    assert_same_rows(got, want, keys + rest or list(got.columns))
