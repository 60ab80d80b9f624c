"""Row positions with a bounded number of rows per window partition.

DataFrames have no order, so positional operators (splits, batches, blocks, takes) need a
dense 0-based ``pos`` along a unique key. An unpartitioned window would send every row to
one task. Instead the key is cut into ranges at approximate quantiles, rows are numbered
inside each (group, range) cell, and each cell's offset is the running total of the
smaller cells' counts. A hot group is still spread over many ranges, so no task sees more
than about ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_OFFSETS_MAX = 2_000_000


def _bucketize(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.stat.approxQuantile(order_col, probs, 1.0 / (4 * buckets))
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    keyed = df.withColumn("_okey", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_okey", outputCol="_bucket").transform(keyed)
    return out.drop("_okey")


def dense_positions(
    df: DataFrame,
    order_col: str,
    group_cols: tuple[str, ...] | list[str] = (),
    pos_col: str = "pos",
    count_col: str | None = None,
    rows_per_bucket: int = 2_000_000,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``pos``: the 0-based rank of ``order_col`` within ``group_cols``.

    ``order_col`` (with ``tiebreak`` columns) must be unique within a group. When ``count_col`` is given, the group's
    row count is added too (used by splits that keep the last rows).
    """
    group_cols = list(group_cols)
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        # At most rows_per_bucket rows in all: number each group directly, no offsets.
        by_group = Window.partitionBy(*group_cols)
        out = df.withColumn(pos_col, (F.row_number().over(by_group.orderBy(order_col, *tiebreak)) - 1).cast("long"))
        if count_col:
            out = out.withColumn(count_col, F.count(F.lit(1)).over(by_group))
        return out
    bucketed = _bucketize(df, order_col, buckets)
    cell = group_cols + ["_bucket"]
    counts = bucketed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_cnt"))
    # The running offsets are taken over the counts table: one row per (group, bucket), that is
    # about n / rows_per_bucket rows, so even an ungrouped window here holds no data rows.
    before = Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols else Window.orderBy("_bucket")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if count_col:
        total = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
        offsets = offsets.withColumn(count_col, F.sum("_cnt").over(total))
    offsets = offsets.drop("_cnt")
    if offsets.count() <= BROADCAST_OFFSETS_MAX:
        offsets = F.broadcast(offsets)
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy(*cell).orderBy(order_col, *tiebreak)))
    out = numbered.join(offsets, on=cell, how="inner")
    return out.withColumn(pos_col, (F.col("_offset") + F.col("_rn") - 1).cast("long")).drop(
        "_bucket", "_rn", "_offset"
    )


def tail_count(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in exact decimal arithmetic (0.29 of 100 is 29, not 28)."""
    frac = Decimal(str(fraction))
    return F.floor(n.cast("decimal(20,0)") * F.lit(frac)).cast("long")


def holdout_split(
    df: DataFrame,
    order_col: str,
    group_cols: tuple[str, ...] | list[str] = (),
    fraction: float = 0.2,
    split_col: str = "split",
) -> DataFrame:
    """Mark the last floor(n * fraction) rows of each group, in key order, as 'test'.

    An ordered split, not a random one: the rest are 'train'.
    """
    ranked = dense_positions(df, order_col, group_cols, pos_col="_pos", count_col="_n")
    is_test = F.col("_pos") >= F.col("_n") - tail_count(F.col("_n"), fraction)
    return ranked.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("_pos", "_n")


def assign_batches(df: DataFrame, order_col: str, size: int, batch_col: str = "batch_id") -> DataFrame:
    """Consecutive groups of ``size`` rows in key order; a short last batch is kept."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    ranked = dense_positions(df, order_col, pos_col="_pos")
    return ranked.withColumn(batch_col, F.floor(F.col("_pos") / F.lit(size)).cast("long")).drop("_pos")


def take_first(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows in key order (all of them when fewer)."""
    ranked = dense_positions(df, order_col, pos_col="_pos")
    return ranked.filter(F.col("_pos") < F.lit(n)).drop("_pos")


def resolve_range(start: int, end: int, length: int) -> tuple[int, int]:
    """Half-open range by position: negative bounds count from the end,
    an end of 0 means "to the end", and bounds beyond the length are clamped."""
    s = start + length if start < 0 else start
    e = length if end == 0 else (end + length if end < 0 else end)
    s = min(max(s, 0), length)
    e = min(max(e, 0), length)
    return s, max(s, e)


def select_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Columns [start, end) by position."""
    s, e = resolve_range(start, end, len(df.columns))
    return df.select(*df.columns[s:e])


def select_column(df: DataFrame, index: int) -> DataFrame:
    """One column by position; -1 is the last."""
    cols = df.columns
    return df.select(cols[index])


def slice_block(
    df: DataFrame,
    order_col: str,
    rows: tuple[int, int],
    columns: tuple[int, int],
    pos_col: str = "pos",
) -> DataFrame:
    """Rows [a, b) in key order and columns [c, d) by position, plus ``pos``."""
    s, e = resolve_range(columns[0], columns[1], len(df.columns))
    chosen = df.columns[s:e]
    n = df.count()
    a, b = resolve_range(rows[0], rows[1], n)
    ranked = dense_positions(df, order_col, pos_col=pos_col)
    return ranked.filter((F.col(pos_col) >= a) & (F.col(pos_col) < b)).select(pos_col, *chosen)
