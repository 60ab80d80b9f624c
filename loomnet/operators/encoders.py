"""Feature encoders: class indexes, label encoding, one-hot vectors and standard scaling.

Fitting runs small aggregate jobs; the fitted state (class lists, means, deviations) is
bounded by the number of classes or features, never by rows, so it is kept as literals
and applied as one projection on the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomnet.session import collect_bounded, materialize

MAX_CLASSES = 100_000


def class_values(df: DataFrame, col: str) -> list:
    """The distinct non-null values of a column in the column type's own order.

    Strings order by their UTF-8 bytes, numbers numerically. Spark sorts the distinct
    values; the collect is checked against ``MAX_CLASSES``, since a class list must stay
    small enough to hold as literals.
    """
    values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    rows = collect_bounded(values.orderBy("value"), MAX_CLASSES, f"classes of {col}")
    return [r["value"] for r in rows]


def class_index(df: DataFrame, col: str) -> DataFrame:
    """(value, class_id): distinct non-null values in the column type's own order, from 0.

    Any number of classes works: the values are sorted in ranges, one range per task, and
    numbered by their place in the range plus the sizes of the ranges before it.
    """
    values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    # monotonically_increasing_id holds the partition in the upper bits and the place in the lower 33
    placed = values.repartitionByRange("value").sortWithinPartitions("value").withColumn("_id", F.monotonically_increasing_id())
    placed = materialize(placed, "classes").select("value", F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place"))
    # one row per range, so this window is as small as the number of partitions
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_range")
    return materialize(numbered.select("value", (F.col("_offset") + F.col("_place")).cast("int").alias("class_id")), "class_index")


def fit_classes(df: DataFrame, col: str) -> list:
    """The sorted class list of a column, checked to be small enough to hold as literals."""
    return class_values(df, col)



def label_code(value: Column, classes: list) -> Column:
    """Integer class number of a value, NULL when unseen."""
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))]) if classes else None
    return mapping[value].cast("int") if mapping is not None else F.lit(None).cast("int")


def one_hot(value: Column, classes: list, not_found: float = -1.0) -> Column:
    """One indicator per class (exact comparison); a value equal to no class, or NULL,
    gives ``not_found`` in position 0 and 0 elsewhere."""
    hits = [F.when(value == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in classes]
    seen = F.coalesce(value.isin(list(classes)), F.lit(False))
    miss = [F.lit(float(not_found))] + [F.lit(0.0)] * (len(classes) - 1)
    return F.when(seen, F.array(*hits)).otherwise(F.array(*miss))


def one_hot_columns(df: DataFrame, col: str, classes: list, not_found: float = -1.0) -> DataFrame:
    """Put one numeric column per class, named ``col_class``, in the place of ``col``.

    A value equal to no class, or NULL, gives ``not_found`` in the first of them and 0 in the
    others. All other columns stay as they are.
    """
    marks = one_hot(df[col], classes, not_found)
    by_class = [marks[i].alias(f"{col}_{c}") for i, c in enumerate(classes)]
    at = df.columns.index(col)
    return df.select(*[df[c] for c in df.columns[:at]], *by_class, *[df[c] for c in df.columns[at + 1:]])


def scaler_fit(df: DataFrame, vec: str, length: int) -> DataFrame:
    """(pos, mean, stddev) per position: mean and sample (n − 1) deviation; 0 for one row."""
    aggs = []
    for i in range(length):
        x = F.col(vec)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
        for i in range(length)
    ])
    return one.select(F.inline(entries))


def standard_scale(vec: Column, means: list[float], stds: list[float]) -> Column:
    """(v − mean) / stddev per position with stored statistics; a zero deviation gives 0."""
    out = []
    for i, (m, s) in enumerate(zip(means, stds)):
        if s is None or s == 0.0 or s != s:
            out.append(F.lit(0.0))
        else:
            out.append((vec[i] - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*out)
