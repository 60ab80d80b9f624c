"""Jobs on images of any size, classes of any number, matrices and new customer lines."""

import math
import tempfile

from pyspark.sql import functions as F

from loomnet.operators import encoders
from loomnet.plans import churn, digits, vectors
from loomnet.sources.tables import read_table


def test_pooling_takes_every_image_size(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    images = [("train-1", 1, 3, 4, [1, 9, 2, 0, 4, 4, 8, 1, 3, 5, 6, 7]), ("train-1", 2, 2, 2, [1, 2, 3, 4]), ("train-1", 3, 1, 1, [5]), ("train-1", 4, 2, 2, [1])]
    spark.createDataFrame(images, "shard string, row_id long, height int, width int, pixels array<int>").write.parquet(f"{folder}/digit_images.parquet")
    pooled = {r["row_id"]: (r["side"], r["pooled"]) for r in digits.maxpool_forward(spark, folder, 2, 1).collect()}
    assert pooled == {1: (2, [9, 9, 8, 5, 8, 8]), 2: (1, [4]), 3: (0, [])}
    grads = {r["row_id"]: r["grad"] for r in digits.maxpool_gradient(spark, folder, 2, 1).collect()}
    assert grads == {1: [0, 2, 0, 0, 0, 0, 3, 0, 0, 1, 0, 0], 2: [0, 0, 0, 1], 3: [0]}


def test_many_classes_are_numbered_in_order(spark):
    values = spark.range(150_000).select(F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("v"))
    got = {r["value"]: r["class_id"] for r in encoders.class_index(values.unionAll(values), "v").collect()}
    want = sorted(str(i) for i in range(150_000) if i % 7)
    assert got == {v: i for i, v in enumerate(want)}


def test_diagonal_matrices(spark, odd):
    given = {r["vec_id"]: r["embedding"] for r in read_table(spark, odd, "embeddings").collect()}
    got = {r["vec_id"]: r["matrix"] for r in vectors.diagonal_matrix(spark, odd).collect()}
    assert got.keys() == {k for k, v in given.items() if v is not None and None not in v}
    for k, m in got.items():
        for i, row in enumerate(m):
            assert len(row) == len(given[k])
            assert row[i] == given[k][i] or math.isnan(row[i]) and math.isnan(given[k][i])
            assert not any(row[:i] + row[i + 1 :])


def test_one_hot_columns_replace_the_column(spark, odd):
    records = read_table(spark, odd, "churn_records")
    out = churn.one_hot_columns(spark, odd)
    at = records.columns.index("geography")
    assert out.columns == [*records.columns[:at], "geography_France", "geography_Germany", "geography_Spain", *records.columns[at + 1 :]]
    marks = {"France": (1, 0, 0), "Germany": (0, 1, 0), "Spain": (0, 0, 1)}
    want = sorted(str((*r[:at], *map(float, marks.get(r[at], (-1, 0, 0))), *r[at + 1 :])) for r in records.collect())
    assert sorted(str(tuple(r)) for r in out.collect()) == want


def test_new_lines_are_scored_like_stored_records(spark, sf001):
    """Lines written from stored records get the probabilities of those records."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = churn.usable(churn.distinct_records(spark, sf001))
    fields = [F.lit("n/a"), F.lit("n/a"), F.lit("x"), *[F.col(c).cast("string") for c in records.columns[3:13]], F.lit("")]
    made = records.select(F.lit("made.csv").alias("file_name"), (F.col("row_number") + 1).alias("line_no"), F.concat_ws(",", *fields).alias("line"))
    bad = spark.createDataFrame([("made.csv", -1, "a,b")], made.schema).withColumn("line_no", F.lit(10**9).cast("long"))
    made.unionByName(bad).write.parquet(f"{folder}/churn_lines.parquet")
    for name in ("churn_records", "model_params"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    got = {r["line_no"] - 1: r["probability"] for r in churn.churn_score_new_record(spark, folder, f"{folder}/out").collect()}
    want = {r["row_number"]: r["probability"] for r in churn.churn_predictions(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert [r["reason"] for r in spark.read.parquet(f"{folder}/out/quarantine").collect()] == ["expected 14 fields"]
