"""Column expressions, encoders and positional operators on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from loomnet.functions import losses as L
from loomnet.functions import vectors as V
from loomnet.operators import encoders as E
from loomnet.operators import matrices as M
from loomnet.operators import positions as P
from loomnet.sources import csv_text


def test_clamp_and_ieee_rules(spark):
    df = spark.createDataFrame([([-7.0, -2.0, 7.0, float("nan"), None],)], "v array<double>")
    row = df.select(
        F.transform("v", lambda x: V.clamp(x, -5, 5)).alias("c"),
        F.transform("v", lambda x: V.ieee_div(x, F.lit(0.0))).alias("d"),
        F.transform("v", V.ieee_ln).alias("l"),
    ).first()
    assert row["c"][:3] == [-5.0, -2.0, 5.0] and math.isnan(row["c"][3]) and row["c"][4] is None
    assert row["d"][:3] == [-math.inf, -math.inf, math.inf] and math.isnan(row["d"][3])
    assert math.isnan(row["l"][0]) and math.isnan(row["l"][1]) and row["l"][2] == pytest.approx(math.log(7))
    assert math.isnan(row["l"][3]) and row["l"][4] is None


def test_global_norm_clip(spark):
    df = spark.createDataFrame([(0, [3.0]), (1, [4.0])], "k int, v array<double>")
    rows = M.clip_global_norm(df, "v", 1.0).orderBy("k").collect()
    assert [r["clipped"][0] for r in rows] == pytest.approx([0.6, 0.8])


def test_argmax_binarize_and_cross_entropy(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0], 0.5)], "v array<double>, p double")
    row = df.select(L.first_argmax("v").alias("a"), L.binarize("p").alias("b"),
                    L.array_cross_entropy_sum(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.5), F.lit(0.5))).alias("ce")).first()
    assert row["a"] == 1 and row["b"] == 0
    assert row["ce"] / 2 == pytest.approx(math.log(2) / 2)


def test_class_index_sorts_numbers_numerically(spark):
    df = spark.createDataFrame([(2,), (10,), (1,), (2,)], "v int")
    rows = {r["value"]: r["class_id"] for r in E.class_index(df, "v").collect()}
    assert rows == {1: 0, 2: 1, 10: 2}


def test_one_hot_unseen_and_scaler_constant(spark):
    df = spark.createDataFrame([("z",), ("b",), (None,)], "g string")
    got = [r[0] for r in df.select(E.one_hot(F.col("g"), ["a", "b", "c"])).collect()]
    assert got == [[-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [-1.0, 0.0, 0.0]]
    vec = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "v array<double>")
    stats = {r["pos"]: r for r in E.scaler_fit(vec, "v", 2).collect()}
    assert stats[0]["stddev"] == pytest.approx(1.0) and stats[1]["stddev"] == 0.0
    scaled = vec.select(E.standard_scale(F.col("v"), [2.0, 5.0], [1.0, 0.0]).alias("s")).collect()
    assert [r["s"] for r in scaled] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_holdout_and_batches(spark):
    ten = spark.range(10).withColumn("g", F.lit("a"))
    four = spark.range(100, 104).withColumn("g", F.lit("b"))
    split = P.holdout_split(ten.unionByName(four), "id", ["g"], 0.25).groupBy("g", "split").count().collect()
    counts = {(r["g"], r["split"]): r["count"] for r in split}
    assert counts == {("a", "train"): 8, ("a", "test"): 2, ("b", "train"): 3, ("b", "test"): 1}
    split2 = P.holdout_split(four, "id", ["g"], 0.2).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split2} == {"train": 4}
    sizes = P.assign_batches(ten, "id", 4).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in sizes] == [4, 4, 2]


def test_dense_positions_spread_over_many_buckets(spark):
    df = spark.range(0, 5000, 3).withColumn("g", (F.col("id") % 2).cast("int"))
    ranked = P.dense_positions(df, "id", ["g"], rows_per_bucket=100).collect()
    for g in (0, 1):
        ids = sorted(r["id"] for r in ranked if r["g"] == g)
        pos = {r["id"]: r["pos"] for r in ranked if r["g"] == g}
        assert [pos[i] for i in ids] == list(range(len(ids)))


def test_ranges_count_from_the_end_and_clamp():
    assert P.resolve_range(1, -1, 5) == (1, 4)
    assert P.resolve_range(-2, 0, 5) == (3, 5)
    assert P.resolve_range(3, 99, 5) == (3, 5)


def test_csv_fields_and_customer_record(spark):
    # Made-up export lines for the test, covering quoting and common defects.
    lines = [
        '71,9007199254740993,"Okoro, ""Bea""",512,Spain,Female,63,1,0,1,0,1,38400.5,0\r',
        "72,405,Varga,n/a,Germany,Male,29,9,7310.25,4,1,0,122000,0",
        "73,406,Varga,688,Germany,Male, 29 ,9,7310.25,4,1,0,122000,1,",
        "74,407,Varga,688,Germany",
        ",408,Varga,688,Germany,Male,29,9,7310.25,4,1,0,122000,1",
        "76,409,Varga,12d,Germany,Male,29,9,7310.25,4,1,0,122000,1",
        "77,410,Varga,688,Germany,Male,29,9,7310.25,4,1,0,122000,99999999999",
        f'78,411,"{"x," * 50_000}",688,Germany,Male,29,9,7310.25,4,1,0,122000,1',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rec = csv_text.customer_record(csv_text.csv_fields(csv_text.strip_line_end(F.col("line"))))
    rows = df.select(rec.alias("r")).select("r.*").collect()
    assert rows[0]["reason"] is None and rows[0]["surname"] == 'Okoro, "Bea"' and rows[0]["customer_id"] == 9007199254740993 and rows[0]["exited"] == 0
    assert rows[1]["reason"] is not None
    assert rows[2]["reason"] == "expected 14 fields"
    assert rows[4]["reason"] == "row number or customer id is not a number"
    assert rows[5]["reason"] == "field credit_score is not a number"
    assert rows[6]["reason"] == "target is not 0 or 1"
    assert rows[7]["reason"] is None and len(rows[7]["surname"]) == 100_000
    assert rows[3]["reason"] == "expected 14 fields"


def test_cast_columns_strict_and_lenient(spark):
    from loomnet.sources import csv_text

    df = spark.createDataFrame([(" 3.5 ", 2, "a"), ("n/a", None, "b"), ("-1e3", 7, "c")], "x string, n int, s string")
    lenient = csv_text.cast_columns(df, ["x", "n"], strict=False).collect()
    assert [(r["x"], r["n"], r["s"]) for r in lenient] == [(3.5, 2.0, "a"), (None, None, "b"), (-1000.0, 7.0, "c")]
    ok = csv_text.cast_columns(df.filter("s != 'b'"), ["x"], "float").collect()
    assert [r["x"] for r in ok] == [3.5, -1000.0]
    with pytest.raises(Exception):
        csv_text.cast_columns(df, ["x"]).collect()
