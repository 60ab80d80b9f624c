"""Churn model jobs: weighted training, tuning, attribute importance, and refreshing the live model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.functions.losses import binarize, binary_cross_entropy
from loomnet.functions.objectives import Accuracy, BinaryCrossEntropy, Loss, Metric, Precision, Recall
from loomnet.operators import layers as LY
from loomnet.operators import positions, registry
from loomnet.operators import synchronous as SY
from loomnet.operators import training as TR
from loomnet.operators.importance import losses_without
from loomnet.operators.scoring import score
from loomnet.plans import churn
from loomnet.session import materialize, work_dir

CHURNER_WEIGHT = 10.0
RATE = 0.05
STEPS = 50
# Positions of every customer attribute in the feature vector.
ATTRIBUTES = {
    "credit_score": [0], "geography": [1, 2, 3], "gender": [4], "age": [5], "tenure": [6],
    "balance": [7], "products": [8], "has_card": [9], "is_active": [10], "salary": [11],
}


def weighted_network(loss: str | Loss) -> LY.Network:
    """The churn network with another loss."""
    return LY.Network(churn.churn_network().layers, loss, (churn.WIDTH,))


def packed(features: DataFrame, split: str, group: str | None = None) -> DataFrame:
    rows = features.filter(F.col("split") == split).withColumn("y", F.array("label"))
    return SY.pack_samples(rows, "features", "y", churn.WIDTH, 1, group)


def train_weighted(spark: SparkSession, data_dir: str, features: DataFrame, loss: str | Loss, metrics: Sequence[Metric]) -> SY.TrainingRun:
    """Full-batch Adam steps from the saved churn network."""
    run = SY.TrainingRun(churn.saved_params(spark, data_dir), TR.Adam(RATE))
    return SY.train(packed(features, "train"), weighted_network(loss), [run], STEPS, metrics)[0]


def churn_weighted_training(spark: SparkSession, data_dir: str, loss: str | Loss | None = None, metrics: Sequence[Metric] | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Train the churn network with a user loss and report user metrics after every epoch.

    By default a churner counts ten times as much as another customer, so that the network misses
    fewer of them, and precision and recall tell what that costs. Saves the parameters and the history.
    """
    loss, metrics = loss or BinaryCrossEntropy(CHURNER_WEIGHT), metrics or [Precision(), Recall()]
    out = output_dir or work_dir(spark, "weighted_churn")
    run = train_weighted(spark, data_dir, churn.prepared(spark, data_dir, out)[1], loss, metrics)
    TR.write_params(spark, run.params, f"{out}/params")
    history = SY.history_frame(spark, run, metrics)
    SY.write_history_csv(history, f"{out}/history")
    return history


def tune_churn_network(spark: SparkSession, data_dir: str, rates: Sequence[float] = (0.002, 0.01, 0.05, 0.2), folds: int = 5) -> DataFrame:
    """Loss and accuracy of every learning rate by cross-validation, and which one to take.

    All networks (one per rate and fold) train in the same passes over the rows; each then predicts
    the fold it didn't see.
    """
    features = churn.prepared(spark, data_dir)[1].withColumn("fold", F.pmod("row_number", F.lit(folds)))
    samples, start = packed(features, "train", "fold"), churn.saved_params(spark, data_dir)
    runs = [SY.TrainingRun(start, TR.Adam(rate), leave_out=fold) for rate in rates for fold in range(folds)]
    network, accuracy = weighted_network("bce"), Accuracy()
    SY.train(samples, network, runs, STEPS)
    rows = []
    found = SY.evaluate(samples, network, runs, [accuracy])
    for i, rate in enumerate(rates):
        seen = [f for f in found[i * folds : (i + 1) * folds] if f["n"]]
        n = sum(f["n"] for f in seen)
        rows.append((float(rate), n, sum(f["loss"] * f["n"] for f in seen) / n if n else None, sum(f["accuracy"] * f["n"] for f in seen) / n if n else None))
    best = min((loss, rate) for rate, _, loss, _ in rows)[1] if rows and rows[0][1] else None
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "learning_rate double, samples long, loss double, accuracy double, chosen boolean")


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test loss of the weighted churn network with each customer attribute set to its mean."""
    features = churn.prepared(spark, data_dir)[1]
    loss = BinaryCrossEntropy(CHURNER_WEIGHT)
    run = train_weighted(spark, data_dir, features, loss, [])
    base, changed = losses_without(packed(features, "test"), weighted_network(loss), run.params, list(ATTRIBUTES.values()))
    return spark.createDataFrame([(a, base, c) for a, c in zip(ATTRIBUTES, changed, strict=True)], "attribute string, base_loss double, loss double")


def in_file_order(lines: DataFrame, fraction: float) -> DataFrame:
    """Mark the last ``fraction`` of all lines as 'test', in order of file name and line number.

    Lines are numbered within their file; only the table of files is ordered as a whole.
    """
    ranked = materialize(positions.dense_positions(lines, "line_no", ["file_name"], "at", "in_file"), "ordered_lines")
    files = ranked.groupBy("file_name").agg(F.first("in_file").alias("n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = ranked.count()
    first_test = total - positions.tail_count(F.lit(total), fraction)
    split = F.when(F.col("before") + F.col("at") >= first_test, "test").otherwise("train")
    return ranked.join(files, "file_name").withColumn("split", split).drop("at", "in_file", "before")


def refresh_churn_model(spark: SparkSession, data_dir: str, epochs: int = 100, registry_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Retrain with newly exported customers and publish the better of the new and the saved network.

    Both are judged on the last fifth of the exported lines, each with its own encoding. The registry
    gets both versions first; only then does its pointer name the better one.
    """
    out = registry_dir or work_dir(spark, "churn_registry")
    version = f"{out}/versions/{work_dir(spark, 'v').rsplit('/', 1)[1]}"
    columns = [*churn.TYPED, "exited"]
    stored = churn.split_rows(spark, data_dir)
    lines = churn.ingest_customer_csv(spark, data_dir, f"{version}/ingest").dropDuplicates(["file_name", "line_no"])
    lines = in_file_order(lines.filter(F.col("gender").isin(*churn.GENDERS)), 0.2)
    fresh = lines.filter("split = 'train'").select(F.xxhash64("file_name", "line_no").alias("row_key"), *columns)
    rows = materialize(fresh.unionByName(stored.select(F.xxhash64("row_number").alias("row_key"), *columns)).withColumn("split", F.lit("train")), "refresh_rows")

    encoding = churn.fit_encoding(rows)[0]
    train = rows.select("row_key", encoding.scaled(encoding.raw_vector()).alias("features"), F.array(F.col("exited").cast("double")).alias("y"))
    new = TR.fit(train, churn.churn_network(), "features", "y", churn.WIDTH, 1, "row_key", epochs, 64, TR.Adam(0.002), TR.Clip("value", 5.0),
                 "uniform", seed=seed, epochs_per_round=10).params
    models = {"saved": (churn.saved_params(spark, data_dir), churn.fit_encoding(stored)[0]), "new": (new, encoding)}
    test, judged = materialize(lines.filter("split = 'test'").select(*columns), "refresh_test"), {}
    for name, (params, enc) in models.items():
        registry.save_version(spark, f"{version}/{name}", params, enc)
        feats = test.select(enc.scaled(enc.raw_vector()).alias("features"), F.col("exited").cast("double").alias("label"))
        p = F.col("probabilities")[0]
        judged[name] = score(feats, churn.churn_network(), params, "features", churn.WIDTH, ["label"]).agg(
            F.count("*"), F.avg(binary_cross_entropy("label", p)), F.avg((binarize(p) == F.col("label")).cast("double"))).first()
    better = "new" if judged["new"][0] and judged["new"][1] < judged["saved"][1] else "saved"
    registry.publish(spark, out, f"{version}/{better}")
    return spark.createDataFrame([(name, *row, name == better) for name, row in judged.items()], "model string, n_test long, loss double, accuracy double, published boolean")
