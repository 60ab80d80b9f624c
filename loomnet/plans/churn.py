"""Customer churn jobs: CSV ingestion, encoding, scaling, scoring, evaluation, resume.

The churn network is 12 → 6 leaky ReLU → 6 leaky ReLU → 1 sigmoid with binary
cross-entropy. Its 12 inputs are credit score, a one-hot geography over France, Germany
and Spain, gender as a class number, then age, tenure, balance, products, card,
activity and salary, each standard-scaled with training-row statistics.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions.losses import binarize, binary_cross_entropy
from loomnet.operators import encoders as E
from loomnet.operators import layers as LY
from loomnet.operators import positions
from loomnet.operators.params import latest_params, load_params, params_frame
from loomnet.operators.gradients import gradient_rows, sum_tensors
from loomnet.operators.scoring import score
from loomnet.operators.arrowcols import chunks, list_to_matrix
from loomnet.session import materialize, work_dir
from loomnet.sources import csv_text
from loomnet.sources.tables import read_table

# One-hot classes of geography, in this order.
GEOGRAPHY_CLASSES = ["France", "Germany", "Spain"]
GENDERS = ["Female", "Male"]
WIDTH = 12


def churn_network() -> LY.Network:
    return LY.Network(
        [LY.Dense(6, "leaky_relu"), LY.Dense(6, "leaky_relu"), LY.Dense(1, "sigmoid")], loss="bce", input_shape=(WIDTH,)
    )


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """churn_records with repeated rows counted once (copies share row_number)."""
    return read_table(spark, data_dir, "churn_records").dropDuplicates(["row_number"])


def usable(df: DataFrame) -> DataFrame:
    """Rows the network can use: no missing feature or target, and a known gender."""
    need = ["credit_score", "geography", "age", "balance", "salary", "exited"]
    cond = F.col("gender").isin(*GENDERS)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


@dataclass
class ChurnEncoding:
    """Fitted preparation of customer records: class lists and scaler statistics.

    Saved as JSON beside the model so any other table (a stream, a new export) is
    prepared exactly like the training rows.
    """

    geography: list = field(default_factory=lambda: list(GEOGRAPHY_CLASSES))
    gender: list = field(default_factory=lambda: list(GENDERS))
    means: list = field(default_factory=list)
    stds: list = field(default_factory=list)

    def raw_vector(self) -> Column:
        geo = E.one_hot(F.col("geography"), self.geography)
        gender = E.label_code(F.col("gender"), self.gender).cast("double")
        parts = [F.col("credit_score")] + [geo[i] for i in range(len(self.geography))] + [gender] + [
            F.col(c) for c in ["age", "tenure", "balance", "products", "has_card", "is_active", "salary"]
        ]
        return F.array(*[p.cast("double") for p in parts])

    def scaled(self, raw: Column) -> Column:
        return E.standard_scale(raw, self.means, self.stds)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "ChurnEncoding":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "encoding string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnEncoding":
        return cls.from_json(spark.read.json(path).first()["encoding"])


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable distinct records, the last fifth by row_number marked 'test'.

    Several jobs read these rows (class and scaler fits, training, scoring), so the
    de-duplicated rows and then the split are each written once and read back. Numbering
    leaves the rows in a few tasks, so they are dealt out again for the jobs that follow.
    """
    records = materialize(usable(distinct_records(spark, data_dir)), "churn_usable")
    return materialize(positions.holdout_split(records, "row_number", (), 0.2).repartition("row_number"), "churn_split")


def fit_encoding(split: DataFrame) -> tuple[ChurnEncoding, DataFrame]:
    """Fit the gender classes on usable rows and the scaler on the training rows."""
    enc = ChurnEncoding(gender=E.fit_classes(split, "gender"))
    train_raw = split.filter(F.col("split") == "train").select(enc.raw_vector().alias("raw"))
    stats = E.scaler_fit(train_raw, "raw", WIDTH)
    rows = stats.orderBy("pos").collect()
    enc.means = [float(r["mean"]) if r["mean"] is not None else 0.0 for r in rows]
    enc.stds = [float(r["stddev"]) if r["stddev"] is not None else 0.0 for r in rows]
    return enc, stats


def prepared(spark: SparkSession, data_dir: str, output_dir: str | None = None):
    split = split_rows(spark, data_dir)
    enc, _ = fit_encoding(split)
    if output_dir:
        enc.save(spark, f"{output_dir}/encoding")
    feats = split.select(
        "row_number", "split", enc.scaled(enc.raw_vector()).alias("features"), F.col("exited").cast("double").alias("label")
    )
    return enc, feats


def churn_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Encoded, split and scaled 12-value feature vectors with the churn label."""
    out = output_dir or work_dir(spark, "churn_encoding")
    return prepared(spark, data_dir, out)[1]


def churn_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each raw feature position over the training rows."""
    split = split_rows(spark, data_dir)
    enc = ChurnEncoding()
    train_raw = split.filter(F.col("split") == "train").select(enc.raw_vector().alias("raw"))
    return E.scaler_fit(train_raw, "raw", WIDTH)


def churn_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class numbers of the distinct geography and gender values, by UTF-8 byte order."""
    recs = read_table(spark, data_dir, "churn_records")
    parts = [
        E.class_index(recs, c).select(F.lit(c).alias("column_name"), "value", "class_id") for c in ["geography", "gender"]
    ]
    return parts[0].unionByName(parts[1])


def churn_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record's gender replaced by its class number fitted on the whole table."""
    recs = distinct_records(spark, data_dir)
    classes = E.class_index(recs, "gender")
    return recs.select("row_number", F.col("gender").alias("value")).join(classes, "value", "left").select(
        "row_number", F.col("class_id").alias("gender_code"))


def one_hot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with one numeric column per country in the place of geography."""
    return E.one_hot_columns(read_table(spark, data_dir, "churn_records"), "geography", GEOGRAPHY_CLASSES)


def churn_one_hot(spark: SparkSession, data_dir: str, classes: list | None = None) -> DataFrame:
    """Geography one-hot over given classes; unknown or missing values give [-1, 0, …]."""
    cls = classes or GEOGRAPHY_CLASSES
    return distinct_records(spark, data_dir).select(
        "row_number", E.one_hot(F.col("geography"), cls).alias("geography_onehot")
    )


def churn_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns [3, −1) and −1 by position: the raw features and the target."""
    recs = read_table(spark, data_dir, "churn_records")
    feats = positions.select_range(recs, 3, -1)
    target = positions.select_column(recs, -1)
    return recs.select(*feats.columns, *target.columns)


def saved_params(spark: SparkSession, data_dir: str) -> dict:
    """Weights and biases of the saved churn network."""
    return load_params(read_table(spark, data_dir, "model_params"), "churn_dense")


def _scored(spark: SparkSession, data_dir: str, activations: bool = False) -> DataFrame:
    _, feats = prepared(spark, data_dir)
    return score(feats, churn_network(), saved_params(spark, data_dir), "features", WIDTH,
                 ["row_number", "split", "label"], out="act" if activations else "probabilities", activations=activations)


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and its binarized prediction for every usable customer."""
    s = _scored(spark, data_dir)
    p = F.col("probabilities")[0]
    return s.select("row_number", "split", p.alias("probability"), binarize(p).alias("predicted"))


def churn_layer_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer's output of the saved churn network for every usable customer."""
    s = _scored(spark, data_dir, activations=True)
    entries = F.array(*[F.struct(F.lit(i).alias("layer"), F.col(f"act_{i}").alias("activation")) for i in range(3)])
    return s.select("row_number", F.inline(entries))


def _predictions_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir)
    p = F.col("probabilities")[0]
    return s.select("row_number", "split", "label", p.alias("p"), binarize(p).alias("predicted"))


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: samples, binary cross-entropy and accuracy of the saved network."""
    s = _predictions_with_label(spark, data_dir)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(binary_cross_entropy("label", "p")).alias("loss"),
        F.avg((F.col("predicted").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    )


def churn_precision(spark: SparkSession, data_dir: str, metric=None) -> DataFrame:
    """A user metric built from a partial match count and a final step (default: precision).

    ``metric`` is (matches predicate, total predicate, final(matches, total)) over Columns;
    the counts partial-aggregate like any ``count_if``.
    """
    hit, seen, final = metric or (
        (F.col("predicted") == 1) & (F.col("label") == 1.0),
        F.col("predicted") == 1,
        lambda m, t: F.when(t > 0, m / t),
    )
    s = _predictions_with_label(spark, data_dir)
    agg = s.groupBy("split").agg(F.count_if(hit).alias("matches"), F.count_if(seen).alias("total"))
    return agg.select("split", "matches", "total", final(F.col("matches").cast("double"), F.col("total")).alias("precision"))


def churn_frozen_epochs(spark: SparkSession, data_dir: str, epochs: int = 3, batch: int = 64) -> DataFrame:
    """Training epochs with the saved network frozen: per epoch the mean batch loss and the
    accuracy. Frozen weights give every epoch the same values, so one pass computes them."""
    s = _predictions_with_label(spark, data_dir).filter(F.col("split") == "train")
    batched = positions.assign_batches(s, "row_number", batch)
    per_batch = batched.groupBy("batch_id").agg(
        F.avg(binary_cross_entropy("label", "p")).alias("bl"),
        F.count_if(F.col("predicted").cast("double") == F.col("label")).alias("hits"),
        F.count(F.lit(1)).alias("rows"),
    )
    summary = per_batch.agg(F.avg("bl").alias("loss"), (F.sum("hits") / F.sum("rows")).alias("accuracy"))
    return summary.select(F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "loss", "accuracy")


def resume_churn_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rate: float = 0.002,
    clip: float = 5.0, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7,
) -> DataFrame:
    """One more full-batch Adam step of the saved churn network from its checkpoint and
    moments; the new checkpoint (weights and moments) is written beside the old one.

    Gradients are summed per task and added up in Spark; the update itself touches only
    the parameters, on the driver. Rerunning overwrites the same epoch folder.
    """
    mp = read_table(spark, data_dir, "model_params")
    last = latest_params(mp, "churn_dense")
    epoch = int(last.agg(F.max("epoch")).first()[0])
    state = load_params(mp, "churn_dense", names=("w", "b", "mw", "vw", "mb", "vb"))
    params = {k: v for k, v in state.items() if k[1] in ("w", "b")}
    net = churn_network()
    bc = spark.sparkContext.broadcast(params)

    def grads(batch):
        p = bc.value
        n = batch.num_rows
        x = list_to_matrix(batch.column("features"), WIDTH)
        y = batch.column("label").to_numpy(zero_copy_only=False).reshape(-1, 1).astype(np.float64)
        out = {k: np.zeros(v.shape) for k, v in p.items()}
        out[(-1, "_n")] = np.array([n])
        for a, b in chunks(n, 4096):
            g, _ = net.gradients(x[a:b], y[a:b], p)
            for k, v in g.items():
                out[k] += v
        return out

    _, feats = prepared(spark, data_dir)
    train = feats.filter(F.col("split") == "train").select("features", "label")
    total = sum_tensors(gradient_rows(train, grads))
    n = float(total.pop((-1, "_n"))[0])
    t = epoch + 1
    new = {}
    for (layer, name), w in params.items():
        g_sum = total[(layer, name)].reshape(w.shape)
        g = np.clip(g_sum, -clip, clip) / n
        m = b1 * state[(layer, "m" + name)] + (1 - b1) * g
        v = b2 * state[(layer, "v" + name)] + (1 - b2) * g * g
        new[(layer, name)] = w - rate * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        new[(layer, "m" + name)] = m
        new[(layer, "v" + name)] = v
    out = params_frame(spark, new).select(F.lit(t).alias("epoch"), "layer", "name", "shape", "values")
    folder = output_dir or work_dir(spark, "churn_checkpoints")
    out.write.mode("overwrite").parquet(f"{folder}/epoch={t}")
    return spark.read.parquet(f"{folder}/epoch={t}").select(F.lit(t).alias("epoch"), "layer", "name", "shape", "values")


def parse_customer_lines(lines: DataFrame, check_ids: bool = True, check_target: bool = True) -> DataFrame:
    """churn_lines → (file_name, line_no, reason, typed fields…) for every data line."""
    body = lines.filter(F.col("line_no") > 1).withColumn("_line", csv_text.strip_line_end(F.col("line")))
    body = body.filter(F.col("_line") != "")
    rec = csv_text.customer_record(csv_text.csv_fields(F.col("_line")), check_ids, check_target)
    return body.select("file_name", "line_no", "line", rec.alias("r")).select("file_name", "line_no", "line", "r.*")


def ingest_customer_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed customer records from raw export lines; malformed lines are quarantined."""
    out = output_dir or work_dir(spark, "customer_ingest")
    parsed = parse_customer_lines(read_table(spark, data_dir, "churn_lines")).persist()
    parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line").write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    good = parsed.filter(F.col("reason").isNull()).drop("reason", "line")
    good.write.mode("overwrite").parquet(f"{out}/customers")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/customers")


def churn_score_new_record(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn probability of every usable line of customer exports.

    Lines are prepared with the class lists and scaler statistics of the stored customer
    records, so a line's result does not depend on the other lines. Ids and target may hold
    anything. Lines that cannot be scored go to ``quarantine`` with a reason.
    """
    out = output_dir or work_dir(spark, "new_records")
    fit_encoding(split_rows(spark, data_dir))[0].save(spark, f"{out}/encoding")
    enc = ChurnEncoding.load(spark, f"{out}/encoding")
    lines = read_table(spark, data_dir, "churn_lines").dropDuplicates(["file_name", "line_no"])
    parsed = parse_customer_lines(lines, check_ids=False, check_target=False)
    finite = F.forall(enc.raw_vector(), lambda x: F.abs(x) < F.lit(float("inf")))
    reason = F.coalesce(
        "reason", F.when(~F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False)), "gender is not Male or Female"),
        F.when(~finite, "a number is too large"))
    parsed = materialize(parsed.withColumn("reason", reason), "new_records")
    parsed.filter("reason is not null").select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{out}/quarantine")
    feats = parsed.filter("reason is null").select("file_name", "line_no", enc.scaled(enc.raw_vector()).alias("features"))
    scored = score(feats, churn_network(), saved_params(spark, data_dir), "features", WIDTH, ["file_name", "line_no"])
    p = F.col("probabilities")[0]
    return scored.select("file_name", "line_no", p.alias("probability"), binarize(p).alias("predicted"))


def parse_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer fields of each scoring request, with a validity flag."""
    reqs = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    return parse_requests(reqs).drop("reason", "branch", "event_time", "received_at")


TYPED = ["credit_score", "geography", "gender", "age", "tenure", "balance", "products", "has_card", "is_active", "salary"]


def parse_requests(reqs: DataFrame) -> DataFrame:
    """request_id, branch, times, valid, reason and typed fields of each request's record."""
    rec = csv_text.customer_record(
        csv_text.csv_fields(csv_text.strip_line_end(F.col("record"))), check_ids=False, check_target=False
    )
    parsed = reqs.select("request_id", "branch", "event_time", "received_at", rec.alias("r"))
    valid = F.col("r.reason").isNull()
    return parsed.select(
        "request_id", "branch", "event_time", "received_at", valid.alias("valid"), F.col("r.reason").alias("reason"),
        *[F.when(valid, F.col(f"r.{c}")).alias(c) for c in TYPED],
    ).select("request_id", "valid", *TYPED, "reason", "branch", "event_time", "received_at")


_USABLE_SQL = """
distinct_rows AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY row_number) = 1),
usable AS (
  SELECT * FROM distinct_rows
  WHERE credit_score IS NOT NULL AND geography IS NOT NULL AND age IS NOT NULL AND balance IS NOT NULL
    AND salary IS NOT NULL AND exited IS NOT NULL AND gender IN ('Male', 'Female')
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY row_number) - 1 AS pos, count(*) OVER () AS n FROM usable
),
split AS (
  SELECT *, CASE WHEN pos >= n - floor(n * 0.2) THEN 'test' ELSE 'train' END AS split,
    [credit_score::DOUBLE,
     CASE WHEN geography IN ('France', 'Germany', 'Spain') THEN (geography = 'France')::INT ELSE -1 END,
     (geography = 'Germany')::INT, (geography = 'Spain')::INT,
     CASE WHEN gender = 'Male' THEN 1 ELSE 0 END, age, tenure, balance, products, has_card, is_active, salary] AS raw
  FROM ranked
)
"""

CHURN_SCALER_FIT_SQL = "WITH " + _USABLE_SQL + """
SELECT t.i::INTEGER AS pos, avg(raw[t.i + 1]::DOUBLE) AS mean, coalesce(stddev_samp(raw[t.i + 1]::DOUBLE), 0) AS stddev
FROM split, range(12) t(i) WHERE split = 'train' GROUP BY t.i
"""

CHURN_FEATURES_SQL = "WITH " + _USABLE_SQL + """
, stats AS (
  SELECT t.i AS i, avg(raw[t.i + 1]::DOUBLE) AS m, coalesce(stddev_samp(raw[t.i + 1]::DOUBLE), 0) AS s
  FROM split, range(12) t(i) WHERE split = 'train' GROUP BY t.i
), cells AS (
  SELECT row_number, split, exited, i, CASE WHEN s = 0 THEN 0.0 ELSE (raw[i + 1] - m) / s END AS v FROM split, stats
)
SELECT row_number, split, list(v ORDER BY i) AS features, exited::DOUBLE AS label FROM cells GROUP BY row_number, split, exited
"""

CHURN_CLASS_INDEX_SQL = """
SELECT 'geography' AS column_name, value, (row_number() OVER (ORDER BY value) - 1)::INTEGER AS class_id
FROM (SELECT DISTINCT geography AS value FROM churn_records WHERE geography IS NOT NULL)
UNION ALL
SELECT 'gender', value, (row_number() OVER (ORDER BY value) - 1)::INTEGER
FROM (SELECT DISTINCT gender AS value FROM churn_records WHERE gender IS NOT NULL)
"""

CHURN_ONE_HOT_SQL = """
SELECT DISTINCT row_number,
  CASE WHEN geography IN ('France', 'Germany', 'Spain')
       THEN [(geography = 'France')::DOUBLE, (geography = 'Germany')::DOUBLE, (geography = 'Spain')::DOUBLE]
       ELSE [-1.0, 0.0, 0.0] END AS geography_onehot
FROM churn_records
"""

CHURN_LABEL_ENCODE_SQL = """
WITH c AS (SELECT value, (row_number() OVER (ORDER BY value) - 1)::INTEGER AS class_id
           FROM (SELECT DISTINCT gender AS value FROM churn_records WHERE gender IS NOT NULL))
SELECT DISTINCT row_number, class_id AS gender_code FROM churn_records JOIN c ON gender = value
"""

CHURN_FEATURE_COLUMNS_SQL = """
SELECT credit_score, geography, gender, age, tenure, balance, products, has_card, is_active, salary, exited
FROM churn_records
"""
