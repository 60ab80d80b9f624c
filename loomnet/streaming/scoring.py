"""Scoring a stream of customer records with the saved churn network.

``readStream`` over the request files → drop retried deliveries by request_id → parse the CSV
record → quarantine what cannot be scored → prepare features with the saved encoding →
score in an Arrow map → append to a result table. Each micro-batch writes to its own
``batch=N`` folder in overwrite mode, so a restart from the checkpoint replays a batch without
duplicating or losing requests. Nothing is dropped for lateness, so the state holds every request
id; Spark keeps it in RocksDB, on the executors' disks, not in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.functions.losses import binarize, binary_cross_entropy
from loomnet.operators.scoring import score
from loomnet.plans import churn
from loomnet.session import work_dir
from loomnet.sources import csv_text
from loomnet.sources.tables import read_table


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def score_stream(
    spark: SparkSession,
    requests_dir: str,
    encoding: "churn.ChurnEncoding",
    params: dict,
    output_dir: str,
    max_files_per_trigger: int = 100,
    file_glob: str = "*.parquet",
):
    """Start the scoring stream over the Parquet files of ``requests_dir`` matching
    ``file_glob`` with an available-now trigger, and wait for it to finish."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(requests_dir).schema
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob).parquet(requests_dir)
        .dropDuplicates(["request_id"])  # no watermark: a late request still counts
    )
    parsed = churn.parse_requests(stream)
    ok = F.col("valid") & F.col("gender").isin(*churn.GENDERS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        feats = batch.filter(ok).select("request_id", "branch", "event_time", encoding.scaled(encoding.raw_vector()).alias("features"))
        scored = score(feats, churn.churn_network(), params, "features", churn.WIDTH, ["request_id", "branch", "event_time"])
        p = F.col("probabilities")[0]
        scored.select("request_id", "branch", "event_time", p.alias("probability"), binarize(p).alias("predicted")).write.mode(
            "overwrite").parquet(f"{output_dir}/results/batch={batch_id}")
        batch.filter(~F.coalesce(ok, F.lit(False))).select(
            "request_id", "branch", "event_time", F.coalesce(F.col("reason"), F.lit("gender is not Male or Female")).alias("reason"),
        ).write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    parsed.writeStream.foreachBatch(write).option("checkpointLocation", f"{output_dir}/_checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def score_request_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final result of scoring the request stream: one row per scored request."""
    from loomnet.operators.params import load_params

    out = output_dir or work_dir(spark, "score_stream")
    enc, _ = churn.fit_encoding(churn.split_rows(spark, data_dir))
    enc.save(spark, f"{out}/encoding")
    params = load_params(read_table(spark, data_dir, "model_params"), "churn_dense")
    table = f"{data_dir.rstrip('/')}/score_requests.parquet"
    if _is_folder(spark, table):
        score_stream(spark, table, enc, params, out)
    else:
        score_stream(spark, data_dir, enc, params, out, file_glob="score_requests.parquet")
    return spark.read.parquet(f"{out}/results").select("request_id", "branch", "event_time", "probability", "predicted")


def daily_branch_churn_risk(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per branch and UTC day of event time: scored requests, predicted churners, mean probability."""
    scored = score_request_stream(spark, data_dir, output_dir)
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp(F.col("event_time"), session_tz))  # the UTC calendar date
    return scored.groupBy("branch", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("predicted") == 1).alias("churners"),
        F.avg("probability").alias("mean_probability"),
    )


def churn_score_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per month of the requests: how the churn scores compare with what the customers did.

    A request's customer is the second field of its record. A customer's outcome is that of the latest
    stored row that has one; requests of customers without an outcome are counted, but not judged.
    """
    scored = score_request_stream(spark, data_dir, output_dir)
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    customer = F.trim(F.get(csv_text.csv_fields(csv_text.strip_line_end(F.col("record"))), F.lit(1)))
    outcomes = read_table(spark, data_dir, "churn_records").filter("exited is not null").groupBy(F.col("customer_id").cast("string").alias("customer")).agg(
        F.max_by("exited", "row_number").cast("double").alias("outcome"))
    judged = scored.join(requests.select("request_id", customer.alias("customer")), "request_id").join(outcomes, "customer", "left")
    day = F.to_date(F.to_utc_timestamp("event_time", spark.conf.get("spark.sql.session.timeZone")))
    known = F.col("outcome").isNotNull()
    return judged.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("requests"), F.count_if(known).alias("known"), F.avg("outcome").alias("churn_share"),
        F.avg(F.when(known, F.col("probability"))).alias("mean_probability"),
        F.avg(F.when(known, binary_cross_entropy("outcome", "probability"))).alias("loss"),
        F.avg(F.when(known, (F.col("predicted") == F.col("outcome")).cast("double"))).alias("accuracy"),
    )
