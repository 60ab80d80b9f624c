"""Prepare documents for language-model training: from raw documents to token ids.

Every stage is a function (spark, docs, data_dir) -> DataFrame that works on all documents the
stage before it kept. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.contamination import contaminated
from loomnet.llm.line_dedup import remove_repeated_lines
from loomnet.llm.ngram_join import similar_documents
from loomnet.llm.quality import select_quality
from loomnet.llm.sentencepieces import default_model, encode_documents
from loomnet.session import materialize
from loomnet.sources.tables import read_table


def _pick(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id is (left_semi) or is not (left_anti) in the one column of ``ids``."""
    ids = ids.toDF("picked_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["picked_id"]), how)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return _pick(docs, select_quality(docs, read_table(spark, data_dir, "labels")).select("doc_id"), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occurred before; those that lose all their words go."""
    left = remove_repeated_lines(docs).filter("n_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group that shares most of its word 5-grams."""
    others = similar_documents(docs).filter("component_id <> doc_id").select("doc_id")
    return _pick(docs, others, "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return _pick(docs, leaks.select("doc_id").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and its text as decoding gives it back."""
    return encode_documents(docs, default_model()).drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
