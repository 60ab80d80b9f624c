"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.session import materialize
from loomnet.sources.tables import read_table

BUCKETS = 1 << 14


def token_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens and token pairs of a slice, and the text of each.

    Tokens are runs of letters and digits, or of other signs; white space parts them. All
    pairs of equal tokens are one n-gram: a word said again and again is a trait of its own.
    """
    kind = np.full(256, 1, np.int8)
    kind[[9, 10, 11, 12, 13, 32]] = 0
    kind[48:58] = kind[65:91] = kind[97:123] = kind[128:] = 2
    kinds = kind[data]
    change = np.ones(len(data), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    edges = np.flatnonzero(change)
    token = kinds[edges] > 0
    starts, ends = edges[token], np.append(edges[1:], len(data))[token]
    hashes = textscan.span_hashes(textscan.running_sums(textscan.byte_weights(5)[data]), starts, ends)
    firsts = np.searchsorted(starts, offsets)
    owner = textscan.owners(firsts)
    two = textscan.inside_one_text(firsts, 2)
    pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(0), textscan.window_hashes(hashes, 2))[two] if len(hashes) > 1 else hashes[:0]
    grams = np.r_[hashes, pairs] % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.r_[owner, owner[: len(two)][two]]


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in textscan.text_slices(batch["text"]):
                total += np.bincount(token_grams(data, offsets)[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of the n-gram probabilities in the target text over those in the raw text."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def score_texts(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """doc_id and log_weight: the summed log ratio of the n-grams of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_slices(batch["text"]):
                grams, owner = token_grams(data, offsets)
                weight = np.bincount(owner, shared.value[grams], len(offsets) - 1)
                yield pa.record_batch([batch["doc_id"].slice(row, len(weight)), pa.array(weight)], names=["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, log_weight double")


def best_cut(scored: DataFrame) -> float:
    """The log weight that best parts good from bad labelled rows (log_weight, good)."""
    steps = [i / 1000 for i in range(1001)]
    rows = scored.groupBy("good").agg(F.percentile_approx("log_weight", steps, 100_000).alias("at")).collect()
    at = {r["good"]: np.array(r["at"]) for r in rows}
    if len(at) < 2:
        return -np.inf
    cuts = np.union1d(at[True], at[False])
    kept, passed = (1 - np.searchsorted(at[k], cuts) / 1001 for k in (True, False))
    best = 2 * kept - passed  # losing a good document weighs twice
    near = np.flatnonzero(best >= best.max() - 0.002)  # cuts that part equally well: take the middle
    return float((cuts[near[0]] + cuts[max(near[0] - 1, 0)]) / 2)


def gumbel_top(weights: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, each in proportion to exp(log_weight).

    The rows with the largest log_weight plus Gumbel noise are such a sample. The noise comes
    from a hash of doc_id and ``seed``, so a task that runs again draws the same. All rows
    surely above the last place are taken by a filter, and only those near it are sorted.
    """
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = materialize(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(even))), "sample_keys")
    total = keyed.count()
    if size >= total:
        return keyed.drop("key")
    accuracy = 10_000
    rank, slack = 1 - size / total, 3 / accuracy
    low, high = keyed.agg(F.percentile_approx("key", [max(0.0, rank - slack), min(1.0, rank + slack)], accuracy)).first()[0]
    above = keyed.filter(F.col("key") > high)
    rest = keyed.filter(F.col("key").between(low, high)).orderBy(F.desc("key"), "doc_id").limit(max(0, size - above.count()))
    return above.unionByName(rest).drop("key")


def select_quality(docs: DataFrame, labels: DataFrame, seed: int = 0, most_good: int = 20_000) -> DataFrame:
    """The documents that importance resampling keeps: doc_id and log_weight.

    ``labels`` has doc_id and quality (1 good, 0 bad, else ignored). One n-gram model comes
    from about ``most_good`` of the good documents, whose ids go to every task, one from all. The sample is as large as the number of documents
    beyond the weight that best parts good from bad labelled ones, so only documents near that
    weight are left to chance. Texts without tokens weigh 0. Without labels of both kinds, all
    documents are kept.
    """
    labelled = labels.filter("quality in (0, 1)").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    good = labelled.filter("good").select("doc_id")
    share = min(1.0, most_good / max(1, good.count()))
    good = good.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    good = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id")
    weights = materialize(score_texts(docs, log_ratio(gram_counts(good), gram_counts(docs))), "log_weights")
    cut = best_cut(weights.join(labelled, "doc_id"))
    return gumbel_top(weights, weights.filter(F.col("log_weight") >= F.lit(cut)).count(), seed)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents worth keeping by their likeness to those labelled good."""
    return select_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
