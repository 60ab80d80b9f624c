"""Allow and block lists for page addresses, held in cascades of Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.schemas import free_names, with_fields
from loomnet.session import collect_bounded, materialize
from loomnet.sources.tables import read_table

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BITS_PER_KEY, PROBES = 12, 4
#: Largest list whose filters go to every task: its first level takes 12 bits a key, 150 MB.
MOST_KEYS = 100_000_000


def url_host(url: Column) -> Column:
    """From after the first :// up to /, ?, # or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, lengths: list[int], most_labels: int) -> Column:
    """Every key a fitting rule could have, the longest host first, then the longest path.

    A key is a host or a parent domain of it, of at most ``most_labels`` labels, and a path prefix of
    one of ``lengths``.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sizes = F.filter(F.array(*[F.lit(n) for n in sorted(lengths, reverse=True)]).cast("array<int>"), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(sizes, lambda n: F.concat(h, F.lit("\n"), F.substring(path, F.lit(1), n)))))


class Cascade:
    """Exact membership for a known universe of keys.

    The first filter holds the listed keys, the second those of the other keys that the first
    one lets through, the third the listed keys that the second lets through, and so on. The
    first filter that a key fails to pass tells which kind it is.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def passes(self, level: int, keys: np.ndarray) -> np.ndarray:
        bits = self.levels[level]
        return np.logical_and.reduce([(bits[p >> 3] >> (p & 7).astype(np.uint8)) & 1 for p in positions(keys, level, len(bits))]).astype(bool)

    def listed(self, keys: np.ndarray) -> np.ndarray:
        answer, left = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in range(len(self.levels)):
            left = left[self.passes(level, keys[left])]
            answer[left] = level % 2 == 0
        return answer


def positions(keys: np.ndarray, level: int, size: int) -> list[np.ndarray]:
    """Bit positions of the keys in a filter of ``size`` bytes; every level has its own."""
    a = keys.view(np.uint64) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    a ^= a >> np.uint64(29)
    step = (a * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
    return [(((a + np.uint64(k) * step) >> np.uint64(11)) % np.uint64(8 * size)).astype(np.int64) for k in range(PROBES)]


def build_cascade(universe: DataFrame) -> Cascade:
    """Build the filters from rows (key long, is_listed boolean) that hold every key once.

    Tasks set the bits of their own keys and the driver joins the filters, whose size depends
    on the list alone. A list of more than ``MOST_KEYS`` keys raises: cut it and the addresses
    by host, and judge each part.
    """
    cascade = Cascade()
    spark = universe.sparkSession
    while True:
        level = len(cascade.levels)
        shared = spark.sparkContext.broadcast(cascade)

        def reached(batches: Iterator[pa.RecordBatch], shared=shared, level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, kind = batch["key"].to_numpy(), np.asarray(batch["is_listed"])
                left = kind == (level % 2 == 0)
                for k in range(level):
                    left[left] = shared.value.passes(k, keys[left])
                yield pa.record_batch([pa.array(keys[left])], names=["key"])

        keys = universe.mapInArrow(reached, "key long")
        count = keys.count()
        if count == 0:
            return cascade
        if count > MOST_KEYS:
            raise ValueError(f"{count} keys are too many for filters that every task holds")
        size = count * BITS_PER_KEY // 8 + 8

        def set_bits(batches: Iterator[pa.RecordBatch], level=level, size=size) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(size, np.uint8)
            for batch in batches:
                for p in positions(batch["key"].to_numpy(), level, size):
                    np.bitwise_or.at(bits, p >> 3, np.left_shift(1, p & 7).astype(np.uint8))
            used = np.flatnonzero(bits)
            yield pa.record_batch([pa.array(used), pa.array(bits[used].astype(np.int32))], names=["at", "bits"])

        rows = keys.mapInArrow(set_bits, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(size, np.uint8)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        cascade.levels.append(bits)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict of each ``url`` under rules (verdict, host, path).

    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    host wins, then the longest path. Without a fitting rule the verdict is ``default`` and
    rule is null, also for addresses that are null or have no ``://``. ``rules`` lists a host
    and path once. Pages are never joined with the list: one cascade per verdict, exact over
    all keys that the pages can ask for, goes to every task.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    lengths = [r[0] for r in collect_bounded(rules.select(F.length("path")).distinct(), 10_000, "lengths of rule paths")]
    most_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    keys = candidate_keys(F.col("host"), F.col("path"), lengths, most_labels)
    verdicts = sorted(r[0] for r in collect_bounded(rules.select("verdict").distinct(), 100, "verdicts"))
    listed = rules.select(F.xxhash64(F.concat("host", F.lit("\n"), "path")).alias("key"), "verdict")
    asked = pages.select(F.explode(keys).alias("text")).select(F.xxhash64("text").alias("key")).distinct()
    universe = materialize(asked.join(listed, "key", "left"), "url_keys")
    cascades = {v: build_cascade(universe.select("key", (F.coalesce(F.col("verdict"), F.lit("")) == v).alias("is_listed"))) for v in verdicts}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = batch[hash_column], batch[key_column].flatten()
            flat = lists.flatten().to_numpy()
            best = np.full(len(batch), len(flat), np.int64)
            verdict = np.full(len(batch), default, object)
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            for name, cascade in shared.value.items():
                hits = np.flatnonzero(cascade.listed(flat))
                row, first = np.unique(owner[hits], return_index=True)
                better = hits[first] < best[row]
                best[row[better]], verdict[row[better]] = hits[first][better], name
            rule = texts.take(pa.array(best, mask=best == len(flat)))
            kept = [batch[c] for c in batch.schema.names if c not in (key_column, hash_column)]
            yield pa.RecordBatch.from_arrays([*kept, rule, pa.array(verdict, pa.string())], names=out.names)

    out = with_fields(pages, "rule string, verdict string")
    key_column, hash_column = free_names(pages, "keys", "hashes")
    judged = pages.withColumn(key_column, keys).withColumn(hash_column, F.transform(key_column, lambda k: F.xxhash64(k))).mapInArrow(run, out)
    return judged.withColumn("rule", F.translate("rule", "\n", ""))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
