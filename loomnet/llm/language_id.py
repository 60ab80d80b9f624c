"""Language identification: the family first, then one language of the family."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.schemas import with_fields
from loomnet.session import collect_bounded
from loomnet.sources.tables import read_table

#: Families of language codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FEATURES = 1 << 12
SLICE_ROWS = 1024


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit vectors of hashed letter trigrams, one row per text; case, digits and signs of
    ASCII do not count."""
    fold = np.full(256, 32, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    letters = fold[data]
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    if len(letters) < 3:
        return out
    grams = ((letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)).astype(np.int64)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        if b - a >= 3:
            out[i] = np.bincount(grams[a : b - 2], minlength=FEATURES)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def separator(rows: np.ndarray, sign: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge, both classes alike)."""
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(x.dtype)
    w, speed = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ w))
        speed = 0.9 * speed + x.T @ (2 * share * slack * sign) - penalty * w
        w += 0.2 * speed
    return w


class Duels:
    """One-versus-one machines over some classes; most wins decide, then the summed margins."""

    def __init__(self, classes: list[str], labels: np.ndarray, rows: np.ndarray):
        self.classes, self.pairs = classes, list(combinations(range(len(classes)), 2))
        self.weights = np.zeros((rows.shape[1] + 1, len(self.pairs)), np.float32)
        for k, (i, j) in enumerate(self.pairs):
            two = np.isin(labels, [classes[i], classes[j]])
            self.weights[:, k] = separator(rows[two], np.where(labels[two] == classes[i], 1, -1).astype(np.float32))

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class and, from 0 to 1, how clearly it won its closest duel."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        wins, closest = np.zeros((len(rows), len(self.classes))), np.full((len(rows), len(self.classes)), 9.0)
        for k, (i, j) in enumerate(self.pairs):
            for c, m in ((i, margins[:, k]), (j, -margins[:, k])):
                wins[:, c] += (m > 0) + np.tanh(m) / (4 * len(self.classes))
                closest[:, c] = np.minimum(closest[:, c], m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(rows)), best]))


class LanguageModel:
    """A machine for the families and one for the languages of each family."""

    def __init__(self, languages: np.ndarray, rows: np.ndarray, families: dict[str, list[str]]):
        of = {code: name for name, codes in families.items() for code in codes}
        family = np.array([of.get(x, x) for x in languages], object)
        self.first = Duels(sorted(set(family)), family, rows)
        self.then = [Duels(sorted(set(languages[family == f])), languages[family == f], rows[family == f]) for f in self.first.classes]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.first.decide(rows)
        language = np.empty(len(rows), object)
        for f, duels in enumerate(self.then):
            at = np.flatnonzero(family == f)
            best, clear = duels.decide(rows[at])
            language[at], score[at] = np.array(duels.classes, object)[best], np.minimum(score[at], clear)
        return language, score


def fit_languages(labelled: DataFrame, families: dict[str, list[str]] = FAMILIES, per_language: int = 1000) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language, chosen by a hash of doc_id.

    ``labelled`` has doc_id, text and lang; rows without text or lang do not count. Returns
    None if no row is left. At most 1,000 languages are accepted.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    counts = collect_bounded(labelled.groupBy("lang").count(), 1000, "languages")
    if not counts:
        return None
    share = F.create_map(*[x for r in counts for x in (F.lit(r["lang"]), F.lit(min(1.0, per_language / r["count"])))])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_slices(batch["text"], most_rows=SLICE_ROWS):
                rows = text_features(data, offsets)
                yield pa.record_batch([batch["lang"].slice(row, len(rows)), pa.array([r.tobytes() for r in rows], pa.binary())], names=["lang", "features"])

    sample = chosen.select("text", "lang").mapInArrow(features, "lang string, features binary").toArrow()
    if not len(sample):
        return None
    rows = np.frombuffer(b"".join(x.as_buffer() for x in sample["features"]), np.float32).reshape(len(sample), -1)
    return LanguageModel(np.array(sample["lang"].to_pylist(), object), rows, families)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) of every whole ``text``.

    A null text or one without letters gets ``und`` and 0, as does every text without a model.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textscan.text_slices(batch["text"], most_rows=SLICE_ROWS):
                language, score = shared.value.predict(text_features(data, offsets))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(language)).columns, pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                                 names=schema.names)

    schema = with_fields(docs, "lang_pred string, score double")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise("und"), "score": F.when(known, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit_languages(docs.filter("not held_out").select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
