"""Mine hard negatives: for an anchor and a close row of its label, the closest rows of other labels.

Rows are indexed by an inverted multi-index. Two codebooks split the space into halves, and a pair
of their codes is a cell. For an anchor, the best score within a code is at most its product with the
code's centre plus its length times the code's radius; the sum over both halves bounds a cell.
A heap walks the pairs by falling bound and stops once the rows found so far can't be beaten.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.llm.fingerprints import runs
from loomnet.session import materialize
from loomnet.sources.tables import read_table

SAMPLE_ROWS = 20_000
CODES = 16
ANCHORS = 10_000
VISIT_ROWS = 512
SLACK = 1e-9


def matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole numbers floor(scale * x) of a list column; shorter vectors end in zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * np.asarray(column.flatten(), np.float64))
    return out


def codebook(points: np.ndarray, seed: int, rounds: int = 10) -> np.ndarray:
    """Centres of at most ``CODES`` clusters of the sampled half vectors (Lloyd's k-means)."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:CODES]]
    for _ in range(rounds):
        code = nearest(points, centres)
        centres = np.stack([points[code == c].mean(axis=0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def build_index(rows: DataFrame, width: int, scale: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows with their cell, dealt out and sorted by cell, and the two codebooks.

    The codebooks are fitted to a sample of ``SAMPLE_ROWS`` rows; every row is indexed. Rows of one
    cell are told apart by id, so a cell with a large part of all rows covers many partitions.
    """
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    half, points = -(-width // 2), matrix(sample, width, scale)
    books = [codebook(points[:, :half], 1), codebook(points[:, half:], 2)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"], width, scale)
            codes = [pa.array(nearest(part, book), pa.int32()) for part, book in zip((points[:, :half], points[:, half:]), books, strict=True)]
            yield pa.RecordBatch.from_arrays([*codes, *batch.columns], names=["code1", "code2", *batch.schema.names])

    coded = rows.mapInArrow(assign, f"code1 int, code2 int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}")
    keys = ["code1", "code2", "vec_id"]
    return materialize(coded.repartitionByRange(*keys).sortWithinPartitions(*keys), "vector_cells"), books


class Cells:
    """A batch of indexed rows, and the way through its cells for any anchor."""

    def __init__(self, batch: pa.RecordBatch, width: int, scale: int, books: list[np.ndarray]) -> None:
        self.points = matrix(batch["vector"], width, scale)
        self.ids, self.labels = np.asarray(batch["vec_id"]), np.asarray(batch["label"])
        codes = [np.asarray(batch[name]).astype(np.int64) for name in ("code1", "code2")]
        starts, sizes = runs(codes[0] * CODES + codes[1])
        self.cells = {(int(codes[0][s]), int(codes[1][s])): np.arange(s, s + n) for s, n in zip(starts, sizes, strict=True)}
        half, self.halves = -(-width // 2), []
        for part, code, book in zip((slice(None, half), slice(half, None)), codes, books, strict=True):
            present = np.unique(code)
            away = np.sqrt(((self.points[:, part] - book[code]) ** 2).sum(axis=1))
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, away)
            self.halves.append((part, present, book[present], radius[present]))

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For both halves: the best half score that each code allows each anchor."""
        out = []
        for part, _, centres, radius in self.halves:
            a = anchors[:, part]
            exact = a @ centres.T + np.sqrt((a**2).sum(axis=1))[:, None] * radius
            out.append(exact + SLACK * np.abs(exact) + SLACK)
        return out

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows of the cells by falling bound, some hundred at a time, with the bound of what is left."""
        one, two = np.argsort(-first), np.argsort(-second)
        codes1, codes2 = self.halves[0][1], self.halves[1][1]
        heap, held, n = [(-first[one[0]] - second[two[0]], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[one[i]] - second[two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-first[one[i + 1]] - second[two[0]], i + 1, 0))
            rows = self.cells.get((int(codes1[one[i]]), int(codes2[two[j]])))
            if rows is not None:
                held.append(rows)
                n += len(rows)
            if n >= VISIT_ROWS or not heap and held:
                yield np.concatenate(held), -heap[0][0] if heap else -np.inf
                held, n = [], 0


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def close_rows(cells: Cells, anchor: np.ndarray, own: tuple, bounds: tuple, most: int, known: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best rows of the anchor's label, with those ``known`` from other batches."""
    (anchor_id, label), (scores, ids) = own, known
    for rows, left in cells.visit(*bounds):
        rows = rows[(cells.labels[rows] == label) & (cells.ids[rows] != anchor_id)]
        scores, ids = best(np.r_[scores, cells.points[rows] @ anchor], np.r_[ids, cells.ids[rows]], most)
        if len(scores) == most and scores[-1] > left:
            break
    return scores, ids


def in_windows(cells: Cells, anchor: np.ndarray, label: int, bounds: tuple, most: int, known: dict, percent: int) -> None:
    """Improve ``known``: by positive score, the ``most`` best rows of other labels within its window."""
    for rows, left in cells.visit(*bounds):
        rows = rows[cells.labels[rows] != label]
        scores, ids, certified = cells.points[rows] @ anchor, cells.ids[rows], True
        for top, (held, held_ids) in known.items():
            fits = (scores <= top) & (100 * scores >= percent * top)
            known[top] = held, held_ids = best(np.r_[held, scores[fits]], np.r_[held_ids, ids[fits]], most)
            certified &= 100 * left < percent * top or (len(held) == most and held[-1] > left)
        if certified:
            break


def per_task(index: DataFrame, shared, books: list[np.ndarray], scale: int, search, result: str) -> DataFrame:
    """Run ``search`` over every batch of cells with what it knows so far of each anchor.

    ``shared`` holds anchor ids, labels, vectors and what is known of each at first. Each task returns
    what it knows at its end: (anchor, first key, id, score) rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, start = shared.value
        known = [dict(k) for k in start]
        width = vectors.shape[1]
        step = max(256, (1 << 22) // width)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                cells = Cells(batch.slice(i, step), width, scale, books)
                first, second = cells.bounds(vectors)
                for a in range(len(ids)):
                    search(cells, vectors[a], (ids[a], labels[a]), (first[a], second[a]), known[a])
        rows = [(ids[a], top, n, s) for a, found in enumerate(known) for top, (scores, held) in found.items() for s, n in zip(scores, held, strict=True)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], names=[f.split()[0] for f in result.split(", ")])

    return index.mapInArrow(run, result)


def first_rows(df: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest score, ties by id, and their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return df.withColumn("rank", rank).filter(F.col("rank") <= most)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the ``anchors`` among all ``rows`` (both: vec_id, label, vector).

    Components count as floor(scale * x), so that scores, inner products, are whole numbers. An anchor's
    positives are the best other rows of its label. For each, the result has the best rows of other
    labels that reach ``percent`` of the positive's score but not more than all of it. Equal scores go
    by vec_id; repeated vectors are rows of their own. Rows whose label or vector is null, or whose
    vector holds null, NaN or infinity, must be left out by the caller.

    Anchors are sent to all tasks in groups of ``ANCHORS``; a task goes through its own cells.
    """
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    groups = -(-anchors.count() // ANCHORS)
    if not width or not groups:
        return rows.sparkSession.createDataFrame([], result)
    index, books = build_index(rows.select("vec_id", "label", "vector"), width, scale)
    nothing, found, context = (np.zeros(0), np.zeros(0, np.int64)), None, rows.sparkSession.sparkContext

    def closest(cells: Cells, anchor: np.ndarray, own: tuple, bounds: tuple, known: dict) -> None:
        scores, ids = known[0]
        if len(scores) < positives or scores[-1] <= bounds[0].max() + bounds[1].max():
            known[0] = close_rows(cells, anchor, own, bounds, positives, (scores, ids))

    def hardest(cells: Cells, anchor: np.ndarray, own: tuple, bounds: tuple, known: dict) -> None:
        if known:
            in_windows(cells, anchor, own[1], bounds, negatives, known, percent)

    for group in range(groups):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).select("vec_id", "label", "vector").toArrow().combine_chunks()
        ids = np.asarray(part["vec_id"])
        sent = (ids, np.asarray(part["label"]), matrix(part["vector"].combine_chunks(), width, scale))
        near = per_task(index, context.broadcast((*sent, [{0: nothing}] * len(ids))), books, scale, closest, "anchor_id long, none long, positive_id long, positive_score long")
        near = materialize(first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("none", "rank"), "positives")
        tops = near.select("anchor_id", "positive_score").distinct().toArrow()  # a few rows per anchor of the group
        start: dict[int, dict] = {i: {} for i in ids.tolist()}
        for anchor, top in zip(tops["anchor_id"].to_pylist(), tops["positive_score"].to_pylist(), strict=True):
            if top >= 0:  # no score fits the window of a negative one
                start[anchor][top] = nothing
        hard = per_task(index, context.broadcast((*sent, [start[i] for i in ids.tolist()])), books, scale, hardest, "anchor_id long, positive_score long, negative_id long, negative_score long")
        hard = first_rows(hard, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
        one = near.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        found = one if found is None else found.unionByName(one)
    return found


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; the label of every seventh row is shifted by one."""
    rows = read_table(spark, data_dir, "embeddings").filter("label is not null and embedding is not null")
    rows = rows.filter(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.cast("long").alias("label"), F.col("embedding").alias("vector"))
    return mine(rows, rows.filter(F.col("vec_id") % 100 == 0))
