"""Near-duplicate embeddings: spherical k-means cells, cosine products in blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.components import components
from loomnet.llm.schemas import with_fields
from loomnet.llm.textscan import mix
from loomnet.session import materialize
from loomnet.sources.tables import read_table

SAMPLE_PER_CELL = 20
LEAST_CELLS = 12
CELL_SIZE = 4096
SLICE = 1024
ROUNDING = 1e-9


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: no null, no empty or zero vector, only finite parts."""
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(parts.isNotNull() & finite & F.exists(parts, lambda x: x != 0))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A matrix of the lists, each scaled to length one in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def spherical_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centres by k-means with cosine similarity; an empty cell keeps its centre."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    return centres


def nearest_cells(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The home cell of every unit row."""
    return (rows @ centres.T).argmax(axis=1)


def reachable_cells(rows: np.ndarray, centres: np.ndarray, threshold: float) -> np.ndarray:
    """Which cells can hold a vector whose cosine with a unit row is at least ``threshold``.

    Such a vector y lies within r = sqrt(2 - 2 threshold) of the row x. If its home is the cell
    c and that of x is h, then y.(h - c) <= 0 and so x.(h - c) <= r |h - c|.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (centres[home] @ centres.T), 0))
    reach = math.sqrt(max(2 - 2 * threshold, 0))
    return near[np.arange(len(rows)), home][:, None] - near <= reach * apart + ROUNDING


def in_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every vector with its home cell: column ``cell``."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                if (part["embedding"].value_lengths().to_numpy() != shared.value.shape[1]).any():
                    raise ValueError("embeddings of different lengths cannot be compared")
                cells = nearest_cells(unit_rows(part["embedding"]), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.int32())], names=[*part.schema.names, "cell"])

    return vectors.mapInArrow(run, with_fields(vectors, "cell int"))


def with_meetings(placed: DataFrame, centres: np.ndarray, blocks: np.ndarray, threshold: float) -> DataFrame:
    """Every vector with its block and all blocks that it has to meet: ``block``, ``others``.

    ``blocks`` holds into how many blocks each cell is cut.
    """
    shared = placed.sparkSession.sparkContext.broadcast((centres, blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, blocks = shared.value
        cell_of, first = np.repeat(np.arange(len(blocks)), blocks), np.cumsum(blocks) - blocks
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                home = part["cell"].to_numpy()
                own = first[home] + (mix(part["vec_id"].to_numpy().astype(np.uint64)) % blocks[home].astype(np.uint64)).astype(np.int64)
                meets = reachable_cells(unit_rows(part["embedding"]), centres, threshold)[:, cell_of]
                others = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(meets.sum(axis=1))), pa.int32()), pa.array(np.nonzero(meets)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own, pa.int32()), others], names=[*part.schema.names, "block", "others"])

    return placed.mapInArrow(run, with_fields(placed, "block int, others array<int>"))


def link_blocks(threshold: float, table: pa.Table) -> pa.Table:
    """Links between the vectors of two blocks, or within one block that meets itself.

    Returns per vector how many vectors it links with, and one linked id that connects it to
    its group within the two blocks.
    """
    ids, copies, block = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    asking, stored = np.flatnonzero(block == low), np.flatnonzero(block == high)
    counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(asking) and len(stored):
        rows = unit_rows(table["embedding"].combine_chunks())
        there = rows[stored]
        for at in range(0, len(asking), SLICE):
            some = asking[at : at + SLICE]
            a, b = np.nonzero(rows[some] @ there.T >= threshold)
            a, b = some[a], stored[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            counts += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            while (label[a] != label[b]).any():
                least = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], least)
                np.minimum.at(label, label[b], least)
                label = label[label]
    linked = np.flatnonzero(counts)
    return pa.table({"vec_id": ids[linked], "links": counts[linked], "other": ids[label[linked]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Groups of embeddings whose cosine similarity is at least ``threshold``.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    that links reach) and kept (the vector stands for its group). Vectors without a direction
    link with nothing. Equal vectors are compared once.

    No link is missed. Every vector has a home cell, and large cells are cut into blocks. Two
    blocks meet in one task, which gets only those vectors that can have a link into the other
    block's cell (see ``reachable_cells``). Vectors without any clusters can reach all cells;
    then all pairs are compared, and each vector is sent once per ``CELL_SIZE`` vectors.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding"))
    distinct = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    total = distinct.count()
    if total == 0:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cells = min(total, max(LEAST_CELLS, math.ceil(total / CELL_SIZE)))
    chosen = distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_PER_CELL * cells).select("embedding").toArrow()
    centres = spherical_centres(unit_rows(chosen["embedding"].combine_chunks()), cells)

    placed = materialize(in_cells(distinct, centres), "cells")
    blocks = np.ones(cells, np.int64)
    for cell, size in placed.groupBy("cell").count().collect():
        blocks[cell] = math.ceil(size * cells / (2 * total))
    visits = with_meetings(placed, centres, blocks, threshold).withColumn("other", F.explode("others"))
    found = visits.select("vec_id", "copies", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).groupBy(
        "low", "high").applyInArrow(lambda t: link_blocks(threshold, t), "vec_id long, links long, other long")
    found = materialize(found, "vector_links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "other"))
    by_vector = distinct.join(links, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    members = usable.join(by_vector, "embedding").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
