"""Find benchmark items in documents, also when their parts were put in another order."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.fingerprints import runs
from loomnet.sources.tables import read_table

BLOCK_ITEMS = 20_000
BLOCK_BYTES = 8 << 20


def word_stream(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, word fingerprints without regard to case, first words."""
    for row, data, offsets in textscan.text_slices(texts):
        starts, ends, firsts = textscan.word_spans(data, offsets)
        yield row, textscan.word_hashes(data, starts, ends, 4, fold_case=True), firsts


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of word sequences: (start in item, start in text, length).

    Running Karp-Rabin fingerprints of ``least`` words give the matches. The longest one that
    overlaps no tile is marked first, the earliest of equal ones; a match that a new tile
    cuts goes back with what is left of it, as long as that has ``least`` words.
    """
    seeds, windows = textscan.window_hashes(item, least), textscan.window_hashes(text, least)
    order = np.argsort(seeds, kind="stable")
    low, high = np.searchsorted(seeds[order], windows, "left"), np.searchsorted(seeds[order], windows, "right")
    j = np.repeat(np.arange(len(windows)), high - low)
    i = order[textscan.gather(np.arange(len(seeds)), low, high - low)]
    by_diagonal = np.lexsort((i, j - i))
    i, j = i[by_diagonal], j[by_diagonal]
    starts, sizes = runs((j - i) * (len(item) + 1) + i - np.arange(len(i)))
    matches = [(1 - least - int(n), int(i[s]), int(j[s])) for s, n in zip(starts, sizes, strict=True)]
    heapq.heapify(matches)
    in_item, in_text, found = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while matches and not in_item.all():
        n, a, b = heapq.heappop(matches)
        n = -n
        free = ~(in_item[a : a + n] | in_text[b : b + n])
        if free.all():
            found.append((a, b, n))
            in_item[a : a + n] = in_text[b : b + n] = True
            continue
        at, size = runs(free)
        for s, k in zip(at.tolist(), size.tolist(), strict=True):
            if free[s] and k >= least:
                heapq.heappush(matches, (-k, a + s, b + s))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 4) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage, n_tiles.

    An item is in a document if tiles of at least ``least`` words cover the share
    ``coverage`` of its words. Words are compared without regard to ASCII case. Items of fewer
    than ``least`` words, null and empty texts match nothing; rows repeated in either table
    give repeated results. The documents are read once for every ``BLOCK_ITEMS`` items or
    ``BLOCK_BYTES`` of them, whose words go to every task, and are never shuffled.
    """
    items = benchmark.filter("text is not null").select("item_id", "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    result = "doc_id long, item_id long, coverage double, n_tiles int"
    if blocks == 0:
        return docs.select("doc_id").limit(0).selectExpr("doc_id", "doc_id as item_id", "0d as coverage", "0 as n_tiles")
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        words: list[np.ndarray] = []
        for _, hashes, firsts in word_stream(part["text"]):
            words += [hashes[a:b] for a, b in zip(firsts, firsts[1:], strict=False)]
        seeds = [textscan.window_hashes(w, least) for w in words]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        flat = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        shared = docs.sparkSession.sparkContext.broadcast((part["item_id"].to_pylist(), words, flat[order], owner[order]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, words, seeds, owner = shared.value
            near = np.zeros(1 << 22, bool)  # most windows are told apart by 22 bits
            near[seeds >> np.uint64(42)] = True
            for batch in batches:
                rows = []
                for row, hashes, firsts in word_stream(batch["text"]):
                    windows = textscan.window_hashes(hashes, least)
                    at = np.flatnonzero(near[windows >> np.uint64(42)] & textscan.inside_one_text(firsts, least))
                    low, high = np.searchsorted(seeds, windows[at], "left"), np.searchsorted(seeds, windows[at], "right")
                    text = np.repeat(np.searchsorted(firsts, at, "right") - 1, high - low)
                    item = textscan.gather(owner, low, high - low)
                    pairs, hits = np.unique(np.stack([text, item]), axis=1, return_counts=True)
                    for (t, i), n in zip(pairs.T, hits, strict=True):
                        if n * least < coverage * len(words[i]):  # too few seeds even without overlap
                            continue
                        marked = tiles(words[i], hashes[firsts[t] : firsts[t + 1]], least)
                        share = sum(m[2] for m in marked) / len(words[i])
                        if share >= coverage:
                            rows.append((batch["doc_id"][row + int(t)].as_py(), ids[i], share, len(marked)))
                yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                                      names=["doc_id", "item_id", "coverage", "n_tiles"])

        one = docs.select("doc_id", "text").mapInArrow(search, result)
        found = one if found is None else found.unionByName(one)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words found."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
