"""Rank documents for many queries with bit-sliced Bloom signatures.

``build_index`` turns documents into blocks. A block holds a Bloom signature of every document,
stored by bit: slice ``b`` has one bit per document. The slices of a term, combined with "and",
mark every document that has the term and a few others. Signatures also tell whether a term
occurs at least 2, 4, 8, … times, so the slices weighted by what such a count can add give an
upper bound of each document's score. ``search`` scores exactly only what this bound does not
rule out, from the exact term counts kept in the same block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.fingerprints import runs
from loomnet.session import materialize
from loomnet.sources.tables import read_table

SLICE_BYTES = 2 << 20
BITS_PER_ENTRY = 8
PROBES = 3
MAX_BITS = 1 << 20
QUERY_ITEMS = 2_000
QUERY_BYTES = 4 << 20
CELLS = 1 << 21
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

BLOCK = ("n_docs long, n_terms long, doc_ids binary, lengths binary, bits long, slices binary, "
         "vocabulary binary, holders binary, firsts binary, codes binary, counts binary")


def terms_of(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, term fingerprints, first term's number of every text.

    Terms are the longest runs of ASCII letters, digits and characters outside ASCII; A-Z
    count as a-z.
    """
    for row, data, offsets in textscan.text_slices(texts, limit):
        starts, ends, firsts = textscan.spans(TERM_BYTES[data], offsets)
        yield row, textscan.word_hashes(data, starts, ends, 11, fold_case=True), firsts


def small(values: np.ndarray) -> bytes:
    """``values`` in the narrowest unsigned type that holds them; see ``wide``."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def wide(data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``small`` packed."""
    return np.frombuffer(data, f"u{max(1, len(data) // max(1, n))}").astype(np.int64)


def signature_rows(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The slices that stand for "occurs at least 2**level times": one row per term."""
    h = textscan.mix(terms + np.uint64((level * 0x9E3779B97F4A7C15) % 2**64))
    return np.stack([h >> np.uint64(21 * i) & np.uint64(bits - 1) for i in range(PROBES)], axis=1).astype(np.int64)


def block(ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> list:
    """One index row of documents with their distinct terms (ordered by document) and counts."""
    vocabulary, codes = np.unique(terms, return_inverse=True)
    sizes = np.bincount(owner, minlength=len(ids))
    bits = min(MAX_BITS, 1 << int(BITS_PER_ENTRY * max(1, sizes.max(initial=1)) - 1).bit_length())
    marks = np.zeros((bits, len(ids)), bool)
    for level in range(int(counts.max(initial=0)).bit_length()):
        often = counts >= 1 << level
        marks[signature_rows(terms[often], level, bits), owner[often][:, None]] = True
    order = np.lexsort((codes, owner))
    return [len(ids), int(lengths.sum()), ids.tobytes(), small(lengths), bits, np.packbits(marks, axis=1).tobytes(),
            vocabulary.tobytes(), small(np.bincount(codes, minlength=len(vocabulary))), small(np.append(0, np.cumsum(sizes))), small(codes[order]), small(counts[order])]


def build_index(docs: DataFrame) -> DataFrame:
    """Index blocks of ``docs`` (columns doc_id and text), made in one pass without a shuffle.

    Documents of a block have up to four times as many distinct terms as each other, so that
    signatures suit their length. Null texts and texts without terms are in no block. Every row is
    a document of its own, also when its text or its id is repeated.
    """
    names = [f.split()[0] for f in BLOCK.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"].cast(pa.int64()))
            for row, hashes, firsts in terms_of(batch["text"]):
                lengths = np.diff(firsts)
                owner = textscan.owners(firsts)
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])][: len(owner)])
                counts = np.diff(new, append=len(owner))
                owner, hashes = owner[new], hashes[new]
                group = np.frexp(np.bincount(owner, minlength=len(lengths)))[1] // 2
                blocks = []
                for g in np.unique(group[lengths > 0]):
                    docs_in = np.flatnonzero((group == g) & (lengths > 0))
                    some = group[owner] == g
                    blocks.append(block(ids[row + docs_in], lengths[docs_in], np.searchsorted(docs_in, owner[some]), hashes[some], counts[some]))
                if blocks:
                    yield pa.RecordBatch.from_pydict({n: [b[i] for b in blocks] for i, n in enumerate(names)})

    return docs.select("doc_id", "text").mapInArrow(index, BLOCK)


class Queries:
    """A group of queries: ids, distinct term fingerprints, and each query's terms by number."""

    def __init__(self, ids: list, texts: pa.Array) -> None:
        found = [np.unique(hashes[a:b]) for _, hashes, firsts in terms_of(texts) for a, b in zip(firsts, firsts[1:], strict=False)]
        kept = [i for i, f in enumerate(found) if len(f)]
        self.ids = [ids[i] for i in kept]
        self.terms, self.flat = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found[i] for i in kept)]), return_inverse=True)
        self.sizes = np.array([len(found[i]) for i in kept], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.weights = np.zeros(len(self.terms), np.int64)
        self.n_docs = self.n_terms = 0


def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight; never falls with ``count``."""
    return 1_000_000_000 * count // np.maximum(1, 1000 * count + 20 * norm)


def term_statistics(index: DataFrame, queries: Queries) -> None:
    """Fill in the corpus totals and the weight of every query term."""
    shared = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            for words, holders in zip(batch["vocabulary"], batch["holders"], strict=True):
                words = np.frombuffer(words.as_py(), np.uint64)
                at = np.searchsorted(words, terms)
                known = np.flatnonzero(words[np.minimum(at, len(words) - 1)] == terms)
                held[known] += wide(holders.as_py(), len(words))[at[known]]
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some, pa.int32()), pa.array(held[some])], names=["term", "docs"])

    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    queries.n_docs, queries.n_terms = totals[0] or 0, totals[1] or 0
    counted = index.select("vocabulary", "holders").mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    known = np.asarray(counted["term"])  # at most one row per query term
    queries.weights[known] = np.floor(1000 * np.log((2 * queries.n_docs + 2) / (2 * np.asarray(counted["docs"]) + 1))).astype(np.int64)


class Ranking:
    """The best documents seen so far for every query, and how to improve on them."""

    def __init__(self, queries: Queries, top: int) -> None:
        self.queries, self.top = queries, top
        self.item, self.score, self.doc = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.ones(len(queries.ids), np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = np.r_[self.item, item], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        starts, sizes = runs(item)
        best = (np.arange(len(item)) - np.repeat(starts, sizes) < self.top) & (score > 0)
        self.item, self.score, self.doc = item[best], score[best], doc[best]
        full = starts[sizes >= self.top]
        self.least[item[full]] = np.maximum(1, score[full + self.top - 1])  # an equal score can still win by its id

    def visit(self, row: dict) -> None:
        """Bound the score of every document of an index block and score those that may count."""
        q, n = self.queries, row["n_docs"]
        norm = 50 + 50 * wide(row["lengths"], n) * q.n_docs // q.n_terms
        firsts = wide(row["firsts"], n + 1)
        codes, counts = (wide(row[name], int(firsts[-1])) for name in ("codes", "counts"))
        words = np.frombuffer(row["vocabulary"], np.uint64)
        exact = (np.repeat(np.arange(n), np.diff(firsts)) * len(words) + codes, counts)
        at = np.searchsorted(words, q.terms)
        code = np.where(words[np.minimum(at, len(words) - 1)] == q.terms, at, -1)
        slices = np.frombuffer(row["slices"], np.uint8).reshape(row["bits"], -1)
        ids = np.frombuffer(row["doc_ids"], np.int64)
        bound = self.bounds(slices, norm, np.maximum.reduceat(counts, firsts[:-1]))
        # the most promising documents first: their scores rule out most of the others
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argpartition(-bound, min(self.top, n) - 1, axis=1)[:, : self.top], True, axis=1)
        for chosen in (first, ~first):
            item, doc = np.nonzero(chosen & (bound >= self.least[:, None]))
            for i in range(0, len(item), CELLS >> 6):
                some = slice(i, i + (CELLS >> 6))
                self.add(item[some], self.scores(item[some], doc[some], code, exact, norm, len(words)), ids[doc[some]])

    def bounds(self, slices: np.ndarray, norm: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Upper bounds of all scores: one row per query, one column per document."""
        q, n = self.queries, len(norm)
        out = np.zeros((len(q.ids), n), np.int64)
        step = max(1, CELLS // max(1, len(q.flat))) * 8
        for a in range(0, n, step):
            z = norm[a : a + step]
            peak = most[a : a + step]
            added, alive, held = np.zeros((len(q.terms), len(z)), np.int64), np.arange(len(q.terms)), None
            for level in range(int(peak.max()).bit_length()):
                rows = signature_rows(q.terms[alive], level, len(slices))
                marks = np.bitwise_and.reduce(slices[rows, a // 8 : (a + len(z) + 7) // 8], axis=1)
                held = marks if held is None else held & marks
                some = held.any(axis=1)
                alive, held = alive[some], held[some]
                more = gain(np.minimum((2 << level) - 1, peak), z) - gain(np.minimum((1 << level) - 1, peak), z)
                added[alive] += np.unpackbits(held, axis=1, count=len(z)) * more
            out[:, a : a + step] = np.add.reduceat(added[q.flat] * q.weights[q.flat, None], q.firsts, axis=0)
        return out

    def scores(self, item: np.ndarray, doc: np.ndarray, code: np.ndarray, exact: tuple, norm: np.ndarray, n_words: int) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        q, (keys, counts) = self.queries, exact
        sizes = q.sizes[item]
        term, where = textscan.gather(q.flat, q.firsts[item], sizes), np.repeat(doc, sizes)
        key = where * n_words + code[term]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        count = np.where((keys[at] == key) & (code[term] >= 0), counts[at], 0)
        return np.add.reduceat(q.weights[term] * gain(count, norm[where]), np.cumsum(sizes) - sizes) if len(item) else sizes


def query_groups(queries: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """Queries in groups small enough to be sent to every task: (ids, texts)."""
    rows = queries.filter("text is not null").select("item_id", "text").groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups = max(-(-n // QUERY_ITEMS), -(-(size or 0) // QUERY_BYTES))
    for group in range(groups):
        part = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        yield part["item_id"].to_pylist(), part["text"]


def search(index: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of every query: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text; rows that share an id are one query with the terms of all.
    A query without terms, or whose terms are in no document, has no rows. Equal scores rank
    by doc_id. Every task keeps its own best documents and sends only those on.
    """
    found = None
    for ids, texts in query_groups(queries):
        group = Queries(ids, texts)
        if not group.ids:
            continue
        term_statistics(index, group)
        if not group.n_docs:
            continue
        shared = index.sparkSession.sparkContext.broadcast(group)

        def rank(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = Ranking(shared.value, top)
            for batch in batches:
                for i in range(batch.num_rows):
                    best.visit(batch.slice(i, 1).to_pylist()[0])
            yield pa.record_batch([pa.array([best.queries.ids[i] for i in best.item.tolist()], pa.int64()), pa.array(best.doc), pa.array(best.score)],
                                  names=["item_id", "doc_id", "score"])

        one = index.drop("holders").mapInArrow(rank, "item_id long, doc_id long, score long")
        found = one if found is None else found.unionByName(one)
    if found is None:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # first within parts of a query's documents, so that no task gets the lists of all others
    found = found.withColumn("part", F.pmod("doc_id", F.lit(64)))
    for keys in (["item_id", "part"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = materialize(build_index(read_table(spark, data_dir, "documents")), "search_index")
    return search(index, read_table(spark, data_dir, "benchmark"))
