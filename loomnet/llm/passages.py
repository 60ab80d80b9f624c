"""Removal of long word passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.fingerprints import Entries, repeated
from loomnet.sources.tables import read_table

PERIOD = 21
#: A difference cover of 21: every difference modulo 21 is the difference of two of these.
COVER = np.array([0, 1, 4, 14, 16])


def marks(column: pa.ChunkedArray | pa.Array, rows: range, firsts: np.ndarray) -> np.ndarray:
    """Marked places of all texts of a slice, as positions among all its items."""
    out = [np.zeros(0, np.int64)]
    for i, row in enumerate(rows):
        if column[row].is_valid:
            places = np.frombuffer(column[row].as_buffer(), np.int32)
            out.append(places[places < firsts[i + 1] - firsts[i]] + firsts[i])
    return np.concatenate(out)


def with_places(docs: DataFrame, places: DataFrame, name: str = "places") -> DataFrame:
    """Every document with its places in a column, null where it has none."""
    places = places.withColumnRenamed("places", name)
    return docs.join(places, docs["doc_id"] == places["owner"], "left").drop("owner")


def anchors(width: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """Fingerprints of the short windows that start at cover positions."""
    ids = np.asarray(batch["doc_id"].fill_null(-1), np.int64)
    for row, data, offsets in textscan.text_slices(batch["text"]):
        starts, ends, firsts = textscan.word_spans(data, offsets)
        hashes = textscan.window_hashes(textscan.word_hashes(data, starts, ends, 1), width)
        whole = textscan.inside_one_text(firsts, width)
        owner = textscan.owners(firsts)[: len(whole)]
        place = np.arange(len(whole)) - firsts[owner]
        chosen = np.flatnonzero(whole & np.isin(np.arange(PERIOD), COVER)[place % PERIOD])
        yield hashes[chosen], ids[row + owner[chosen]], place[chosen].astype(np.int32)


def extensions(width: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """Fingerprints of the full windows that hold a repeated anchor."""
    ids = np.asarray(batch["doc_id"].fill_null(-1), np.int64)
    for row, data, offsets in textscan.text_slices(batch["text"]):
        starts, ends, firsts = textscan.word_spans(data, offsets)
        at = marks(batch["places"], range(row, row + len(offsets) - 1), firsts)
        near = np.zeros(len(starts) + 1, np.int64)
        np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        hashes = textscan.window_hashes(textscan.word_hashes(data, starts, ends, 2), width)
        whole = textscan.inside_one_text(firsts, width)
        chosen = np.flatnonzero(whole & (np.cumsum(near)[: len(whole)] > 0))
        owner = textscan.owners(firsts)[chosen]
        yield hashes[chosen], ids[row + owner], (chosen - firsts[owner]).astype(np.int32)


def repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Where word windows start that occur more than once: rows (doc_id, text, places).

    Two equal windows of ``width`` words always hold, at the same offset, an anchor that
    starts at a cover position of both documents, whatever their positions are. Only anchors
    (5 of 21 positions) of all documents are compared; windows around repeated anchors are
    then compared whole, with another fingerprint. ``places`` is an array of int32 in
    binary form, null for a document without repeated windows or text.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD} words")
    docs = docs.select("doc_id", "text")
    short = width - PERIOD + 1
    near = with_places(docs, repeated(docs, lambda b: anchors(short, b)))
    return with_places(docs, repeated(near, lambda b: extensions(width, b)))


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Drop every word covered by a repeated window: doc_id, kept_text, n_words, n_removed.

    Windows are judged on the input. Words are runs of bytes other than ASCII white space;
    kept words are joined by single spaces. A null text has no words and gives an empty text.
    Rows that share a doc_id are copies of one document to this operator.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(words))
                if places.is_valid:
                    starts = np.frombuffer(places.as_buffer(), np.int32)
                    cover = np.zeros(len(words) + width + 1, np.int64)
                    starts = starts[starts < len(words)]
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + width, -1)
                    keep = np.cumsum(cover)[: len(words)] == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                  names=["doc_id", "kept_text", "n_words", "n_removed"])

    return repeated_passages(docs, width).mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the digest of what is left without repeated passages."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
