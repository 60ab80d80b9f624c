"""Removal of byte strings that occurred before, by suffix arrays of parts of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.fingerprints import Entries, repeated, runs
from loomnet.llm.passages import marks, with_places
from loomnet.sources.tables import read_table

#: Bytes of the short strings whose smallest fingerprint stands for a longer string.
ANCHOR = 24
_LOW = np.uint64((1 << 20) - 1)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` bytes or more.

    Larsson and Sadakane's refinement: suffixes are sorted by eight bytes, and every group of
    equal ones is then sorted by the rank of what follows, which doubles the compared length.
    Suffixes that stand alone are not touched again.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for j in range(8):
        keys = (keys << np.uint64(8)) | padded[j : j + n]
    order = np.argsort(keys)
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 8
    while length < depth:
        alone = new.copy()
        alone[:-1] &= new[1:]
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        some = order[at]
        keys = (rank[some] << 32) | (rank[np.minimum(some + length, n)] + 1)
        by_key = np.argsort(keys)
        some, keys = some[by_key], keys[by_key]
        order[at] = some
        new[at] = np.append(True, keys[1:] != keys[:-1])
        rank[some] = np.maximum.accumulate(np.where(new[at], at, 0))
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, at least ``most`` if
    there are as many; by start of the suffix.

    Kasai's rule: where two neighbours move on together by a byte, their common prefix shrinks
    by one. So bytes are only compared where such a run of neighbours ends.
    """
    n = len(data)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(data, 0).astype(np.int16)
    padded[n] = -1
    same = padded[:n] == padded[before]
    goes_on = np.zeros(n, bool)
    goes_on[:-1] = before[1:] == before[:-1] + 1
    stops = np.flatnonzero(~same | ~goes_on)
    base = np.zeros(len(stops), np.int64)
    active = np.flatnonzero(same[stops])
    for k in range(1, most + 1):
        base[active] = k
        i = stops[active] + k
        j = before[stops[active]] + k
        fits = (i < n) & (j < n)
        active = active[fits][data[i[fits]] == data[j[fits]]]
        if not len(active):
            break
    at = np.searchsorted(stops, np.arange(n))
    return stops[at] - np.arange(n) + base[at]


def smallest_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes the start of its smallest short string, and the
    fingerprints of the short strings. Equal strings have equal anchors."""
    short = textscan.window_hashes(textscan.byte_weights(6)[data], ANCHOR)
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), short
    least = (short & ~_LOW) | (np.arange(len(short), dtype=np.uint64) & _LOW)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    start = np.arange(n)
    return start + (((least & _LOW).astype(np.int64) - start) & int(_LOW)), textscan.mix(short >> np.uint64(20))


def anchors(length: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """The anchors of all strings of ``length`` bytes; about one in forty positions is one."""
    ids = np.asarray(batch["doc_id"].fill_null(-1), np.int64)
    for row, data, offsets in textscan.text_slices(batch["text"]):
        at, hashes = smallest_anchors(data, length)
        chosen = at[textscan.inside_one_text(offsets, length)]
        chosen = chosen[runs(chosen)[0]]
        owner = np.searchsorted(offsets, chosen, "right") - 1
        yield hashes[chosen], ids[row + owner], (chosen - offsets[owner]).astype(np.int32)


def _stretches(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, bytes, offsets, and first string, last string and anchor of every
    run of strings that have one repeated anchor in common."""
    for row, data, offsets in textscan.text_slices(batch["text"]):
        at, _ = smallest_anchors(data, length)
        known = np.zeros(len(data) + 1, bool)
        known[marks(batch["anchors"], range(row, row + len(offsets) - 1), offsets)] = True
        start = np.flatnonzero(textscan.inside_one_text(offsets, length) & known[at])
        # strings of one anchor follow each other, as long as they are in one text
        first, size = runs(at[start] * 2 + np.cumsum(np.append(0, np.diff(start) > 1)) % 2)
        yield row, data, offsets, start[first], start[first + size - 1] if len(first) else start, at[start[first]]


def stretches(length: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """Fingerprints of the whole text under each run of strings with one anchor."""
    ids = np.asarray(batch["doc_id"].fill_null(-1), np.int64)
    for row, data, offsets, first, last, anchor in _stretches(batch, length):
        sums = textscan.running_sums(textscan.byte_weights(7)[data])
        whole = textscan.span_hashes(sums, first, last + length) ^ textscan.mix((anchor - first + 128 * (last - first)).astype(np.uint64))
        owner = np.searchsorted(offsets, first, "right") - 1
        yield whole, ids[row + owner], (first - offsets[owner]).astype(np.int32)


def _marked(column: pa.Array, row: int, offsets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which stretches start at a place in ``column``."""
    at = np.zeros(int(offsets[-1]) + 1, bool)
    at[marks(column, range(row, row + len(offsets) - 1), offsets)] = True
    return at[first]


def open_anchors(length: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """Surroundings of the anchors of stretches that are the first of their kind.

    A string reaches at least ``half`` bytes to the left of its anchor or beyond it to the
    right, so two equal strings also share that side. Places count in halves: even for the
    left side of a stretch, odd for its right side.
    """
    ids, half = np.asarray(batch["doc_id"].fill_null(-1), np.int64), (length - ANCHOR) // 2
    for row, data, offsets, first, last, anchor in _stretches(batch, length):
        left = ~_marked(batch["settled"], row, offsets, first)
        first, last, anchor = first[left], last[left], anchor[left]
        sums = textscan.running_sums(textscan.byte_weights(9)[data])
        early, late = first <= anchor - half, last > anchor - half
        hashes = np.r_[textscan.span_hashes(sums, anchor[early] - half, anchor[early] + ANCHOR),
                       ~textscan.span_hashes(sums, anchor[late], anchor[late] + ANCHOR + half)]
        place, side = np.r_[first[early], first[late]], np.repeat([0, 1], [early.sum(), late.sum()])
        owner = np.searchsorted(offsets, place, "right") - 1
        yield hashes, ids[row + owner], (2 * (place - offsets[owner]) + side).astype(np.int32)


def single_strings(length: int, batch: pa.RecordBatch) -> Iterator[Entries]:
    """Strings of the stretches that differ, one of each from the suffix array of a slice.

    The other ones of a slice are marked as known, as are the ends of settled stretches.
    """
    ids = np.asarray(batch["doc_id"].fill_null(-1), np.int64)
    for row, data, offsets, first, last, anchor in _stretches(batch, length):
        done = _marked(batch["settled"], row, offsets, first)
        sides = 2 * first[:, None] + [0, 1]
        left, right = _marked(batch["open"], row, 2 * offsets, sides.ravel()).reshape(-1, 2).T
        middle = np.clip(anchor - (length - ANCHOR) // 2 + 1, first, last + 1)  # the right side's first string
        begin, end = np.where(left, first, middle), np.where(right, last + 1, middle)
        ends = np.r_[first[done], last[done]]
        start = textscan.gather(np.arange(len(data)), begin, end - begin)
        again, hashes = np.zeros(len(start), bool), np.zeros(len(start), np.uint64)
        if len(start):
            at, size = runs(start - np.arange(len(start)))
            sizes = size + length - 1
            part = textscan.gather(data, start[at], sizes)
            place = np.arange(len(start)) + np.repeat(np.arange(len(at)) * (length - 1), size)
            order = suffix_array(part, length)
            group = np.empty(len(part), np.int64)
            group[order] = np.cumsum(common_prefixes(part, order, length)[order] < length)
            _, heads, which = np.unique(group[place], return_index=True, return_inverse=True)
            again = heads[which] != np.arange(len(start))
            owner = np.searchsorted(offsets, start, "right") - 1
            again &= (ids[row + owner] > ids[row + owner[heads[which]]]) | (owner == owner[heads[which]])
            hashes = textscan.span_hashes(textscan.running_sums(textscan.byte_weights(8)[data]), start, start + length)
        places = np.r_[start, ends]
        owner = np.searchsorted(offsets, places, "right") - 1
        yield np.r_[hashes, np.zeros(len(ends), np.uint64)], ids[row + owner], (places - offsets[owner]).astype(np.int32), np.r_[again, np.ones(len(ends), bool)]


def earlier_strings(docs: DataFrame, length: int) -> DataFrame:
    """Where strings start that also start earlier: rows (owner, places), enough of them that
    their ``length`` bytes cover all that such strings cover.

    Only text around anchors that occur twice can repeat. Where the whole stretch around an
    anchor occurred before, it is settled at once. Where stretches around one anchor differ,
    their text goes to suffix arrays, one for each slice of text, and the distinct strings of
    all slices are merged in sorted ranges.
    """
    near = with_places(docs, repeated(docs, lambda b: anchors(length, b)), "anchors")
    ready = with_places(near, repeated(near, lambda b: stretches(length, b), "later"), "settled")
    ready = with_places(ready, repeated(ready, lambda b: open_anchors(length, b)), "open")
    return repeated(ready, lambda b: single_strings(length, b), "later")


def remove_earlier_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or the same document further up. Strings do not cross
    documents and are judged on the input. Returns doc_id, kept_bytes (binary, as a cut may
    part a character), n_bytes, n_removed and n_spans (removed runs). A null text is empty.
    Documents that share a doc_id are not earlier than one another at the same position.
    """
    if not ANCHOR < length <= ANCHOR + 100:
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 100} bytes")
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                if not places.is_valid:
                    kept.append(data.tobytes())
                    counts.append((len(data), 0, 0))
                    continue
                starts = np.frombuffer(places.as_buffer(), np.int32)
                cover = np.zeros(len(data) + length + 1, np.int32)
                starts = starts[starts < len(data)]
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + length, -1)
                gone = np.cumsum(cover)[: len(data)] > 0
                kept.append(data[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.binary()), *columns], names=["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    found = with_places(docs, earlier_strings(docs, length))
    return found.mapInArrow(cut, "doc_id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long")


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte counts and the digest of what is left without repeated strings."""
    out = remove_earlier_strings(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
