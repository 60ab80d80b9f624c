"""Word and byte fingerprints of many texts at once, in NumPy.

A slice of an Arrow string column is one run of UTF-8 bytes with offsets, so the functions
here work on the bytes of many documents together and keep windows inside a document.
Fingerprints are 64-bit polynomial sums over random byte weights. ``seed`` picks the weights:
two passes with different seeds only agree on a false match when both collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², … modulo 2⁶⁴."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:  # the known powers give as many again
        more = out[done : 2 * done]
        np.multiply(out[: len(more)], np.uint64(pow(base, done, 1 << 64)), out=more)
        done *= 2
    return out


def byte_weights(seed: int) -> np.ndarray:
    """A random odd number for every byte value."""
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES, most_rows: int = 1 << 31) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes and at most ``most_rows`` rows.

    Yields (first row, bytes, offsets of the rows in them); nulls count as empty texts, and
    a longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends = np.cumsum(sizes)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, min(row + most_rows, int(np.searchsorted(ends, before + limit, "right"))))
        part = pc.fill_null(texts.slice(row, stop - row), "").cast(pa.large_string())
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield row, data, offsets - offsets[0]
        row = stop


def is_space(data: np.ndarray) -> np.ndarray:
    """Bytes that separate words: space, tab, line feed, vertical tab, form feed, return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the first word's number of every text (with the
    total at the end)."""
    return spans(~is_space(data), offsets)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans``, for the longest runs of marked bytes within each text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of ``values[i] * multiplier**i`` before every position; see ``span_hashes``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_MULTIPLIER, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, end), from the running sums of their values."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int, fold_case: bool = False) -> np.ndarray:
    """One fingerprint per word; ``fold_case`` reads A-Z as a-z."""
    weights = byte_weights(seed)
    if fold_case:
        weights[65:91] = weights[97:123]
    return span_hashes(running_sums(weights[data]), starts, ends)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = running_sums(values)
    return mix((sums[width:] - sums[:-width]) * powers(_INVERSE, n))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values`` one after the other: ``sizes[i]`` of them from ``starts[i]`` on."""
    total = int(sizes.sum())
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(total)]


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the first item's number of every text."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def inside_one_text(firsts: np.ndarray, width: int) -> np.ndarray:
    """Of the windows of ``width`` items, those that stay within one text."""
    n = max(0, int(firsts[-1]) - width + 1)
    ends = np.repeat(firsts[1:], np.diff(firsts))[:n]
    return np.arange(n) + width <= ends
