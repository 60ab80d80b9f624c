"""Find fingerprints that occur in more than one place, over all documents.

Each task packs its fingerprints by hash range into a few binary rows, so the shuffle moves
arrays instead of one row per fingerprint, and one task sorts one range. A fingerprint that
occurs many times in a task's input is settled there and sent on once: a passage found in a
third of all documents reaches its range once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FLUSH = 1 << 20
RANGES_PER_PARTITION = 4
#: Every partition sends a row to every group of owners, so there are far fewer groups than partitions if these are many.
PARTITIONS_PER_GROUP = 8
LEAST_GROUPS = 48
Entries = tuple[np.ndarray, ...]
NAMES = ["range", "settled", "hashes", "owners", "places"]
PACKED = "range int, settled boolean, hashes binary, owners binary, places binary"


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of equal keys."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.diff(starts, append=len(keys))


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values``, each as one binary value."""
    ends = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column if x.is_valid), dtype)


def _distinct(entries: Entries, mode: str) -> Entries:
    """Entries in order of their fingerprint; one per owner if owners are what counts."""
    hashes, owner, place = entries
    if mode == "any":
        order = np.argsort(hashes)
    else:
        order = np.lexsort((place, owner, hashes))
    hashes, owner, place = hashes[order], owner[order], place[order]
    if mode == "owners" and len(hashes):
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
        hashes, owner, place = hashes[new], owner[new], place[new]
    return hashes, owner, place


def _pack(ranges: int, entries: Entries, mode: str) -> Iterator[pa.RecordBatch]:
    hashes, owner, place = _distinct(entries, mode)
    starts, sizes = runs(hashes)
    known = np.repeat(sizes > 1, sizes)
    if mode == "later":
        known[starts] = False
    if known.any():
        found = np.flatnonzero(known)
        found = found[np.argsort(owner[found])]
        yield from _known(ranges, owner[found], (hashes if mode == "owners" else place)[found])
    # a negative place says that its sender already knows it to be repeated
    hashes, owner, place = hashes[starts], owner[starts], np.where(known[starts], -1 - place[starts], place[starts])
    part = (hashes >> np.uint64(40)) % np.uint64(ranges)
    order = np.lexsort((place, owner, part))
    at, _ = runs(part[order])
    yield pa.record_batch([pa.array(part[order][at], pa.int32()), pa.array(np.zeros(len(at), bool)), binaries(hashes[order], at),
                           binaries(owner[order], at), binaries(place[order], at)], names=NAMES)


def _known(ranges: int, owner: np.ndarray, payload: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places that need no comparison any more; they only travel to the result."""
    for i in range(0, len(owner), FLUSH >> 4):
        some = slice(i, i + (FLUSH >> 4))
        yield pa.record_batch([pa.array([int(owner[i] % ranges)], pa.int32()), pa.array([True]), pa.array([None], pa.binary()),
                               pa.array([owner[some].tobytes()]), pa.array([payload[some].tobytes()])], names=NAMES)


def _settle(table: pa.Table, groups: int, mode: str) -> pa.Table:
    """Compare the fingerprints of one range; what is found goes out by ranges of owners."""
    is_known = table.column("settled").to_numpy()
    fresh, known = table.filter(pa.array(~is_known)), table.filter(pa.array(is_known))
    hashes, owner, place = _distinct((unpack(fresh["hashes"], np.uint64), unpack(fresh["owners"], np.int64), unpack(fresh["places"], np.int32)), mode)
    starts, sizes = runs(hashes)
    again = np.repeat(sizes > 1, sizes)
    if mode == "later":
        again[starts] = False
    again &= place >= 0
    payload = hashes if mode == "owners" else place
    owner = np.r_[owner[again], unpack(known["owners"], np.int64)]
    payload = np.r_[payload[again], unpack(known["places"], payload.dtype)]
    part = (owner.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(groups)
    order = np.lexsort((payload, owner, part))
    at, _ = runs(part[order])
    return pa.table({"part": pa.array(part[order][at], pa.int32()), "owners": binaries(owner[order], at), "places": binaries(payload[order], at)})


def _settle_all(batches: Iterator[pa.RecordBatch], groups: int, mode: str) -> Iterator[pa.RecordBatch]:
    """``_settle`` for all ranges of a task, which come one after the other.

    What they find goes out together, so that the number of rows doesn't rise with the number of ranges.
    """
    held: list[pa.Table] = []

    def gathered() -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(held).sort_by("part")
        held.clear()
        at, sizes = runs(table["part"].to_numpy())
        for start, size in zip(at.tolist(), sizes.tolist(), strict=True):
            some = table.slice(start, size)
            joined = [pa.array([b"".join(x.as_buffer() for x in some[name])], pa.binary()) for name in ("owners", "places")]
            yield pa.record_batch([some["part"].slice(0, 1).combine_chunks(), *joined], names=["part", "owners", "places"])

    def settle(pieces: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.append(_settle(pa.Table.from_batches(pieces), groups, mode))
        if sum(t.nbytes for t in held) >= FLUSH << 4:
            yield from gathered()

    pieces: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["range"].to_numpy()
        for start, size in zip(*(x.tolist() for x in runs(keys)), strict=True):
            if pieces and pieces[-1]["range"][0].as_py() != keys[start]:
                yield from settle(pieces)
                pieces = []
            pieces.append(batch.slice(start, size))
    if pieces:
        yield from settle(pieces)
    if held:
        yield from gathered()


def _by_owner(table: pa.Table, dtype: type) -> pa.Table:
    owner, payload = unpack(table["owners"], np.int64), unpack(table["places"], dtype)
    order = np.lexsort((payload, owner))
    at, _ = runs(owner[order])
    return pa.table({"owner": owner[order][at], "places": binaries(payload[order], at)})


def owner_groups(parts: int) -> int:
    """How many groups of owners gather what the ranges of ``parts`` partitions find."""
    return min(parts, max(LEAST_GROUPS, -(-parts // PARTITIONS_PER_GROUP)))


def repeated(df: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]], mode: str = "any") -> DataFrame:
    """Places whose fingerprint occurs elsewhere too: rows (owner long, places binary).

    ``entries`` turns a batch of ``df`` into arrays of fingerprints, owners (int64) and places
    (int32, not negative). By ``mode``, the rows hold

    - ``any``: every place of a fingerprint that has several (packed int32),
    - ``later``: all but the smallest (owner, place) of a fingerprint (packed int32),
    - ``owners``: the fingerprints that several owners have (packed uint64).

    ``entries`` may add a fourth array that marks places it already knows to belong there.

    Every owner has one row. There are four hash ranges for each shuffle partition, and a task holds
    one range at a time; set ``spark.sql.shuffle.partitions`` by the input.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges, groups = RANGES_PER_PARTITION * parts, owner_groups(parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Entries] = []
        for batch in batches:
            for part in entries(batch):
                if len(part) == 4:
                    yield from _known(ranges, part[1][part[3]], part[2][part[3]])
                    part = tuple(x[~part[3]] for x in part[:3])
                held.append(part)
                if sum(len(x[0]) for x in held) >= FLUSH:
                    yield from _pack(ranges, tuple(np.concatenate(x) for x in zip(*held, strict=True)), mode)
                    held = []
        if held:
            yield from _pack(ranges, tuple(np.concatenate(x) for x in zip(*held, strict=True)), mode)

    kind = np.uint64 if mode == "owners" else np.int32
    by_range = df.mapInArrow(pack, PACKED).repartition(parts, "range").sortWithinPartitions("range")
    found = by_range.mapInArrow(lambda batches: _settle_all(batches, groups, mode), "part int, owners binary, places binary")
    return found.groupBy("part").applyInArrow(lambda t: _by_owner(t, kind), "owner long, places binary")
