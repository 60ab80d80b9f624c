"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder starts from single characters and keeps an agenda of adjacent symbol pairs whose
concatenation is a piece. The pair with the best score is merged first, the leftmost one of
equal scores, until no pair is left; characters outside the vocabulary become byte pieces.
No piece holds a space marker after another character, so a text falls into units (spaces
and the characters up to the next space) that merge independently. A space marker that stands
in the text itself counts as a space, as in the library. Every slice of texts encodes its
distinct units once, all agendas side by side in NumPy, and compares each new one with the
sentencepiece library, besides one whole text in ``check_every``; a difference fails the job.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm import textscan
from loomnet.llm.schemas import with_fields
from loomnet.sources.tables import read_table

MARK = "▁"
MARK_BYTES = MARK.encode()
LONG_UNIT = 64
UNITS_PER_CHECK = 256
MOST_PASSED = 4 << 20
_NONE = np.int64(1) << 62


class Vocabulary:
    """Pieces, merges and byte pieces of one model file."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.passed = np.zeros(0, np.uint64)
        lib, size = self.library, self.library.get_piece_size()
        text = [lib.id_to_piece(i) for i in range(size)]
        self.bytes = np.full(256, lib.unk_id(), np.int32)
        ids: dict[str, int] = {}
        for i, piece in enumerate(text):
            if lib.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                ids[piece] = i
        if any(MARK in p.lstrip(MARK) for p in ids) or any("\n" in p for p in ids):
            raise ValueError(f"{path}: a piece spans words or lines; its texts cannot be cut into units")
        for c in {c for p in ids for c in p} - ids.keys():  # may only live inside longer pieces
            ids[c] = size
            size += 1
        self.outputs = len(text)
        self.char_ids = np.full(0x110000, -1, np.int64)
        for p, i in ids.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        self.char_ids[32] = ids.get(MARK, -1)
        ranks = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in ids.values() if i < self.outputs}, reverse=True))}
        self.rank = np.array([ranks.get(lib.get_score(i), 0) for i in range(self.outputs)], np.int64)
        merges = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.merges = merges
        self._lay_out_merges(size)
        plain = [bytes([int(p[3:5], 16)]) if lib.is_byte(i) else b"" if lib.is_control(i) else " ⁇ ".encode() if lib.is_unknown(i) else p.replace(MARK, " ").encode()
                 for i, p in enumerate(text)]
        self.plain_ends = np.cumsum([len(p) for p in plain])
        self.plain_sizes = np.array([len(p) for p in plain])
        self.plain = np.frombuffer(b"".join(plain), np.uint8)

    def _lay_out_merges(self, size: int) -> None:
        """One table for all pairs: the merge of (a, b) lies at ``shifts[a] + b``, where
        ``lefts`` holds a. Rows of left symbols overlap in places that the others leave free."""
        rows: dict[int, list[int]] = {}
        for a, b in self.merges:
            rows.setdefault(a, []).append(b)
        room = 4 * len(self.merges) + 2 * size
        self.shifts, self.lefts, self.merged = np.zeros(size + 1, np.int64), np.full(room + size, -3, np.int64), np.zeros(room + size, np.int64)
        draw = np.random.default_rng(0)
        for a, rights in sorted(rows.items(), key=lambda x: -len(x[1])):
            at = np.array(rights)
            while (self.lefts[at + (shift := int(draw.integers(room)))] != -3).any():
                pass
            self.shifts[a], self.lefts[at + shift] = shift, a
            self.merged[at + shift] = [self.merges[a, b] for b in rights]

    def merge_one(self, symbols: list[int]) -> list[int]:
        """The agenda as a heap, for a single long unit.

        A merged symbol stays where its first character was; -2 fills the rest.
        """
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (new := self.merges.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(agenda, (int(self.rank[new]), i, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, a, b = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = self.merges[a, b], -2, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            propose(before[i], i)
            propose(i, after[i])
        return symbols

    def merge_all(self, symbols: np.ndarray, place: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge many units at once: each round takes the top of every unit's agenda.

        ``place`` holds the position of each symbol's first character; both and the unit are
        returned for the symbols that are left.
        """
        done = [(symbols[:0], place[:0], unit[:0])]
        while len(symbols):
            at = self.shifts[symbols[:-1]] + np.maximum(symbols[1:], 0)
            fits = (self.lefts[at] == symbols[:-1]) & (unit[1:] == unit[:-1]) & (symbols[1:] >= 0)
            agenda = np.full(len(symbols), _NONE)
            agenda[:-1][fits] = (self.rank[self.merged[at[fits]]] << np.int64(32)) | np.flatnonzero(fits)
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            top = np.minimum.reduceat(agenda, starts)
            live = top < _NONE
            left = top[live] & np.int64(0xFFFFFFFF)
            symbols[left] = self.merged[at[left]]
            active = np.repeat(live, np.diff(starts, append=len(symbols)))
            done.append((symbols[~active], place[~active], unit[~active]))
            active[left + 1] = False
            symbols, place, unit = symbols[active], place[active], unit[active]
        symbols, place, unit = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place)
        return symbols[order], place[order], unit[order]

    def encode_units(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every unit, one after the other, and how many each unit has."""
        symbols, ends = self.char_ids[chars], np.cumsum(sizes)
        for u in np.flatnonzero(sizes > LONG_UNIT):
            symbols[ends[u] - sizes[u] : ends[u]] = self.merge_one(symbols[ends[u] - sizes[u] : ends[u]].tolist())
        place = np.flatnonzero(symbols != -2)
        ids, place, unit = self.merge_all(symbols[place], place, np.repeat(np.arange(len(sizes)), sizes)[place])
        outside = (ids < 0) | (ids >= self.outputs)
        pieces = [self.bytes[np.frombuffer(chr(c).encode(), np.uint8)] for c in chars[place[outside]]]
        count = np.ones(len(ids), np.int64)
        count[outside] = [len(p) for p in pieces]
        out = np.repeat(ids, count)
        if pieces:
            out[np.repeat(outside, count)] = np.concatenate(pieces)
        return out, np.bincount(unit, weights=count, minlength=len(sizes)).astype(np.int64)

    def check_units(self, keys: np.ndarray, data: np.ndarray, sizes: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """Raise if the library encodes any unit differently; units that passed before, known by
        their fingerprints ``keys``, are not read again.

        The library reads many units as the lines of one text, since no piece holds a line feed.
        """
        at = np.searchsorted(self.passed, keys)
        new = np.flatnonzero(np.append(self.passed, 0)[at] != keys) if len(self.passed) else np.arange(len(keys))
        starts, firsts = np.cumsum(sizes) - sizes, np.cumsum(count) - count
        before = len(self.library.encode("\n")) - 1  # the space that the library puts first
        for k in range(0, len(new), UNITS_PER_CHECK):
            some = new[k : k + UNITS_PER_CHECK]
            text = np.insert(textscan.gather(data, starts[some], sizes[some]), np.cumsum(sizes[some]) - sizes[some], 10)
            mine = np.insert(textscan.gather(ids, firsts[some], count[some]), np.cumsum(count[some]) - count[some], self.bytes[10])
            if self.library.encode(text.tobytes().decode())[before:] != mine.tolist():
                raise ValueError("a part of a text is not encoded as the library does")
        known = self.passed if len(self.passed) < MOST_PASSED else self.passed[:0]
        self.passed = np.union1d(known, keys[new])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after the other, and the offsets of the texts."""
        texts = np.flatnonzero(np.diff(offsets))  # an empty text has no ids
        begin = offsets[:-1][texts]
        data = np.insert(data, begin, 32)  # every text is read with a space before it
        begin = begin + np.arange(len(begin))
        space, line = data == 32, data == 10
        marks = np.flatnonzero((data[:-2] == MARK_BYTES[0]) & (data[1:-1] == MARK_BYTES[1]) & (data[2:] == MARK_BYTES[2]))
        space[marks] = space[marks + 1] = space[marks + 2] = True
        cuts = line.copy()
        cuts[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        cuts[begin] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(
            textscan.span_hashes(textscan.running_sums(textscan.byte_weights(7)[data]), starts, ends), return_index=True, return_inverse=True)
        distinct = textscan.gather(data, starts[first], ends[first] - starts[first])
        chars = np.frombuffer(distinct.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        heads = np.append(0, np.cumsum((distinct & 0xC0) != 0x80))  # characters before each byte
        sizes = np.diff(heads[np.append(0, np.cumsum(ends[first] - starts[first]))])
        ids, count = self.encode_units(chars, sizes)
        self.check_units(keys, distinct, ends[first] - starts[first], ids, count)
        out = textscan.gather(ids.astype(np.int32), (np.cumsum(count) - count)[which], count[which])
        before = np.append(0, np.cumsum(count[which]))
        sizes = np.zeros(len(offsets) - 1, np.int64)
        sizes[texts] = np.diff(before[np.searchsorted(starts, np.append(begin, len(data)))])
        return out, np.append(0, np.cumsum(sizes))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of the id lists, without the space that encoding put before each."""
        sizes = self.plain_sizes[ids]
        data = textscan.gather(self.plain, self.plain_ends[ids] - sizes, sizes).tobytes()
        edges = np.append(0, np.cumsum(sizes))[offsets].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(edges, edges[1:], strict=False)]


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, model_path: str, check_every: int = 16) -> DataFrame:
    """Add ``piece_ids`` (array of ids, no begin or end id) and ``decoded`` (text of those ids).

    Works in one pass over the partitions. Nulls and empty texts give no ids and an empty
    text. The model file must be readable under ``model_path`` on every executor. Every distinct
    unit of the texts, and of every ``check_every`` texts one as a whole, is compared with the
    library; a difference raises.
    """
    if clash := {"piece_ids", "decoded"} & set(docs.columns):
        docs = docs.drop(*clash)
    schema = with_fields(docs, "piece_ids array<int>, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(model_path)
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in textscan.text_slices(texts, 2 << 20):
                n = len(offsets) - 1
                ids, ends = own.encode(data, offsets)
                decoded = own.decode(ids, ends)
                for i in range(-row % check_every, n, check_every):
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    mine, want = ids[ends[i] : ends[i + 1]].tolist(), own.library.encode(text)
                    if mine != want or decoded[i] != own.library.decode(want):
                        raise ValueError(f"{model_path}: a text of {len(text)} characters is not encoded as the library does")
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, n).columns, lists, pa.array(decoded, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_path or default_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
