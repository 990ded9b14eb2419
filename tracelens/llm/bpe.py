"""Byte-level byte-pair encoding and decoding of document texts.

A text is cut into pieces by a split pattern and every piece is encoded on its
own.  The pieces of words that the worker has not met before are laid out as
padded matrices of byte ids, one matrix per length bucket.  In each round every
row merges its leftmost pair of lowest rank; ranks of pairs come from a hashed
table, merged cells are closed up, and rows without a mergeable pair leave the
matrix.  The results equal those of a sequential encoder.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int32(2**31 - 1)   # rank of a pair that no token spells
LONG_PIECE = 1024            # symbols; longer pieces are merged on their own
MATRIX_CELLS = 1 << 19       # bound on a padded matrix
KNOWN_WORDS = 100_000        # bound on the words a worker remembers
SLICE_BYTES = 1 << 21        # text encoded at once
#: White space with the word behind it.  No match of the split pattern crosses
#: the end of such a stretch, so equal stretches have equal tokens.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(4 * len(merged) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _hash(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return keys, (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of every pair, NONE where no token spells it."""
        keys, slots = self._hash(left, right)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.merged[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks


class BytePairCodec:
    """Encodes and decodes texts by a rank file (``base64(token) rank`` lines)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.pieces = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.fromiter((n for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
                             for n in (ranks[t[:i]], ranks[t[i:]], r)), np.int32).reshape(-1, 3)
        self.table = PairTable(*pairs.T)
        self.tokens = dict(zip(ranks.values(), ranks.keys()))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [WORDS.findall(t) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = {word: self.pieces.findall(word) for word in set().union(*split).difference(self.known)}
        pieces = list(set().union(*fresh.values()))
        ids = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces])))
        self.known.update((word, b"".join(map(ids.__getitem__, parts))) for word, parts in fresh.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in padded matrices of similar length."""
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        start = np.searchsorted(sizes[order], 1)
        while start < len(order):
            width = int(sizes[order[start]])
            if width > LONG_PIECE:
                out[order[start]] = self._merge_long(pieces[order[start]])
                start += 1
                continue
            width = min(LONG_PIECE, width + width // 8)
            stop = min(np.searchsorted(sizes[order], width, "right"), start + max(1, MATRIX_CELLS // width))
            rows = order[start:stop]
            flat = np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)
            inside = np.arange(width) < sizes[rows][:, None]
            cells = np.full(inside.shape, -1, np.int32)
            cells[inside] = self.byte_ids[flat]
            for i, ids in zip(rows, self._merge_rows(cells, sizes[rows])):
                out[i] = ids
            start = stop
        return out

    def _merge_rows(self, cells: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Merge every row's leftmost lowest-rank pair per round until none is left."""
        done = [b""] * len(cells)
        rows, width = np.arange(len(cells)), cells.shape[1]
        # ranks[:, j] belongs to the pair of cells j and j + 1; the last column has no pair.
        ranks = np.full(cells.shape, NONE, np.int32)
        real = cells[:, 1:] >= 0
        ranks[:, :-1][real] = self.table.rank(cells[:, :-1][real], cells[:, 1:][real])
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            ended = best == NONE
            if ended.any():
                ids = cells[ended].astype("<u4").tobytes()
                step = 4 * width
                for k, (row, size) in enumerate(zip(rows[ended].tolist(), lengths[ended].tolist())):
                    done[row] = ids[k * step:k * step + 4 * size]
                left = ~ended
                rows, at, best, lengths, cells, ranks = (x[left] for x in (rows, at, best, lengths, cells, ranks))
                each = np.arange(len(rows))
                if not len(rows):
                    break
            # Every row gives up one cell, the right half of its merged pair.
            cells[each, at] = best
            keep = np.ones(cells.shape, bool)
            keep[each, at + 1] = False
            width -= 1
            cells, ranks = cells[keep].reshape(-1, width), ranks[keep].reshape(-1, width)
            lengths = lengths - 1
            for left in (at - 1, at):
                ranks[each[left >= 0], left[left >= 0]] = NONE
                pair = (left >= 0) & (left + 1 < lengths)
                row, left = each[pair], left[pair]
                ranks[row, left] = self.table.rank(cells[row, left], cells[row, left + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """One long piece: a round merges the places of the lowest rank from
        the left, up to one that makes a pair of a still lower rank."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.table.rank(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            opens = np.diff(at, prepend=-2) > 1   # in a chain of overlapping pairs every second one merges
            at = at[(at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0]
            merged = np.full(len(at), best, np.int32)
            before = np.where(np.diff(at, prepend=-9) == 2, best, ids[at - 1])
            lower = np.zeros(len(at), bool)
            lower[at > 0] = self.table.rank(before[at > 0], merged[at > 0]) < best
            more = at + 2 < len(ids)
            lower[more] |= self.table.rank(merged[more], ids[at[more] + 2]) < best
            if lower.any():
                at = at[:lower.argmax() + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids[at] = best
            ids, ranks = ids[keep], np.append(ranks, NONE)[keep][:-1]
            at = at - np.arange(len(at))
            near = np.concatenate([at[at > 0] - 1, at[at < len(ids) - 1]])
            ranks[near] = self.table.rank(ids[near], ids[near + 1])
        return ids.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """One codec per Python worker and rank file."""
    return BytePairCodec(rank_file, pattern)


def read_rank_file(path: str) -> bytes:
    """The rank file's content; it travels to the tasks with the function (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Stretches of rows that hold about ``limit`` bytes, or one longer row."""
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def encode(docs: DataFrame, rank_file: bytes, keep: list[str], *, text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``token_ids`` and ``decoded``.

    ``token_ids`` is one binary of little-endian unsigned 32-bit integers,
    without special tokens; ``decoded`` holds the bytes that they spell.  Both
    are empty for a null or empty text.  Every row gives one row; the new
    columns replace kept ones of their names.
    """
    keep = [c for c in keep if c not in ("token_ids", "decoded")]
    schema = StructType([*docs.select(*keep).schema, StructField("token_ids", BinaryType()),
                         StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file, pattern)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(len(keep))), 0).to_numpy(zero_copy_only=False)
            for start, stop in slices(sizes, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                ids = own.encode(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                    names=schema.names)
        own.known.clear()   # the worker may do other work next

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids from ``encode`` spells; null stays null."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if b is None else codec(rank_file).decode(b) for b in batch], dtype=object)

    return decoded(ids)


def n_tokens(ids: Column) -> Column:
    """Number of tokens in the binary that ``encode`` returns."""
    return (F.octet_length(ids) / 4).cast("long")
