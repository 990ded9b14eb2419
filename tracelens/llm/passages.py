"""Removal of passages that an earlier document already holds.

A window is ``window_words`` consecutive words of one document.  Words go if a
window over them also starts in a document with a smaller id.  Two passes find
those windows:

1. Every partition counts windows in a small count-min sketch, the sketches
   are merged, and the merged one goes to all tasks.  A window is counted by
   its anchor, the word run of lowest hash inside it.  Equal windows have equal
   anchors, so the estimate is never below the window's count.
2. Only windows that the sketch calls repeated are grouped exactly, each with
   the smallest document that holds it.

The sketch grows with the corpus.  Beyond the memory set for it, the anchors are
dealt over several sketches, and the passes are made for one after another.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import shared_folder

SECTION_WORDS = 1 << 14     # longer documents are looked at in overlapping sections
SLICE_BYTES = 1 << 18       # text hashed at once
SETTLED_ROWS = 1 << 17      # suspected windows compared with each other before the shuffle
BLOCK_BITS = 20             # cells in one block of the sketch, as a power of two
ANCHOR_WORDS = 8
KNOWN_WORDS = 100_000       # bound on the words a worker remembers
SKETCH_BITS = 20, 30        # least and most cells in a row of the sketch, as powers of two


class WordDigests(dict):
    """128 bits for every word, as bytes; remembered up to a bound."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        digest = self[word] = hashlib.blake2b(word, digest_size=16).digest()
        return digest


DIGESTS = WordDigests()
#: Random odd factors, one per place in a run, for each half of the digests.
FACTORS = np.random.default_rng(1).integers(0, 2**63, (2, 1000), np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(words: np.ndarray, size: int, half: int) -> np.ndarray:
    """Hash of every run of ``size`` words, from one half of each word's digest."""
    x = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place, factor in zip(range(size), np.resize(FACTORS[half], size)):
        x += words[place:place + len(x), half] * factor
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(texts: list[bytes], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(document, start, anchor, key, check)`` of every window, slice by slice;
    ``document`` is the place in ``texts``, ``key`` and ``check`` identify the words."""
    words: list[bytes] = []
    sections: list[tuple[int, int, int]] = []
    held = 0
    for number, text in enumerate(texts):
        own = text.split()
        for start in range(0, max(0, len(own) - size + 1), SECTION_WORDS):
            part = own[start:start + SECTION_WORDS + size - 1]
            words += part
            sections.append((number, start, len(part)))
            held += sum(map(len, part)) + len(part)
            if held >= SLICE_BYTES:
                yield _slice_windows(words, sections, size)
                words, sections, held = [], [], 0
    if sections:
        yield _slice_windows(words, sections, size)


def _slice_windows(words: list[bytes], sections: list[tuple[int, int, int]], size: int) -> tuple[np.ndarray, ...]:
    digests = np.frombuffer(b"".join(map(DIGESTS.__getitem__, words)), np.uint64).reshape(-1, 2)
    number, first, length = np.array(sections).T
    begins = np.cumsum(length) - length
    inside = np.arange(len(words)) - np.repeat(begins, length)
    at = np.flatnonzero(inside <= np.repeat(length, length) - size)
    section = np.repeat(np.arange(len(length)), length - size + 1)
    run = min(ANCHOR_WORDS, size)
    anchors = run_hashes(digests, run, 0)
    lowest = anchors[at]
    for shift in range(1, size - run + 1):
        np.minimum(lowest, anchors[at + shift], out=lowest)
    key, check = (run_hashes(digests, size, half)[at] for half in (0, 1))
    return number[section], first[section] + inside[at], lowest, key.view(np.int64), (check >> np.uint64(33)).astype(np.int32)


def sketch_cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of every anchor in each of the sketch's two rows."""
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        yield ((anchors * np.uint64(factor)) >> np.uint64(64 - bits)).view(np.int64)


def _pack(cells: np.ndarray) -> bytes:
    bitmap = np.zeros(1 << BLOCK_BITS, bool)
    bitmap[cells] = True
    return zlib.compress(np.packbits(bitmap), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def sketches_for(docs: DataFrame, size: int, most_bits: int) -> tuple[int, int]:
    """Cells of a sketch row, as a power of two, and the number of sketches, so
    that there are at least two cells for every anchor to count.

    Anchors change about twice in as many windows as a window holds runs; words
    are taken to have six bytes with their space.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = (2 * 2 * text_bytes // (6 * (max(0, size - ANCHOR_WORDS) + 2))).bit_length()
    bits = min(max(wanted, SKETCH_BITS[0]), most_bits)
    return bits, 1 << max(0, wanted - bits)


def repeated_cells(docs: DataFrame, size: int, bits: int, part: int, parts: int) -> DataFrame:
    """``(line, block, more)``: per block of each sketch row the packed bitmap
    of cells that count two or more.  At most ``2 * 2 ** bits / 8`` bytes."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for frame in frames:
            for number, _, anchor, _, _ in windows([t or b"" for t in frame["text"]], size):
                # Neighbouring windows with one anchor count once.
                new = np.diff(anchor, prepend=~anchor[:1]).astype(bool) | np.diff(number, prepend=-1).astype(bool)
                held.append(anchor[new & (anchor % np.uint64(parts) == part)])
                if sum(map(len, held)) >= 1 << 21:
                    yield sketch(np.concatenate(held))
                    held = []
        if held:
            yield sketch(np.concatenate(held))

    def sketch(anchors: np.ndarray) -> pd.DataFrame:
        rows = []
        for line, cells in enumerate(sketch_cells(anchors, bits)):
            cells.sort()
            again = np.concatenate([[False], cells[1:] == cells[:-1]])
            once, more = cells, cells[again]
            for block in np.unique(once >> BLOCK_BITS).tolist():
                low = block << BLOCK_BITS
                rows.append((line, block, *(
                    _pack(x[slice(*np.searchsorted(x, [low, low + (1 << BLOCK_BITS)]))] - low) for x in (once, more))))
        return pd.DataFrame(rows, columns=["line", "block", "once", "more"])

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, once, more = None, None, None
        done = lambda: pd.DataFrame([(*key, zlib.compress(once, 1), zlib.compress(more, 1))],
                                    columns=["line", "block", "once", "more"])
        for frame in frames:
            for line, block, one, many in zip(*(frame[c] for c in ("line", "block", "once", "more"))):
                if key != (line, block):
                    if key:
                        yield done()
                    key, once, more = (line, block), *(np.zeros(1 << BLOCK_BITS >> 3, np.uint8) for _ in range(2))
                one = _unpack(one)
                more |= _unpack(many) | (once & one)
                once |= one
        if key:
            yield done()

    schema = "line int, block int, once binary, more binary"
    sketches = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, schema)
    # Merged in two steps: no task receives the sketches of all partitions.
    for keys in (["line", "block", F.pmod(F.spark_partition_id(), F.lit(16))], ["line", "block"]):
        named = sketches.select("*", *[F.col(k).alias(f"k{i}") if isinstance(k, str) else k.alias(f"k{i}")
                                       for i, k in enumerate(keys)])
        names = [f"k{i}" for i in range(len(keys))]
        sketches = (named.repartition(*names).sortWithinPartitions(*names)
                    .select("line", "block", "once", "more").mapInPandas(merge, schema))
    return sketches.select("line", "block", "more")


def repeated_windows(docs: DataFrame, size: int, most_bits: int) -> DataFrame:
    """``(id, at)``: starts of the windows that a document with a smaller id holds too."""
    bits, parts = sketches_for(docs, size, most_bits)
    if parts == 1:
        return _repeated_windows(docs, size, bits, 0, 1)
    shared_folder(docs.sparkSession)   # each sketch is done with before the next is made
    return reduce(DataFrame.unionAll, [_repeated_windows(docs, size, bits, part, parts).checkpoint() for part in range(parts)])


def _repeated_windows(docs: DataFrame, size: int, bits: int, part: int, parts: int) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    line_bytes, block_bytes = 1 << bits >> 3, 1 << BLOCK_BITS >> 3
    sketch = bytearray(2 * line_bytes)
    for row in repeated_cells(docs, size, bits, part, parts).toLocalIterator():
        start = row["line"] * line_bytes + row["block"] * block_bytes
        sketch[start:start + block_bytes] = zlib.decompress(row["more"])
    shared = sc.broadcast(bytes(sketch))

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = np.frombuffer(shared.value, np.uint8).reshape(2, -1)
        held: list[pd.DataFrame] = []
        for frame in frames:
            ids = frame["id"].to_numpy()
            for number, start, anchor, key, check in windows([t or b"" for t in frame["text"]], size):
                seen = anchor % np.uint64(parts) == part
                for line, cells in zip(lines, sketch_cells(anchor, bits)):
                    seen &= (line[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                held.append(pd.DataFrame({"key": key[seen], "check": check[seen],
                                          "id": ids[number[seen]], "at": start[seen].astype(np.int32)}))
                if sum(map(len, held)) >= SETTLED_ROWS:
                    yield settle(pd.concat(held, ignore_index=True))
                    held = []
        if held:
            yield settle(pd.concat(held, ignore_index=True))

    found = (docs.filter("id IS NOT NULL").select("id", F.col("text").cast("binary").alias("text"))
             .mapInPandas(suspects, "key long, check int, id long, at int, lost boolean"))
    first = F.min(F.expr("IF(lost, NULL, id)")).over(Window.partitionBy("key", "check"))
    return found.withColumn("first", first).filter("lost OR id > first").select("id", "at")


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark as ``lost`` the windows that a smaller document of ``rows`` holds.

    They need no group any more and go by their document instead, so a very
    common window sends one document per call to its group.
    """
    key, check, doc = (rows[c].to_numpy() for c in ("key", "check", "id"))
    order = np.lexsort((doc, check, key))
    opens = np.ones(len(order), bool)
    opens[1:] = np.diff(key[order]).astype(bool) | np.diff(check[order]).astype(bool)
    lowest = doc[order][np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    lost = np.zeros(len(order), bool)
    lost[order] = doc[order] != lowest
    return rows.assign(key=np.where(lost, doc, key), check=np.where(lost, np.int32(0), check), lost=lost)


def remove_repeated_passages(docs: DataFrame, window_words: int = 13, *, id_col: str = "doc_id",
                             text_col: str = "text", sketch_bits: int = SKETCH_BITS[1]) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` added.

    ``removed`` lists the word ranges ``(start, end)`` that went; ``kept_text``
    holds the other words, joined by one space.  Words are runs without ASCII
    white space.  A null or empty text has no words and an empty ``kept_text``.
    Documents are judged on the input, whatever else goes.  Rows that repeat an
    id count as one document with each other; a row with a null id neither
    loses words nor takes them from others.  Columns of ``docs`` with the names
    of added ones are replaced.
    """
    found = repeated_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                             window_words, sketch_bits)
    spots = found.groupBy("id").agg(F.collect_set("at").alias("_at")).withColumnRenamed("id", "_id")

    @F.pandas_udf("n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t or b"", at, window_words) for t, at in zip(texts, starts)],
                            columns=["n_words", "n_removed", "removed", "kept_text"])

    cut = cut.asNondeterministic()   # else a filter on its result runs it a second time
    added = ["n_words", "n_removed", "removed", "kept_text"]
    joined = docs.join(spots, F.col(id_col) == F.col("_id"), "left")
    return (joined.withColumn("_cut", cut(F.col(text_col).cast("binary"), F.col("_at")))
            .select(*[docs[c] for c in docs.columns if c not in added], *[F.col("_cut")[c].alias(c) for c in added]))


def _cut(text: bytes, at: np.ndarray | None, size: int) -> tuple[int, int, list[tuple[int, int]], str]:
    words = text.split()
    if at is None:
        return len(words), 0, [], b" ".join(words).decode("utf-8", "replace")
    at = np.sort(at)
    opens = np.flatnonzero(np.diff(at, prepend=-size - 1) > size)
    ranges = list(zip(at[opens].tolist(), (at[np.append(opens[1:], len(at)) - 1] + size).tolist()))
    kept, last = [], 0
    for start, end in ranges:
        kept += words[last:start]
        last = end
    kept += words[last:]
    return len(words), len(words) - len(kept), ranges, b" ".join(kept).decode("utf-8", "replace")
