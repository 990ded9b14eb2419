"""Near-duplicate texts by SimHash fingerprints.

A fingerprint holds, per bit, the majority over the hashes of a text's word
shingles.  Fingerprints within ``max_bits`` are found with deletion variants:
cut into ``max_bits // 2 + 1`` segments, two such fingerprints have a segment
in which they differ by one bit at most.  Each segment is therefore indexed
once per bit with that bit left out; close fingerprints share such a variant,
an equality join brings them together, and their full distance is verified.
A variant has about 20 bits.  Where there are so many fingerprints that strangers
would crowd it, it also takes in one part of the other segments: of ``max_bits +
1`` parts, close fingerprints have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.buckets import Groups, cell_frames, cells, pairs
from tracelens.operators.graph import connected_components
from tracelens.session import shared_folder

SEED = 42
CROWDED = 8     # fingerprints that share a short variant by chance


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text; 0 without words."""
    words = text.lower().split()   # of bytes: lowers A-Z and cuts at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), ">u8", n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, np.arange(0, n, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed long; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t or b"", shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def split(bits: list[int], parts: int) -> list[int]:
    """Masks that deal the given bits into parts of about equal size."""
    return [sum(1 << bit for bit in part.tolist()) for part in np.array_split(bits, parts)]


def variant_masks(max_bits: int, n: int) -> list[int]:
    """What each variant of a fingerprint keeps, for ``n`` fingerprints.

    Segments are so few that one differs by a bit at most.
    """
    masks = []
    for segment in split(list(range(64)), max_bits // 2 + 1):
        inside, outside = ([bit for bit in range(64) if (segment >> bit & 1) == own] for own in (1, 0))
        crowded = n > CROWDED << len(inside) - 1 and outside
        masks += [segment & ~(1 << bit) | part for bit in inside for part in (split(outside, max_bits + 1) if crowded else [0])]
    return masks


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints within ``max_bits``.

    ``prints`` has one row ``(fp, id)`` per distinct fingerprint.  A crowd of
    close fingerprints gets one link per member and cell, not all its pairs.
    """
    masks = variant_masks(max_bits, prints.count())
    variants = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(signed(m))) for m in masks]))
    # Spread first: every row becomes 64 or more, and few small partitions would hold them all.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members = spread.select("fp", "id", variants.alias("variant", "value"))

    def compare(frame: pd.DataFrame, cell: np.ndarray) -> pd.DataFrame:
        fp, groups = frame["fp"].to_numpy().view(np.uint64), Groups(len(frame))
        for a, b in pairs(cell, *(frame[c].to_numpy() for c in ("share", "low", "high"))):
            close = (groups.root[a] != groups.root[b]) & (np.bitwise_count(fp[a] ^ fp[b]) <= max_bits)
            groups.join(a[close], b[close])
        ids = frame["id"].to_numpy()
        linked = groups.root != np.arange(len(frame))
        return pd.DataFrame({"src": ids[linked], "dst": ids[groups.root[linked]]})

    bucket = ["variant", "value"]
    return cell_frames(cells(members, bucket, "id"), bucket, compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach.  Null and empty texts have fingerprint 0 and link
    like any other.  Rows with a null id keep their fingerprint, but name no
    component unless another row of their group has an id.  Repeated ids give
    repeated rows.  Other columns of ``docs`` are not looked at.
    """
    shared_folder(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    named = prints.filter("id IS NOT NULL")
    linked = connected_components(named, close_fingerprints(named, max_bits))
    groups = prints.join(linked, "id", "left").select("fp", "component")
    return (marked.join(groups, "fp")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.col("component").alias("component_id")))
